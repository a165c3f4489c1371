"""Words of UTF-8 text as 64-bit codes, computed on whole arrays of bytes.

Separators are ASCII, so a word of UTF-8 bytes is a word of characters. The
codes serve as identities of words: equal words have equal codes, and two
different words share one with probability 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_random = np.random.default_rng(20240229)
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
PLACE_CODES = _random.integers(1, 2**63, 16, dtype=np.uint64) | np.uint64(1)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SCRAMBLE = np.uint64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Everything but blanks (space, tab, line feeds, vertical tab, carriage return) makes words.
BLANK_SEPARATED = np.ones(256, bool)
BLANK_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False

#: Digits, lower-case letters and everything beyond ASCII make words; text is lowered first.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[ord("0"):ord("9") + 1] = ALPHANUMERIC[ord("a"):ord("z") + 1] = True
ALPHANUMERIC[0x80:] = True

_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash factor."""
    global _powers
    if len(_powers) < n:
        steps = np.full(2 * n, FACTOR)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n]


def scramble(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * SCRAMBLE
    return codes ^ (codes >> np.uint64(29))


def byte_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of an Arrow column; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield data[start:end]


def word_codes(text: np.ndarray, in_word: np.ndarray) -> np.ndarray:
    """One code per word of a text, in order. `in_word` tells for each byte whether it belongs to a word."""
    text = LOWER[text]
    inside = in_word[text]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    letters, starts = text[inside], np.flatnonzero(first[inside])
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    return scramble(np.add.reduceat(BYTE_CODES[letters] * powers(int(lengths.max()))[place], starts))


def shingle_set(codes: np.ndarray, width: int) -> np.ndarray:
    """The distinct runs of `width` words as sorted int64 codes; a shorter text is one run, an empty one has none."""
    if not len(codes):
        return np.zeros(0, np.int64)
    width = min(width, len(codes))
    count = len(codes) - width + 1
    runs = np.full(count, width, np.uint64)
    for i in range(width):
        runs += codes[i:i + count] * PLACE_CODES[i]
    return np.unique(scramble(runs).view(np.int64))


def list_column(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """A list column with one array per row."""
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate(rows) if rows else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
