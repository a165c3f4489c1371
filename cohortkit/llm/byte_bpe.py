"""Byte-level BPE tokens by dynamic programming over prefixes.

The BPE encoding of every prefix of a piece of text ends with exactly one token.
That token fits if it may follow the last token of the prefix before it, and two
tokens may be neighbours if their joint bytes encode to just them. So one pass
over the bytes finds the last token of each prefix, and walking back over these
gives the encoding. Appended bytes leave the table of a piece as it is, and an
edit touches only the pieces around it.

Vocabularies are rank files: a base64 token and its rank on each line. Texts are
split into pieces by a pattern first; no token crosses from one piece to another.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.words import list_column

#: Splits text into contractions, words, numbers, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_BEFORE_SPACE = re.compile(r" (?!\S)")
PAIRS = 500_000  # pairs of tokens that a worker remembers, by their joint bytes
KNOWN_CHARS = 3 * 2**24  # pieces and words that it remembers, by their characters and PIECE_CHARS more for each
PIECE_CHARS = 32
NO_RANK = 2**31  # above all ranks
GROUP_CHARS = 2**20  # texts that it splits at a time


class Vocabulary:
    """The tokens of a rank file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.rank = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.token = np.full(max(self.rank.values(), default=-1) + 1, None, object)
        self.token[list(self.rank.values())] = list(self.rank)
        self.tails = {tail: tail in self.rank for token in self.rank for tail in (token[i:] for i in range(len(token)))}
        self.split = regex.compile(pattern)
        self.by_words = pattern == SPLIT_PATTERN
        self.halves, self.ends = {}, {}
        self.known, self.known_chars = {}, 0

    def _merged(self, text: bytes, until: int = 1) -> list[bytes]:
        """A short text's tokens by the definition: join the neighbours of lowest rank, the first of equals, until none join.

        It also ends when `until` parts are left.
        """
        parts, rank = [text[i:i + 1] for i in range(len(text))], self.rank.get
        joint = [rank(text[i:i + 2], NO_RANK) for i in range(len(text) - 1)]
        while len(parts) > until and (lowest := min(joint)) != NO_RANK:
            at = joint.index(lowest)
            parts[at] += parts.pop(at + 1)
            del joint[at]
            if at:
                joint[at - 1] = rank(parts[at - 1] + parts[at], NO_RANK)
            if at < len(joint):
                joint[at] = rank(parts[at] + parts[at + 1], NO_RANK)
        return parts

    def _halves(self, token: bytes) -> list[bytes]:
        """The two tokens that the last merge of a token joins; a byte alone; more if no sequence of merges makes the token."""
        if token not in self.halves:
            self.halves[token] = self._merged(token, 2)
        return self.halves[token]

    def _neighbours(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens stay apart.

        Takes their merges back, the latest first. They don't stay apart if the
        parts that then meet would have been joined before such a merge.
        """
        if len(self._halves(left)) > 2 or len(self._halves(right)) > 2:
            return False
        rank, limit = self.rank, NO_RANK
        while rank.get(left + right, limit) >= limit:
            if len(left) > 1 and (len(right) == 1 or rank[left] > rank[right]):
                limit, left = rank[left], self._halves(left)[1]
            elif len(right) > 1:
                limit, right = rank[right] + 1, self._halves(right)[0]  # of equal ranks the left one is joined first
            else:
                return True
        return False

    def _end(self, text: bytes, cut: int) -> int:
        """Length of the last token of `text` if it has one or two, else 0. `cut` is where two tokens may meet."""
        if len(self.ends) >= PAIRS:
            self.ends.clear()
        if cut and self._neighbours(text[:cut], text[cut:]):
            end = len(text) - cut
        else:
            tokens = self._merged(text)
            end = len(tokens[-1]) if len(tokens) < 3 else 0
        self.ends[text] = end
        return end

    def extend(self, text: bytes, last: list[int]) -> None:
        """Completes `last`, the length of the last token of each prefix of `text`, from where it ends."""
        tails, ends = self.tails, self.ends
        for end in range(len(last), len(text) + 1):
            start = end - 1
            while start >= 0 and (is_token := tails.get(text[start:end])) is not None:
                if is_token:
                    before = start - last[start]
                    size = ends.get(both := text[before:end])
                    if size is None:
                        size = self._end(both, start - before)
                    if size == end - start:
                        last.append(size)
                        break
                start -= 1
            else:
                raise ValueError(f"the vocabulary has no token for byte {text[end - 1]}")

    def read(self, text: bytes, last: list[int]) -> list[int]:
        """The tokens of a text whose prefixes end with tokens of lengths `last`."""
        if text in self.rank:  # also tokens that no sequence of merges makes
            return [self.rank[text]]
        tokens, end = [], len(text)
        while end:
            tokens.append(self.rank[text[end - last[end]:end]])
            end -= last[end]
        return tokens[::-1]

    def _learn(self, pieces: set[str]) -> None:
        """Encodes new pieces in sorted order, so that each starts from the table of the prefix it shares with the last one."""
        before, last = b"", [0]
        for piece in sorted(pieces):
            text = piece.encode()
            if text not in self.rank:
                del last[_common(before, text) + 1:]
                self.extend(text, last)
                before = text
            self.known[piece] = array("i", self.read(text, last)).tobytes()
            self.known_chars += len(piece) + PIECE_CHARS

    def _words(self, text: str) -> list[str]:
        """Parts of a text that can be split into pieces one by one.

        With the usual pattern a piece always ends before a space that something
        else than white space follows. So most texts can be cut at their spaces,
        which is quicker than the pattern, and most words are known already.
        """
        if not self.by_words or SPACE_BEFORE_SPACE.search(text):
            return self.split.findall(text)
        first, *others = text.split(" ")
        return [first, *map(" ".__add__, others)]

    def encode(self, *texts: str) -> list[np.ndarray]:
        """The tokens of each text."""
        rows = [self._words(text) for text in texts]
        if self.known_chars > KNOWN_CHARS:  # frequent words are in these texts too
            self.known = {word: self.known[word] for word in set(chain.from_iterable(rows)) if word in self.known}
            self.known_chars = sum(map(len, self.known)) + PIECE_CHARS * len(self.known)
        known = self.known
        new = {word: self.split.findall(word) if self.by_words else [word]
               for word in set(filterfalse(known.__contains__, chain.from_iterable(rows)))}
        self._learn(set(filterfalse(known.__contains__, chain.from_iterable(new.values()))))
        for word, pieces in new.items():
            if len(pieces) != 1:
                known[word] = b"".join(map(known.__getitem__, pieces))
                self.known_chars += len(word) + PIECE_CHARS
        return [np.frombuffer(b"".join(map(known.__getitem__, row)), np.int32) for row in rows]

    def decode(self, tokens: Sequence[int]) -> bytes:
        return b"".join(self.token[np.asarray(tokens, np.int64)])


def _common(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix."""
    size = min(len(a), len(b))
    different = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (different.bit_length() + 7) // 8


class EditableText:
    """A text that keeps its encoding through appends and edits."""

    def __init__(self, vocabulary: Vocabulary, text: str = ""):
        self.vocabulary, self.pieces, self.tables = vocabulary, [], []
        self.edit(0, 0, text)

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def tokens(self) -> list[int]:
        return [t for piece, last in zip(self.pieces, self.tables) for t in self.vocabulary.read(piece.encode(), last)]

    def append(self, text: str) -> None:
        end = sum(map(len, self.pieces))
        self.edit(end, end, text)

    def edit(self, start: int, end: int, text: str) -> None:
        """Replaces the characters from `start` to `end`.

        Pieces are cut from left to right without looking back, and look ahead
        by one piece at most. So cutting resumes two pieces before the edit and
        stops where an old piece begins behind it.
        """
        begins = np.cumsum([0, *map(len, self.pieces)]).tolist()
        first = max(0, int(np.searchsorted(begins, start, "right")) - 3)
        behind = {begin: i for i, begin in enumerate(begins) if begin >= end}
        old, shift = "".join(self.pieces[first:]), len(text) - (end - start)
        changed = old[:start - begins[first]] + text + old[end - begins[first]:]
        pieces, until = [], len(self.pieces)
        for match in self.vocabulary.split.finditer(changed):
            place = begins[first] + match.start() - shift
            if match.start() + begins[first] >= start + len(text) and place in behind:
                until = behind[place]
                break
            pieces.append(match.group())
        tables = []
        for i, piece in enumerate(pieces):
            known = self.pieces[first + i] if first + i < until else ""
            new, common = piece.encode(), _common(known.encode(), piece.encode())
            last = self.tables[first + i][:common + 1] if known else [0]
            self.vocabulary.extend(new, last)
            tables.append(last)
        self.pieces[first:until], self.tables[first:until] = pieces, tables


@lru_cache(4)
def _vocabulary(rank_file: bytes, pattern: str) -> Vocabulary:
    return Vocabulary(rank_file, pattern)


class Tokenizer:
    """Encodes and decodes columns with the vocabulary of a rank file, which the driver reads and sends to the workers."""

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as file:
            self.rank_file = spark.sparkContext.broadcast(file.read())
        self.pattern = pattern

    def encode(self, text: Column) -> Column:
        """The token numbers of a text; none for a null or empty text."""
        rank_file, pattern = self.rank_file, self.pattern

        def encode(texts: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(rank_file.value, pattern)
            group, chars, rows = [], 0, []
            for text in texts:
                group.append(text.as_py() or "")
                chars += len(group[-1])
                if chars >= GROUP_CHARS:
                    rows += vocabulary.encode(*group)
                    group, chars = [], 0
            return list_column(rows + vocabulary.encode(*group), pa.int32())

        encode.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        return F.arrow_udf(encode, "array<int>")(text)

    def decode(self, tokens: Column) -> Column:
        """The bytes that token numbers stand for; null for null. Not every run of tokens is valid UTF-8."""
        rank_file, pattern = self.rank_file, self.pattern

        def decode(rows: pa.Array) -> pa.Array:
            vocabulary = _vocabulary(rank_file.value, pattern)
            return pa.array((vocabulary.decode(row.values.to_numpy()) if row.is_valid else None for row in rows), pa.binary())

        decode.__annotations__ = {"rows": pa.Array, "return": pa.Array}
        return F.arrow_udf(decode, "binary")(tokens)
