"""Document fingerprints from closed syncmers.

A syncmer is a run of RUN bytes whose smallest inner run of INNER bytes lies at
its start or end. Whether a run is chosen depends on the run alone, so equal
passages give equal anchors wherever they stand. A fingerprint keeps the
smallest anchor codes, and two fingerprints estimate the share of anchors that
their texts have in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.llm.words import LOWER, PLACE_CODES, byte_rows, list_column, scramble

INNER = 8
WINDOW = 16  # inner runs in a run; a power of two
RUN = INNER + WINDOW - 1
KEPT = 64  # anchor codes in a fingerprint


def syncmers(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and byte positions of a text's anchors. A text shorter than a run is one anchor, an empty one has none."""
    text = LOWER[text]
    if len(text) < RUN:
        text = np.concatenate([text, np.zeros(RUN - len(text), np.uint8)]) if len(text) else text
        whole = len(text) > 0
    else:
        whole = False
    if not len(text):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inner = np.zeros(len(text) - INNER + 1, np.uint64)
    for i in range(INNER):
        inner |= text[i:i + len(inner)].astype(np.uint64) << np.uint64(8 * i)
    inner = scramble(inner + np.uint64(1))
    least, width = inner, 1
    while width < WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    first, last = inner[:len(least)], inner[WINDOW - 1:]
    places = np.arange(1) if whole else np.flatnonzero((least == first) | (least == last))
    middle = inner[places + INNER]
    return scramble(first[places] * PLACE_CODES[0] + middle * PLACE_CODES[1] + last[places] * PLACE_CODES[2]), places


def anchors(text: Column) -> Column:
    """Struct (codes, places) of a text's anchors in order, for matching passages by position."""
    def find(texts: pa.Array) -> pa.Array:
        rows = [syncmers(row) for row in byte_rows(texts)]
        return pa.StructArray.from_arrays([list_column([c.view(np.int64) for c, _ in rows], pa.int64()),
                                           list_column([p for _, p in rows], pa.int64())], ["codes", "places"])

    find.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(find, "codes array<long>, places array<long>")(text)


def fingerprint(text: Column) -> Column:
    """The KEPT smallest anchor codes as hexadecimal words; empty for a null or empty text."""
    def make(texts: pa.Array) -> pa.Array:
        rows = (np.unique(syncmers(row)[0] >> np.uint64(32))[:KEPT] for row in byte_rows(texts))
        return pa.array([" ".join(f"{code:08x}" for code in row.tolist()) for row in rows], pa.string())

    make.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(make, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common anchors of two fingerprints, from 0 to 1; two empty ones are alike."""
    left, right = F.split(a, " "), F.split(b, " ")
    smallest = F.slice(F.array_sort(F.array_union(left, right)), 1, KEPT)
    common = F.size(F.array_intersect(F.array_intersect(left, right), smallest))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(common / F.size(smallest))
