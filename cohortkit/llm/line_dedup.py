"""Removing lines that repeat an earlier line, up to one edit.

Exact repeats meet under the line's digest. Near repeats meet under their
deletion neighbourhood: every string that is left when one character is taken
out, as a hashed key. Two lines of equal length that differ in one character
share the key of that place; a line with one character more than another
shares the other's own key. Within such a key every line is one edit from the
earliest, so lines are compared with the earliest only.

A line within one edit of another has half of it in common, at the same end.
Only lines whose halves another line has too get a neighbourhood, which spares
nearly all of the keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.key_filter import KeyFilter
from cohortkit.llm.storage import stored
from cohortkit.llm.words import FACTOR, powers, scramble

FACTOR_INVERSE = np.uint64(pow(int(FACTOR), -1, 2**64))
SUBSTITUTED, WHOLE, SHORTENED = 0, 1, 2  # how a line comes to a key
WAY_BITS = 2


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 20) -> DataFrame:
    """The documents without lines that are at most one edit from an earlier line.

    Earlier means in a document with a smaller key, or further up in the same
    one. Removed lines count as earlier lines too. Lines of fewer than
    `min_chars` characters go only if they equal an earlier one: one edit
    changes their meaning. Blank lines stay, as they part paragraphs. All columns
    come back, the text shortened, and `lines_removed` (replacing a column of
    that name). Rows with equal keys are taken for one document. Documents
    with a null key or text stay as they are and remove nothing.
    """
    lines = (docs.select(F.col(key).alias("doc"), F.posexplode(F.split(F.col(text), "\n")).alias("line_no", "line"))
             .where(F.col("line").rlike(r"\S") & F.col("doc").isNotNull())
             .withColumn("id", F.unhex(F.md5("line"))))
    place = F.struct("doc", "line_no")
    near = _near_repeats(lines.where(F.length("line") >= min_chars).withColumn("place", place))
    known = lines.groupBy("id").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    dropped = (known.join(near.withColumn("near", F.lit(True)), "id", "left")
               .where(F.col("near") | (F.col("first") < F.col("last"))))
    places = (lines.select("id", "doc", "line_no").join(dropped, "id").where(F.col("near") | (place > F.col("first")))
              .groupBy("doc").agg(F.collect_set("line_no").alias("gone")))
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "lines_removed")).alias("row"),
                         F.col(key).alias("doc"))
    joined = packed.join(places, "doc", "left")
    shorter = F.when(F.col("gone").isNull(), F.col("row")[text]).otherwise(_without(F.col("row")[text], F.col("gone")))
    return joined.select(*((shorter if c == text else F.col("row")[c]).alias(c)
                           for c in docs.columns if c != "lines_removed"),
                         F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))


def _without(text: Column, gone: Column) -> Column:
    """The text without the lines of the given numbers."""
    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        rows = []
        for text, numbers in zip(texts, gone):
            text, numbers = text.as_py(), set(numbers.as_py() or ())
            rows.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in numbers)
                        if numbers and text is not None else text)
        return pa.array(rows, pa.string())

    cut.__annotations__ = {"texts": pa.Array, "gone": pa.Array, "return": pa.Array}
    return F.arrow_udf(cut, "string")(text, gone)


def _halves() -> list[Column]:
    """Keys of a line's first and last half, for partners up to its own length and for longer ones."""
    line, keys = F.col("line"), []
    for longest in (F.length(line), F.length(line) + 1):
        half = F.floor((longest - 1) / 2).cast("int")
        keys += [F.xxhash64(longest, F.lit("start"), F.substr(line, F.lit(1), half)),
                 F.xxhash64(longest, F.lit("end"), F.right(line, half))]
    return keys


def _near_repeats(lines: DataFrame) -> DataFrame:
    """Ids of the lines with an earlier line that is exactly one edit away."""
    halves = lines.select(F.xxhash64("line").alias("code"), F.explode(F.array(*_halves())).alias("half"))
    common = (halves.groupBy("half").agg(F.min("code").alias("lo"), F.max("code").alias("hi"))
              .where("lo < hi").select("half"))
    filter_ = KeyFilter.of(common, "half")
    start, end, longer_start, longer_end = map(filter_.may_hold, _halves())
    likely = (lines.select("id", "place", "line", (start | longer_start).alias("start"), (end | longer_end).alias("end"))
              .where("start or end").groupBy("id")
              .agg(F.min("place").alias("place"), F.first("line").alias("line"), F.first("start").alias("start"),
                   F.first("end").alias("end")))
    likely = stored(likely.orderBy("place").withColumn("nr", F.monotonically_increasing_id()).drop("place"),
                    "line-candidates")  # an earlier line has a smaller number
    keys = likely.select("nr", "line", "start", "end").mapInArrow(_neighbourhoods, "key long, mark long")
    number, way = F.shiftright("mark", WAY_BITS), F.col("mark").bitwiseAND(F.lit(2**WAY_BITS - 1))
    before = Window.partitionBy("key").orderBy("mark").rowsBetween(Window.unboundedPreceding, -1)
    earliest = {w: F.min(F.when(way == w, number)).over(before) for w in (SUBSTITUTED, WHOLE, SHORTENED)}
    partner = (F.when(way == SUBSTITUTED, earliest[SUBSTITUTED]).when(way == WHOLE, earliest[SHORTENED])
               .otherwise(earliest[WHOLE]))
    pairs = (keys.select(number.alias("nr"), partner.alias("earlier")).where("earlier < nr").distinct())
    return (pairs.join(likely.select("nr", "id", "line"), "nr")
            .join(likely.select(F.col("nr").alias("earlier"), F.col("line").alias("earlier_line")), "earlier")
            .where(F.levenshtein("line", "earlier_line", 1) == 1).select("id").distinct())


def _neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each line: of itself and of what is left without one character outside a common half.

    A key is marked with the line's number and the way the line comes to it.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, 200):  # a few lines at a time: each gives as many rows as characters
            keys, marks = [], []
            part = batch.slice(start, 200)
            for nr, line, at_start, at_end in zip(*(c.to_pylist() for c in part.columns)):
                codes = np.frombuffer(line.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
                n = len(codes)
                before = np.concatenate([[np.uint64(0)], np.cumsum(scramble(codes) * powers(n), dtype=np.uint64)])
                half = (n - 1) // 2
                places = np.arange(0 if at_end else half, n if at_start else n - half)
                left = before[places] + (before[-1] - before[places + 1]) * FACTOR_INVERSE
                keys += [scramble(left + (places + 1).astype(np.uint64) * FACTOR), left, before[-1:]]
                ways = np.repeat([SUBSTITUTED, SHORTENED, WHOLE], [len(places), len(places), 1])
                marks.append((nr << WAY_BITS) + ways)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)),
                                              pa.array(np.concatenate(marks).astype(np.int64))], names=["key", "mark"])
