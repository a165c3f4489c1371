"""Numbering of codes that is made on one table and used on others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import broadcast_if_small
from cohortkit.operators.ranking import global_positions


def frequency_index(rows: DataFrame, code: str, weight: str | None = None, index: str = "code_index") -> DataFrame:
    """(code, index): codes numbered from 0, the most frequent first, equally frequent ones by their text.

    `weight` names a column that tells how many records a row stands for.
    Null codes get no number.
    """
    size = F.count(F.lit(1)) if weight is None else F.sum(weight)
    sizes = rows.where(F.col(code).isNotNull()).groupBy(code).agg(size.alias("_size"))
    return global_positions(sizes, [F.col("_size").desc(), F.col(code)], index).select(
        code, F.col(index).cast("int").alias(index))


def indexed_rows(rows: DataFrame, numbers: DataFrame, code: str) -> DataFrame:
    """The rows whose code has a number, with that number; unknown and null codes are skipped."""
    return rows.join(broadcast_if_small(numbers), code)
