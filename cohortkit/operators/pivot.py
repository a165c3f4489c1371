"""Concept-set pivot: one row per key, one column per named concept set.

A concept set maps many concept names (or ids) to one feature column. The
events are tagged with their set(s) through a join to the small
(match value -> set name) map, so a concept in two sets feeds both, and then
collapsed with ONE grouped aggregate of conditional expressions. The aggregate
is combinable (max / sum), so Spark pre-aggregates on the map side and a
person holding a large share of all rows costs one partial row per task, not
one hot reduce partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.joins import broadcast_if_small

SET_COL = "_set_name"


def tag_with_sets(events: DataFrame, match_col: str, set_map: DataFrame,
                  other: str | None = None) -> DataFrame:
    """Left-join events to `set_map(match_value, set_name)`.

    Rows whose match value is in no set get set `other` (when given) provided
    the value is not null; rows with a null value match nothing but keep their
    key, so the key still gets a row of zeros.
    """
    m = (set_map.where(F.col("match_value").isNotNull())
         .select("match_value", F.col("set_name").alias(SET_COL)).distinct())
    tagged = events.join(broadcast_if_small(m), events[match_col] == m["match_value"], "left")
    if other is not None:
        tagged = tagged.withColumn(
            SET_COL,
            F.when(F.col(SET_COL).isNotNull(), F.col(SET_COL))
            .when(F.col(match_col).isNotNull(), F.lit(other)))
    return tagged.drop("match_value")


def concept_pivot(events: DataFrame, key: str, match_col: str, set_map: DataFrame,
                  set_names: Sequence[str], value: str | Column | None = None,
                  how: str = "max", other: str | None = None) -> DataFrame:
    """Pivot events into one row per `key` and one column per set name.

    how='binary': 1 when the key has a row of the set, else 0.
    how='max' / 'sum': max / sum of `value` over the key's rows of the set,
    nulls skipped, 0 when there is nothing to aggregate.
    """
    tagged = tag_with_sets(events, match_col, set_map, other)
    columns = list(set_names) + ([other] if other else [])
    v = F.col(value) if isinstance(value, str) else value
    aggs = []
    for name in columns:
        hit = F.col(SET_COL) == F.lit(name)
        if how == "binary":
            expr = F.max(F.when(hit, F.lit(1)).otherwise(F.lit(0)))
        elif how == "max":
            expr = F.coalesce(F.max(F.when(hit, v)), F.lit(0).cast(_type_of(events, value)))
        elif how == "sum":
            expr = F.coalesce(F.sum(F.when(hit, v)), F.lit(0).cast("bigint"))
        else:
            raise ValueError(f"unknown aggregation {how!r}")
        aggs.append(expr.alias(name))
    return tagged.groupBy(key).agg(*aggs)


def _type_of(df: DataFrame, value) -> str:
    if isinstance(value, str):
        return df.schema[value].dataType.simpleString()
    return "int"
