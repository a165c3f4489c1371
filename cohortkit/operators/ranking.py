"""Global order statistics without a single-partition window.

`Window.orderBy(...)` with no partition moves every row into one task. These
helpers keep the work distributed: a range-partitioned sort gives each row its
position inside its partition, the per-partition row counts (one row per
partition, so a table bounded by the partition count) give each partition its
offset, and position = offset + local position. The sorted rows are
checkpointed once, so both uses see the same partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.session import checkpoint_root

LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def global_positions(df: DataFrame, order: Sequence[Column | str], pos_col: str = "position") -> DataFrame:
    """Add `pos_col`: 0-based position of each row in the total `order`.

    `order` must be a total order (break ties with a unique key) for the
    result to be deterministic.
    """
    checkpoint_root(df.sparkSession)
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_mid", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    mask = (1 << LOCAL_BITS) - 1
    tagged = (sorted_rows
              .withColumn("_part", F.shiftrightunsigned("_mid", LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(mask))))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(pos_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_mid", "_part", "_local", "_offset"))


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float],
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For n non-null values per group and probability q, rank r = q * (n - 1);
    the result interpolates the values at floor(r) and floor(r) + 1. Equal
    values are counted before they are sorted, so a value that fills most of a
    column is one row, and running counts tell which value holds a rank.
    Returns one row per group with columns q_<i> for each probability.
    """
    keys = list(group_cols) or ["_all"]
    vals = df.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col).cast("double")))
    counts = (vals.select(*group_cols, F.lit(0).alias("_all"), F.col(value_col).cast("double").alias("_v"))
              .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n")))
    placed = prefix_sums(counts, ["_v"], ["_n"], keys)
    placed = placed.join(placed.groupBy(*keys).agg(F.max("cum__n").alias("_rows")), keys)

    def value_at(rank: Column) -> Column:
        return F.max(F.when((rank < F.col("cum__n")) & (rank >= F.col("cum__n") - F.col("_n")), F.col("_v")))

    aggs = []
    for i, q in enumerate(probs):
        r = (F.col("_rows") - 1) * F.lit(float(q))
        low = value_at(F.floor(r))
        high = value_at(F.least(F.floor(r) + 1, F.col("_rows") - 1))
        aggs.append((low + (high - low) * F.max(r - F.floor(r))).alias(f"q_{i}"))
    return placed.groupBy(*keys).agg(*aggs).select(*group_cols, *[f"q_{i}" for i in range(len(probs))])


def prefix_sums(df: DataFrame, order: Sequence[Column | str], sum_cols: Sequence[str],
                group_cols: Sequence[str] = ()) -> DataFrame:
    """Add cum_<c>: running sum of each column in `order` (inclusive), and
    `row_pos`: the 0-based position in that order (within the group).

    Same idea as global_positions: partition totals (a table bounded by the
    partition count) give each partition its starting sums, and the running
    sum inside a partition uses a window over that partition only. With
    `group_cols`, the rows are ordered by group first and each group's
    starting sums (one row per group) are subtracted.
    """
    checkpoint_root(df.sparkSession)
    group_cols = list(group_cols)
    cols = list(sum_cols) + ["_one"]
    base = df.withColumn("_one", F.lit(1))
    sorted_rows = (base.orderBy(*group_cols, *order)
                   .withColumn("_mid", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    tagged = sorted_rows.withColumn("_part", F.shiftrightunsigned("_mid", LOCAL_BITS))
    totals = tagged.groupBy("_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                       for c in cols])
    inside = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(F.broadcast(offsets), "_part")
    for c in cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.sum(c).over(inside))
    out = out.drop("_mid", "_part", *[f"_o_{c}" for c in cols])
    if group_cols:
        starts = out.groupBy(*group_cols).agg(
            *[F.min(F.col(f"cum_{c}") - F.col(c)).alias(f"_s_{c}") for c in cols])
        out = out.join(starts, group_cols)
        for c in cols:
            out = out.withColumn(f"cum_{c}", F.col(f"cum_{c}") - F.col(f"_s_{c}"))
        out = out.drop(*[f"_s_{c}" for c in cols])
    return (out.withColumn("row_pos", F.col("cum__one") - 1)
            .drop("_one", "cum__one"))
