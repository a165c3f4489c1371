"""Mixing sources to target weights by capped water-filling.

Every source gets its weight's share of the total, but no more than
`max_epochs` times what it has; what a capped source leaves is shared among
the others by weight, until no source is above its cap. A source's documents
are then taken whole: each as often as the target holds the source, and for
the rest once more in a seeded order until the rest is filled. One document per
source is then added or left out if that brings the source nearer to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.sampling import SEED
from cohortkit.llm.storage import stored
from cohortkit.operators.ranking import global_positions

BINS = 4096  # per source; only the bin in which the rest runs out is ordered row by row


def cyclic_weights(sources: DataFrame, source: str, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight): the weights in turn, over the distinct sources by code point, null last."""
    ranked = global_positions(sources.select(source).distinct(), [F.col(source).asc_nulls_last()], "position")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int"))
    return ranked.select(source, turn.cast("double").alias("weight"))


def targets(sizes: DataFrame, max_epochs: float) -> DataFrame:
    """Add `target` to rows (source, source_size, weight): the capped share of the total size."""
    cap, share = F.col("source_size") * max_epochs, F.col("weight")
    total, weight = sizes.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (total or 0) / weight if weight else 0.0  # what a unit of weight gets
    while level:
        over = share * level >= cap
        capped, free = sizes.agg(F.sum(F.when(over & (share > 0), cap)), F.sum(F.when(~over, share))).first()
        raised = (total - (capped or 0)) / free if free else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sizes.withColumn("target", F.least(cap.cast("double"), share * level))


def plan_mix(docs: DataFrame, weights: DataFrame, key: str, source: str, size: str, max_epochs: float = 3) -> DataFrame:
    """Per source how its documents are taken: (source, source_size, target, whole, last, swapped).

    Documents are taken `whole` times, and once more if their place in the
    seeded order is not after `last`; for the one at `swapped` it is the other
    way round. Documents without size count 0; a source without weight gets
    nothing. A document that is there more than once is never swapped.
    """
    rows = docs.select(F.col(source).alias("source"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
                       _place(F.col(key), F.col(size)).alias("place"))
    bins = stored(rows.groupBy("source", _bin().alias("bin")).agg(F.sum("size").alias("size")), "mix-bins")
    sizes = bins.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col(source).alias("source"), "weight")
    sizes = stored(sizes.join(weights, sizes["source"].eqNullSafe(weights["source"]), "left").drop(weights["source"])
                   .fillna(0.0, ["weight"]), "mix-sources")
    plan = (targets(sizes, max_epochs)
            .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                        .otherwise(0).cast("int"))
            .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))

    before = F.sum("size").over(Window.partitionBy("source").orderBy("bin")) - F.col("size")
    reached = _with_plan(bins.withColumn("before", before), plan.select("source", "rest"))
    cut = stored(reached.where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size")))
                 .select("source", "bin", F.col("rest") - F.col("before")), "mix-cuts").toDF("source", "cut", "room")
    inside = _with_plan(rows, cut).where(_bin() == F.col("cut"))
    filled = F.sum("size").over(Window.partitionBy("source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    last = (inside.withColumn("filled", filled).where(F.col("filled") - F.col("size") / 2 <= F.col("room"))
            .groupBy("source").agg(F.max("place").alias("last")))
    edge = F.struct((F.col("cut") / BINS).alias("at"), F.lit(None).cast("long").alias("tie"),
                    F.lit(None).cast("long").alias("size"))
    ends = _with_plan(cut, last, "left").select("source", F.coalesce("last", edge).alias("last"))
    plan = stored(_with_plan(plan, ends, "left").select("source", "source_size", "target", "whole", "rest", "last"), "mix-ends")
    return stored(_with_plan(plan, _swaps(rows, plan), "left")
                  .select("source", "source_size", "target", "whole", "last", "swapped"), "mix-plan")


def _swaps(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """(source, swapped): the place of the document whose size is closest to what a source has too little or too much."""
    once_more = F.coalesce(F.col("place") <= F.col("last"), F.lit(False))
    filled = (_with_plan(rows, plan.select("source", "last")).groupBy("source")
              .agg(F.sum(F.when(once_more, F.col("size")).otherwise(0)).alias("filled")))
    gaps = stored(_with_plan(plan, filled).select("source", "last", (F.col("rest") - F.col("filled")).alias("gap")), "mix-gaps")
    left = F.abs(F.abs("gap") - F.col("size"))
    best = stored(_with_plan(rows, gaps).where((once_more == (F.col("gap") < 0)) & (left < F.abs("gap")))
                  .groupBy("source").agg(F.min(F.struct(left.alias("left"), "place"))["place"].alias("swapped")), "mix-swaps")
    return (_with_plan(rows, best).where(F.col("place") == F.col("swapped"))
            .groupBy("source").agg(F.first("swapped").alias("swapped"), F.count(F.lit(1)).alias("n")).where("n = 1").drop("n"))


def repeats(docs: DataFrame, plan: DataFrame, key: str, source: str, size: str) -> DataFrame:
    """The documents with `source_size`, `target` and `repeats`: how many times the mix takes them.

    These columns replace any of the same names.
    """
    added = ["source_size", "target", "repeats"]
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in added)).alias("doc"),
                         F.col(source).alias("source"), _place(F.col(key), F.col(size)).alias("place"))
    swapped = F.coalesce(F.col("place") == F.col("swapped"), F.lit(False))
    more = (F.coalesce(F.col("place") <= F.col("last"), F.lit(False)) != swapped).cast("int")
    return (_with_plan(packed, plan)
            .select("doc.*", "source_size", "target", (F.col("whole") + more).alias("repeats")))


def _place(key: Column, size: Column) -> Column:
    """A document's place in the seeded order of its source."""
    at = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), key), 11) / F.lit(float(2**53))
    return F.struct(at.alias("at"), F.xxhash64(key).alias("tie"), size.cast("long").alias("size"))


def _bin() -> Column:
    return F.floor(F.col("place.at") * BINS).cast("int")


def _with_plan(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the source, which may be null; there is one row per source on the right."""
    right = sources.withColumnRenamed("source", "_planned")
    return rows.join(right, F.col("source").eqNullSafe(F.col("_planned")), how).drop("_planned")
