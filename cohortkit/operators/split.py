"""Reproducible train/test splits and cross-validation folds.

Assignments depend only on a seeded hash of the row key, never on row order,
partitioning or a random generator's state, so reruns, repartitioning and
other engines give the same split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.exprs import hash_key
from cohortkit.operators.joins import broadcast_if_small
from cohortkit.operators.ranking import global_positions

TRAIN, TEST = "train", "test"


def hash_split(df: DataFrame, key: str, seed: str = "42", train_pct: int = 80) -> DataFrame:
    """split = 'train' when hash(seed, key) mod 100 < train_pct, else 'test'."""
    return df.withColumn(
        "split", F.when(F.pmod(hash_key(key, seed), F.lit(100)) < train_pct, F.lit(TRAIN))
        .otherwise(F.lit(TEST)))


def kfold(df: DataFrame, key: str, k: int = 5, seed: str = "42") -> DataFrame:
    """fold = hash(seed, key) mod k."""
    return df.withColumn("fold", F.pmod(hash_key(key, seed), F.lit(k)).cast("int"))


def exact_stratified_split(df: DataFrame, key: str, stratum: str, seed: str = "123",
                           train_fraction: float = 0.8) -> DataFrame:
    """Within each stratum of n rows exactly floor(train_fraction * n) rows,
    first in (hash(seed, key), key) order, go to train.

    The rank inside a stratum comes from a distributed global sort, not from
    a window holding a whole stratum in one task.
    """
    keyed = df.withColumn("_h", hash_key(key, seed))
    ranked = global_positions(keyed, [F.col(stratum).asc_nulls_first(), "_h", key], "_pos")
    stats = (ranked.groupBy(F.col(stratum).alias("_stratum"))
             .agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
             .withColumn("_n_train", F.floor(F.col("_n") * F.lit(train_fraction))))
    joined = ranked.join(broadcast_if_small(stats), F.col(stratum).eqNullSafe(F.col("_stratum")))
    return joined.select(
        *df.columns,
        F.when(F.col("_pos") - F.col("_start") < F.col("_n_train"), F.lit(TRAIN))
        .otherwise(F.lit(TEST)).alias("split"))
