"""Spark ML building blocks shared by the model jobs.

Estimators are Spark ML's own (distributed fits, models broadcast for
scoring).
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VEC = "features_vec"


def assemble(df: DataFrame, features: Sequence[str], out: str = VEC) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(
        df.withColumns({f: F.col(f).cast("double") for f in features}))


def argmax_class(scores: dict) -> Column:
    """Class whose score is largest (the first listed class wins ties)."""
    items = list(scores.items())
    best = F.struct(items[0][1].alias("s"), F.lit(0).alias("neg_i"))
    for i, (_, s) in enumerate(items[1:], start=1):
        best = F.greatest(best, F.struct(s.alias("s"), F.lit(-i).alias("neg_i")))
    idx = -best["neg_i"]
    expr = F.lit(items[0][0])
    for i, (c, _) in enumerate(items):
        expr = F.when(idx == i, F.lit(c)).otherwise(expr)
    return expr


def parallel_map(fn, items, workers: int = 8) -> list:
    """Run independent Spark fits concurrently from driver threads (as Spark
    ML's own `parallelism` does); each fit is itself a distributed job."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))
