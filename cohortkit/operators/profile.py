"""Table profiles computed in one aggregate pass over the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, Spark SQL type, non-null count, rows."""
    names = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(names)])
    long = counts.unpivot(["_rows"], [f"_nn{i}" for i in range(len(names))], "_slot", "non_null")
    meta = df.sparkSession.createDataFrame(
        [(f"_nn{i}", c, i + 1, f.dataType.simpleString()) for i, (c, f) in enumerate(zip(names, df.schema))],
        "_slot string, column_name string, position int, data_type string")
    return (long.join(F.broadcast(meta), "_slot")
            .select("column_name", "position", "data_type", F.col("non_null").cast("bigint"),
                    F.col("_rows").cast("bigint").alias("rows")))


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows that are null (or NaN for float columns) and their share."""
    names = df.columns

    def missing(c, t):
        col = F.col(f"`{c}`")
        if isinstance(t, (DoubleType, FloatType)):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(missing(c, f.dataType)).alias(f"_m{i}")
                      for i, (c, f) in enumerate(zip(names, df.schema))])
    long = counts.unpivot(["_rows"], [f"_m{i}" for i in range(len(names))], "_slot", "null_rows")
    meta = df.sparkSession.createDataFrame([(f"_m{i}", c) for i, c in enumerate(names)],
                                           "_slot string, column_name string")
    return (long.join(F.broadcast(meta), "_slot")
            .select("column_name", F.col("null_rows").cast("bigint"),
                    F.when(F.col("_rows") == 0, F.lit(0.0))
                    .otherwise(F.col("null_rows") / F.col("_rows")).alias("null_share")))
