"""Writing result tables.

A job writes its result as parquet into a fresh folder under the output root
and hands back the table read from those files: later steps start from the
stored data (lineage is cut) and the caller sees exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cohortkit.session import fresh_run_path


def store(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as table `name` and return the stored table."""
    spark = df.sparkSession
    path = fresh_run_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def store_side(df: DataFrame, name: str) -> str:
    """Write a side output (quarantine rows, metric reports); return its path."""
    path = fresh_run_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return path
