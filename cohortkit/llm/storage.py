"""Intermediate results shared by driver and executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cohortkit.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once under the session's checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs only its own
    tasks and the work before this point never runs twice.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
