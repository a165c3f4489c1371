"""Jobs that keep the binary condition feature table current.

Both end with the table equal to the batch job's binary condition features
over all records; they differ in how new records arrive. Each keeps its table
in one place per data folder under the output root, so the next call goes on
where the last one ended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import output_root
from cohortkit.sources.tables import Tables, read_table, table_path
from cohortkit.streaming.condition_features import current_table, merge_batches, start_stream

BATCH_BYTES = 2**30  # each batch costs several jobs, so small files share one


def condition_features_incremental(spark: SparkSession, data_dir: str, unit: str = "month") -> DataFrame:
    """Merge the condition records loaded since the last call, one batch per
    `loaded_at` month (day and week also work)."""
    t = Tables(spark, data_dir)
    return merge_batches(spark, _home(spark, "incremental", data_dir), t.condition_events, t.concept_set, unit)


def condition_features_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the condition records as a file stream and merge every micro-batch;
    returns the table once all available input has been processed."""
    return _merge_stream(spark, data_dir, _record_stream(spark, data_dir, "condition_events"), "stream")


def condition_features_stream_late(spark: SparkSession, data_dir: str, max_days: int = 400) -> DataFrame:
    """The same table from the stream of slow sources, without the records
    loaded more than `max_days` days after midnight of their start date.

    Lateness is a record's own, so a plain filter decides it: unlike a
    watermark it does not depend on what arrived before.
    """
    deadline = F.col("condition_start_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(max_days))
    records = _record_stream(spark, data_dir, "condition_deliveries").where(F.col("loaded_at") <= deadline)
    return _merge_stream(spark, data_dir, records, f"stream_{max_days}_days")


def _record_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table as a stream, up to BATCH_BYTES of files per trigger. It may be one file or a folder of files."""
    path = table_path(data_dir, table)
    return (spark.readStream.schema(read_table(spark, data_dir, table).schema).option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(f"{path[:-1]}[{path[-1]}]"))  # a stream takes a single file only as a pattern


def _merge_stream(spark: SparkSession, data_dir: str, records: DataFrame, kind: str) -> DataFrame:
    root = _home(spark, kind, data_dir)
    start_stream(records, Tables(spark, data_dir).concept_set, root, f"{root}/_checkpoint").awaitTermination()
    return current_table(spark, root)


def _home(spark: SparkSession, kind: str, data_dir: str) -> str:
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{output_root(spark)}/condition_features_{kind}/{source}"
