"""Binary condition features kept current as condition records arrive.

A binary feature is an OR over a person's records. Every batch is therefore
stored as a delta, the features of its own records, and the table is the
largest flag per person over all deltas. Batches may come in any order, late
records only ever turn flags on, and a record merged twice changes nothing.

Every merge writes its delta to a fresh folder, then a commit record to its own
fresh folder under `_commits`. A run that stops between the two leaves an
unreferenced folder and the batch is redone on resume; Spark's file commit
protocol hides half-written commit records from readers. After COMPACT_AFTER
deltas the whole table is written as one. Nothing is overwritten or deleted.

Two drivers use the merge: `merge_batches` (batches of a table, one per
`loaded_at` day, week or month) and `start_stream` (a Structured Streaming
query whose micro-batches are merged by `foreachBatch`, with the stream's
own checkpoint recording progress).
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.plans.features import condition_features

COMMITS = "_commits"
COMMIT_SCHEMA = "batch string, version string, committed_at long, loaded_to timestamp, whole boolean"
COMPACT_AFTER = 50
EVENT_COLUMNS = ["person_id", "condition_occurrence_id", "condition_concept_name", "condition_duration"]


def commits(spark: SparkSession, root: str) -> list[Row]:
    """Commit records of the table at `root`, oldest first: one per merge."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{root}/{COMMITS}")
        return log.orderBy("committed_at", "version").collect()
    except AnalysisException:
        return []


def current_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The merged table, or None before the first commit."""
    log = commits(spark, root)
    if not log:
        return None
    start = max((i for i, r in enumerate(log) if r["whole"]), default=0)
    deltas = spark.read.parquet(*[r["version"] for r in log[start:]])
    flags = [c for c in deltas.columns if c != "person_id"]
    return deltas.groupBy("person_id").agg(*[F.max(c).alias(c) for c in flags]).select(*deltas.columns)


def commit(spark: SparkSession, root: str, table: DataFrame, batch: str, loaded_to: datetime | None = None,
           whole: bool = False) -> None:
    """Write `table` as a delta, or as the whole table, then record it."""
    version = f"{root}/version-{uuid.uuid4().hex}"
    table.write.mode("errorifexists").parquet(version)
    record = spark.createDataFrame([(batch, version, time.time_ns(), loaded_to, whole)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("errorifexists").parquet(f"{root}/{COMMITS}/commit-{uuid.uuid4().hex}")


def merge_batch(spark: SparkSession, root: str, events: DataFrame, concept_set: DataFrame, batch: str,
                loaded_to: datetime | None = None) -> None:
    """Merge one batch of condition records."""
    commit(spark, root, condition_features(events.select(*EVENT_COLUMNS), concept_set, "binary"), batch, loaded_to)
    log = commits(spark, root)
    if len(log) - max((i for i, r in enumerate(log) if r["whole"]), default=0) > COMPACT_AFTER:
        commit(spark, root, current_table(spark, root), batch, loaded_to, whole=True)


def merge_batches(spark: SparkSession, root: str, events: DataFrame, concept_set: DataFrame,
                  unit: str = "day") -> DataFrame | None:
    """Merge the records of `events` loaded since the last merge, and return the table.

    A batch is the records of one `loaded_at` day, week or month, a filter that
    reaches the parquet scan. Each commit keeps the latest load time merged; the
    next run starts with that very time, so that records which arrive later
    within the same batch are not missed. Records without a load time are
    merged by every run.
    """
    merged = max((r["loaded_to"] for r in commits(spark, root) if r["loaded_to"]), default=None)
    due = events if merged is None else events.where(F.col("loaded_at").isNull() | (F.col("loaded_at") >= F.lit(merged)))
    spans = (due.groupBy(F.date_trunc(unit, "loaded_at").alias("start")).agg(F.max("loaded_at").alias("last"))
             .orderBy("start").collect())  # one row per batch
    for span in spans:
        if span["start"] is None:
            merge_batch(spark, root, due.where(F.col("loaded_at").isNull()), concept_set, "no load time")
        else:
            rows = due.where(F.col("loaded_at").between(F.lit(span["start"]), F.lit(span["last"])))
            merge_batch(spark, root, rows, concept_set, span["start"].strftime("%Y-%m-%d"), span["last"])
    return current_table(spark, root)


def start_stream(events: DataFrame, concept_set: DataFrame, root: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Merge a stream of condition records into the table at `root`.

    Each micro-batch is merged under its batch id; the checkpoint records
    which input has been consumed, so a restart resumes where it stopped; a
    replayed micro-batch changes nothing.
    """
    spark = events.sparkSession

    def merge(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(spark, root, batch_df, concept_set, f"stream-{batch_id:012d}")

    writer = events.select(*EVENT_COLUMNS).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
