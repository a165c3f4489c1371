"""Incremental and streaming condition features equal the batch features."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cohortkit.plans import condition_updates, features
from cohortkit.plans.features import condition_features
from cohortkit.sources.tables import Tables
from cohortkit.streaming.condition_features import commits, current_table, merge_batches, start_stream

SCHEMA = ("person_id string, condition_occurrence_id long, condition_concept_name string, "
          "condition_duration int, loaded_at timestamp")


@pytest.fixture(scope="module")
def concept_set(spark, sf0001):
    return Tables(spark, sf0001).concept_set


@pytest.fixture(scope="module")
def events(spark, concept_set):
    # Made-up records over three load days: a late record for p1, a repeated
    # delivery of occurrence 2, a name in no set, and a null name.
    names = [r["concept_name"] for r in concept_set.where(F.col("domain_id") == "Condition")
             .select("concept_name").distinct().orderBy("concept_name").limit(3).collect()]
    d = [datetime(2021, 1, 1), datetime(2021, 1, 2), datetime(2021, 1, 3)]
    rows = [("p1", 1, names[0], 5, d[0]), ("p2", 2, names[1], 3, d[0]), ("p2", 2, names[1], 3, d[1]),
            ("p3", 3, "made-up condition", 1, d[1]), ("p4", 4, None, 2, d[1]),
            ("p1", 5, names[2], 9, d[2])]
    return spark.createDataFrame(rows, SCHEMA)


def _same(a, b):
    a, b = a.select(*sorted(a.columns)), b.select(*sorted(a.columns))
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _root():
    return os.path.join(tempfile.mkdtemp(prefix="cohortkit-inc-"), "table")


def test_batches_merge_to_the_batch_result(spark, events, concept_set):
    root = _root()
    out = merge_batches(spark, root, events, concept_set)
    assert _same(out, condition_features(events, concept_set, "binary"))


def test_records_that_arrive_later_in_a_merged_month_count(spark, events, concept_set):
    root = _root()
    first_day = events.where(F.col("loaded_at") < F.lit(datetime(2021, 1, 2)))
    merge_batches(spark, root, first_day, concept_set, "month")
    assert _same(current_table(spark, root), condition_features(first_day, concept_set, "binary"))
    for _ in range(2):
        out = merge_batches(spark, root, events, concept_set, "month")
        assert _same(out, condition_features(events, concept_set, "binary"))


def test_compaction_keeps_the_table(spark, events, concept_set, monkeypatch):
    monkeypatch.setattr("cohortkit.streaming.condition_features.COMPACT_AFTER", 1)
    root = _root()
    out = merge_batches(spark, root, events, concept_set)
    assert any(r["whole"] for r in commits(spark, root))
    assert _same(out, condition_features(events, concept_set, "binary"))


def test_jobs_resume_and_read_a_folder_of_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="cohortkit-folder-")
    tables = Tables(spark, sf0001)
    tables.concept_set.write.parquet(f"{folder}/concept_set.parquet")
    rows = tables.condition_events.repartition(2)
    rows.where("loaded_at < '2022-01-15'").write.parquet(f"{folder}/condition_events.parquet")
    jobs = [condition_updates.condition_features_stream,
            lambda *x: condition_updates.condition_features_incremental(*x, unit="year")]
    for job in jobs:
        assert _same(job(spark, folder), features.condition_features_binary(spark, folder))
    rows.where("loaded_at >= '2022-01-15'").write.mode("append").parquet(f"{folder}/condition_events.parquet")
    for job in jobs:
        assert _same(job(spark, folder), features.condition_features_binary(spark, folder))


def test_small_files_share_a_batch(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="cohortkit-files-")
    tables = Tables(spark, sf0001)
    tables.concept_set.write.parquet(f"{folder}/concept_set.parquet")
    tables.condition_events.repartition(6).write.parquet(f"{folder}/condition_events.parquet")
    assert _same(condition_updates.condition_features_stream(spark, folder), features.condition_features_binary(spark, folder))
    assert len(commits(spark, condition_updates._home(spark, "stream", folder))) == 1


def test_stream_drops_records_loaded_too_late(spark, sf0001):
    tables = Tables(spark, sf0001)
    in_time = tables.condition_deliveries.where(
        "loaded_at <= cast(condition_start_date as timestamp_ntz) + interval 400 days")
    expected = condition_features(in_time, tables.concept_set, "binary")
    for _ in range(2):  # the second call starts from the first one's checkpoint
        assert _same(condition_updates.condition_features_stream_late(spark, sf0001), expected)
    assert in_time.count() < tables.condition_deliveries.count()


def test_stream_and_restart_from_checkpoint(spark, events, concept_set):
    src = tempfile.mkdtemp(prefix="cohortkit-src-")
    events.where(F.col("loaded_at") < F.lit(datetime(2021, 1, 3))).write.parquet(f"{src}/part-a")
    stream = spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").parquet(src)
    root, ck = _root(), os.path.join(tempfile.mkdtemp(prefix="cohortkit-ck-"), "ck")
    start_stream(stream, concept_set, root, ck).awaitTermination()
    events.where(F.col("loaded_at") >= F.lit(datetime(2021, 1, 3))).write.parquet(f"{src}/part-b")
    start_stream(stream, concept_set, root, ck).awaitTermination()
    assert _same(current_table(spark, root), condition_features(events, concept_set, "binary"))
