"""Reading and writing tables: nothing is lost, changed or silently null."""

from __future__ import annotations

import datetime

import pytest

from cohortkit.functions.exprs import parse_record_time
from cohortkit.plans.quality import export_csv, null_profile, schema_profile
from cohortkit.sources.tables import Tables

# Made-up cells that a careless CSV round trip changes.
CELLS = ["plain", " spaces around ", "", None, "a,b", 'say "so"', "two\nlines", "dos\r\nlines", "back\\", "\\", '"', "NULL", "'"]


@pytest.mark.parametrize("separator", [",", ";"])
def test_csv_keeps_every_cell(spark, separator):
    rows = [(i, c, i / 3) for i, c in enumerate(CELLS)] + [(None, None, None)]
    df = spark.createDataFrame(rows, "n int, cell string, share double")
    again = export_csv(df, "cells", separator)
    assert again.schema == df.schema
    assert sorted(again.collect(), key=str) == sorted(df.collect(), key=str)


def test_profiles_tell_the_columns_of_the_file(spark, tmp_path):
    spark.createDataFrame([("1", 5), ("2", None)], "person_id string, extra int").write.parquet(
        f"{tmp_path}/person.parquet")
    assert {(r.column_name, r.data_type, r.non_null) for r in schema_profile(spark, str(tmp_path)).collect()} == {
        ("person_id", "string", 2), ("extra", "int", 1)}
    assert {(r.column_name, r.null_rows) for r in null_profile(spark, str(tmp_path)).collect()} == {
        ("person_id", 0), ("extra", 1)}


def test_a_table_without_a_declared_column_is_refused(spark, tmp_path):
    spark.createDataFrame([("1", "1960")], "person_id string, birth_year string").write.parquet(
        f"{tmp_path}/person.parquet")
    with pytest.raises(ValueError, match="year_of_birth"):
        Tables(spark, str(tmp_path)).person


def test_record_times_are_wall_times_in_any_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2021-03-14T02:30:00Z",), ("2021-03-14",), ("2021-02-30",), ("soon",)], "t string")
        times = [r[0] for r in df.select(parse_record_time("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert times == [datetime.datetime(2021, 3, 14, 2, 30), datetime.datetime(2021, 3, 14), None, None]
