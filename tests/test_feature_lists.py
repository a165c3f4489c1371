"""Feature list text: exact round trips, odd items included."""

from __future__ import annotations

from cohortkit.functions.exprs import feature_list_text, parse_feature_list
from cohortkit.plans import feature_jobs, records


def test_round_trip_with_odd_items(spark):
    lists = [["age", "fever_cond"], [], ["it's", 'say "hi"', "back\\slash", "a, b", "[x]"], None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "id int, items array<string>")
    out = df.select("id", "items", feature_list_text("items").alias("text"))
    rows = out.select("id", "items", "text", parse_feature_list("text").alias("back")).orderBy("id").collect()
    assert rows[0].text == "['age', 'fever_cond']"
    assert rows[1].text == "[]"
    for r in rows[:3]:
        assert r.back == r["items"]
    assert rows[3].text is None and rows[3].back is None


def test_report_lists_parse_back_to_the_selected_features(spark, sf001):
    out = feature_jobs.parse_feature_list_text(spark, sf001).collect()
    table, names = feature_jobs.training_table(spark, sf001)
    chosen = sorted(r.feature for r in feature_jobs.variance_selection(table, names).collect() if r.selected)
    assert [r.features for r in out] == ([chosen] if chosen else [])


def test_one_hot_has_a_column_per_observed_value(spark, sf001):
    from cohortkit.sources.tables import Tables
    out = records.one_hot_observed(spark, sf001)
    pats = Tables(spark, sf001).record_patients
    races = {r.RACE for r in pats.select("RACE").distinct().collect()}
    assert {c for c in out.columns if c.startswith("race_")} == {f"race_{v}" for v in races}
    assert out.count() == pats.count()
    row_sums = out.selectExpr(" + ".join(f"`race_{v}`" for v in races) + " as s").distinct().collect()
    assert [r.s for r in row_sums] == [1]
