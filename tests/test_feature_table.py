"""Feature selection on small made-up tables."""

from __future__ import annotations

from cohortkit.operators.feature_table import variance_selection
from cohortkit.plans.feature_jobs import code_features


def test_variance_equal_to_the_threshold_counts(spark):
    for size in (5, 35, 1005):
        rows = [(int(i % 5 == 0), int(i % 10 == 0), None) for i in range(size)]
        found = variance_selection(spark.createDataFrame(rows, "fifth int, rare int, empty int").repartition(3),
                                   ["fifth", "rare", "empty"], 0.16).collect()
        assert [r.selected for r in found] == [1, int(size == 5), 0]


def test_a_stored_numbering_skips_unknown_codes_and_ignores_holdout_records(spark):
    # Made-up records: code c is only known from hold-out persons, one delivery came twice.
    events = "condition_occurrence_id long, person_id string, condition_concept_id string, condition_concept_name string"
    rows = [(1, "t1", "b", "x"), (1, "t1", "b", "x"), (2, "t1", "b", "y"), (3, "t2", "a", "x"), (4, "t2", "0", None),
            (5, "h1", "a", "x"), (6, "h1", "c", "x"), (7, "h2", "c", "x"), (8, "gone", "a", "x"), (9, "none", "b", "x")]
    persons = spark.createDataFrame([("t1", "train"), ("t2", "train"), ("h1", "test"), ("h2", "test"), ("none", None)],
                                    "person_id string, cohort string")
    numbers, features = code_features(spark.createDataFrame(rows, events), persons)
    assert {tuple(r) for r in numbers.collect()} == {("b", 0), ("0", 1), ("a", 2)}
    got = {tuple(r) for r in features.collect()}
    assert got == {("t1", "train", "b", 0, 2), ("t2", "train", "0", 1, 1), ("t2", "train", "a", 2, 1), ("h1", "test", "a", 2, 1)}
    more = spark.createDataFrame([*rows, (10, "h2", "b", "x"), (11, "h2", "b", "x")], events)
    assert {tuple(r) for r in code_features(more, persons)[0].collect()} == {("b", 0), ("0", 1), ("a", 2)}
