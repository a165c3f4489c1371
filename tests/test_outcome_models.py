"""Outcome models on a small made-up feature table with known structure."""

from __future__ import annotations

import math

import pytest

from cohortkit.plans import outcome_models as om
from cohortkit.plans.cohort import LABEL

FEATURES = ["constant", "signal", "noise"]


@pytest.fixture(scope="module")
def table(spark):
    # Made-up persons: `signal` equals the label, `constant` never changes,
    # `noise` cycles independently of the label.
    rows = [(f"p{i:04d}", 1.0, float(i % 2), float((i * 7) % 5), i % 2) for i in range(400)]
    return spark.createDataFrame(rows, f"person_id string, constant double, signal double, noise double, {LABEL} int")


def test_lasso_gives_constant_feature_zero(table):
    rows = {r.feature: r for r in om.lasso_scores(table, FEATURES).collect()}
    assert rows["constant"].score == 0.0 and rows["constant"].selected == 0
    assert rows["signal"].selected == 1
    assert all(r.method == "Lasso" and r.model == "Logistic Regression" for r in rows.values())


def test_forest_importances_are_normalised_and_rank_the_signal_first(table):
    rows = {r.feature: r for r in om.forest_importance_scores(table, FEATURES, trees=20).collect()}
    assert math.isclose(sum(r.score for r in rows.values()), 1.0, abs_tol=1e-9)
    assert all(r.score >= 0 for r in rows.values())
    assert rows["constant"].score == 0.0
    assert max(rows.values(), key=lambda r: r.score).feature == "signal"


def test_forest_rows_remember_their_nodes_and_get_the_same_trees(table):
    (rows,) = om.indexed(table, [om.with_target(table)], FEATURES)
    forest = om.ESTIMATORS["random_forest"]({"numTrees": 5, "maxDepth": 12})
    assert forest.getCacheNodeIds()

    def trees(estimator):
        return [tree.toDebugString.split("\n", 1)[1] for tree in estimator.fit(rows).trees]

    assert trees(forest) == trees(forest.copy().setCacheNodeIds(False))


def test_scores_predict_one_exactly_above_one_half(table):
    out = om.fit_and_score("random_forest", {"numTrees": 10, "maxDepth": 5}, table, table, FEATURES).collect()
    assert len(out) == 400
    for r in out:
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == int(r.probability > 0.5)


def test_tuning_report_has_every_scope_and_metric_in_range(spark, table):
    grid = om._grid(maxDepth=[2, 5], impurity=["gini", "entropy"])
    report, params, preds = om.tune(spark, table, FEATURES, "decision_tree", grid)
    rows = report.collect()
    metrics = {(r.scope, r.metric): r.value for r in rows}
    for scope in ("baseline_test", "tuned_test", "tuned_all"):
        for m in om.METRICS:
            assert 0.0 <= metrics[(scope, m)] <= 1.0
    chosen = {r.metric: (r.value, r.text_value) for r in rows if r.scope == "best_param"}
    assert chosen["maxDepth"] in ((2.0, None), (5.0, None)) and chosen["impurity"] in ((None, "gini"), (None, "entropy"))
    assert all(r.text_value is None for r in rows if r.scope != "best_param")
    best = {r.param: r.value for r in params.collect()}
    assert int(best["maxDepth"]) in (2, 5) and best["impurity"] in ("gini", "entropy")
    assert metrics[("tuned_test", "accuracy")] == 1.0
    assert preds.count() > 0


def test_subgroup_metrics_by_hand(spark):
    # Made-up scores: group a has a tie between a positive and a negative, b only negatives, c nobody.
    rows = [(1.0, 0.9, 1, 0, 0), (1.0, 0.4, 1, 0, 0), (0.0, 0.4, 1, 1, 0), (0.0, 0.6, 0, 1, 0)]
    scored = spark.createDataFrame(rows, f"{om.Y} double, probability_1 double, a int, b int, c int")
    a, b, c = (tuple(r) for r in om.subgroup_metrics(scored, ["a", "b", "c"]).collect())
    assert a == ("a", 3, 2, pytest.approx(1.7 / 3), 0.5, 0.0, pytest.approx(0.75))
    assert b == ("b", 2, 0, pytest.approx(0.5), None, 0.5, None)
    assert c == ("c", 0, 0, None, None, None, None)
