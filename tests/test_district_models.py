"""District label models: laws that hold whatever the fitted weights are."""

from __future__ import annotations

import math

import numpy as np

from cohortkit.operators.knn import approximate_neighbours, exact_neighbours, vote
from cohortkit.plans import district_models as dm


def test_linear_svm_prediction_is_argmax_of_margins(spark, sf001):
    rows = dm.linear_svm_classify(spark, sf001, grid=(1.0,)).collect()
    assert rows
    names = {-1: "margin_loss", 0: "margin_expected", 1: "margin_gain"}
    for r in rows:
        margins = {c: r[n] for c, n in names.items()}
        assert r.prediction == max(margins, key=lambda c: (margins[c], -list(names).index(c)))


def test_rbf_probabilities_sum_to_one_and_pick_the_prediction(spark, sf001):
    rows = dm.rbf_svm_probabilities(spark, sf001, out_dims=32).collect()
    assert rows
    for r in rows:
        p = {-1: r.p_loss, 0: r.p_expected, 1: r.p_gain}
        assert math.isclose(sum(p.values()), 1.0, abs_tol=1e-9)
        assert all(0.0 <= v <= 1.0 for v in p.values())
        assert p[r.prediction] == max(p.values())


def test_approximate_knn_agrees_with_exact(spark, sf01):
    d, feats = dm.model_table(spark, sf01)
    d = d.cache()
    train, test = d.where("split = 'train'"), d.where("split = 'test'")
    args = train, test, "district_id", "label_math", feats, 3
    exact, approx = exact_neighbours(*args).cache(), approximate_neighbours(*args).cache()
    true, found = ({r.qid: {n.rid for n in r.nn} for r in nn.collect()} for nn in (exact, approx))
    assert set(true) == set(found)
    assert np.mean([len(true[q] & found[q]) / 3 for q in true]) >= 0.8
    labels, guesses = ({r.qid: r.prediction for r in vote(nn).collect()} for nn in (exact, approx))
    assert np.mean([labels[q] == guesses[q] for q in labels]) >= 0.9


def test_exact_knn_is_the_same_in_small_blocks(spark):
    # Made-up points on a line, some at equal distances.
    points = spark.createDataFrame([(i, i % 3, float(i // 2)) for i in range(40)], "id long, label int, x double")
    whole, cut = (exact_neighbours(points, points, "id", "label", ["x"], 3, rows).collect() for rows in (100, 7))
    assert {r.qid: r.nn for r in whole} == {r.qid: r.nn for r in cut}
    assert [n.rid for n in next(r for r in cut if r.qid == 10).nn] == [10, 11, 8]


def test_fourier_features_approximate_the_radial_kernel(spark):
    # Made-up points: two close together, one far away.
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.1, 0.0), (3, 3.0, 3.0)], "id long, a double, b double")
    mapped, names = dm.fourier_features(df, ["a", "b"], ["id"], out_dims=4096, gamma=0.5)
    z = {r.id: np.array([r[n] for n in names]) for r in mapped.collect()}
    for i, j in [(1, 2), (1, 3), (2, 3)]:
        x = {1: (0.0, 0.0), 2: (0.1, 0.0), 3: (3.0, 3.0)}
        d2 = sum((u - v) ** 2 for u, v in zip(x[i], x[j]))
        assert abs(float(z[i] @ z[j]) - math.exp(-0.5 * d2)) < 0.06


def test_leaderboard_ranks_five_families_with_metrics_in_range(spark, sf001):
    grid = {family: points[:2] for family, points in dm.LEADERBOARD_GRID.items()}
    rows = dm.cv_model_leaderboard(spark, sf001, grid).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4, 5]
    assert {r.model for r in rows} == set(grid)
    for r in rows:
        assert all(0.0 <= v <= 1.0 for v in (r.accuracy, r.precision, r.recall, r.f1, r.auc_ovr))
        assert -1.0 <= r.mcc <= 1.0
    best_first = sorted(rows, key=lambda r: r["rank"])
    assert [r.mcc for r in best_first] == sorted((r.mcc for r in rows), reverse=True)


def test_folds_count_all_rows_although_fits_are_bounded(spark):
    # Made-up districts; the label follows the sign of x, so ridge gets every row of every fold right.
    rows = [(i, i % 4, (-1, 1)[i % 2], float((-1, 1)[i % 2]) * (1 + i % 5)) for i in range(200)]
    train = spark.createDataFrame(rows, "district_id long, fold int, label_math int, x double")
    assert dm.grid_accuracy(train, ["x"], [("Ridge", {"alpha": 1.0}), ("KNN", {"k": 1})], 40) == [1.0, 1.0]
