"""Cohort studies on small made-up rows, with expected rows worked out by hand or by brute force."""

from __future__ import annotations

import datetime
import math

import numpy as np

from cohortkit.plans.quality import approx_duration_quantiles, approx_persons_per_concept
from cohortkit.plans.studies import drift_report, nearest_controls, treatment_eras
from cohortkit.sources.tables import Tables


def day(n: int) -> datetime.date:
    return datetime.date(2021, 1, 1) + datetime.timedelta(days=n)


def test_eras_allow_the_gap_and_count_uncovered_days(spark):
    exposures = spark.createDataFrame([
        (1, "p", "heparin", day(0), day(4)), (1, "p", "heparin", day(0), day(4)),  # delivered twice
        (2, "p", "heparin", day(34), day(30)),  # ends before its start: one day, 30 days after the last
        (3, "p", "heparin", day(65), None),  # 31 days later: a new era
        (4, "p", "aspirin", day(1), day(2)), (5, "p", None, day(1), day(2))],
        "drug_exposure_id long, person_id string, drug_concept_name string, drug_exposure_start_date date, "
        "drug_exposure_end_date date")
    sets = spark.createDataFrame([("heparin", "heparin_drug"), ("heparin", "any_drug")], "match_value string, set_name string")
    rows = sorted(tuple(r) for r in treatment_eras(exposures, sets).collect())
    assert rows == [(("p"), s, *era) for s in ("any_drug", "heparin_drug")
                    for era in ((day(0), day(34), 2, 29), (day(65), day(65), 1, 0))]


def test_nearest_controls_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(f"p{i}", str(rng.integers(3)), day(int(rng.integers(12)) ** 2), bool(rng.random() < 0.3)) for i in range(150)]
    rows += [("alone", "9", day(0), True), ("undated", "1", None, True), ("undated control", "1", None, False)]
    expected = []
    for case, profile, when, is_case in rows:
        if is_case and when:
            near = sorted((abs((d - when).days), c) for c, p, d, other in rows if p == profile and d and not other)[:3]
            expected += [(case, i + 1, c, apart) for i, (apart, c) in enumerate(near)]
    df = spark.createDataFrame(rows, "person_id string, profile string, day date, is_case boolean")
    assert sorted(tuple(r) for r in nearest_controls(df, 3).collect()) == sorted(expected)


def test_drift_equals_brute_force_and_flips_with_the_sides(spark):
    rng = np.random.default_rng(5)
    sides = [np.column_stack([rng.integers(0, high, n), rng.integers(0, 2, n), np.full(n, 7)])
             for n, high in ((80, 9), (50, 14))]
    names = ["days", "flag", "constant"]
    train, holdout = (spark.createDataFrame([[int(v) for v in r] for r in s], ", ".join(f"{n} int" for n in names))
                      for s in sides)
    there = {r.feature: r for r in drift_report(train, holdout, names).collect()}
    back = {r.feature: r for r in drift_report(holdout, train, names).collect()}
    for i, name in enumerate(names):
        a, b = (s[:, i] for s in sides)
        row = there[name]
        assert math.isclose(row.train_mean, a.mean()) and math.isclose(row.holdout_mean, b.mean())
        gap = max(abs((a <= x).mean() - (b <= x).mean()) for x in np.union1d(a, b))
        assert math.isclose(row.max_gap, gap, abs_tol=1e-12)
        if name == "constant":
            assert row.std_difference is None
        else:
            assert math.isclose(row.std_difference, (b.mean() - a.mean()) / math.sqrt((a.var() + b.var()) / 2))
            assert math.isclose(back[name].std_difference, -row.std_difference)
    empty = {r.feature: r for r in drift_report(train, holdout.limit(0), names).collect()}
    assert empty["days"].train_mean is not None and empty["days"].holdout_mean is None
    assert empty["days"].std_difference is None and empty["days"].max_gap is None


def test_approximate_jobs_stay_near_the_exact_values(spark, sf0001):
    events = Tables(spark, sf0001).condition_events
    exact = {r[0]: r[1] for r in events.selectExpr("condition_concept_id c", "person_id").distinct().groupBy("c").count().collect()}
    found = {r.condition_concept_id: r.persons for r in approx_persons_per_concept(spark, sf0001).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[c] - n) <= max(1, 0.1 * n) for c, n in exact.items())
    for r in approx_duration_quantiles(spark, sf0001).collect():
        assert r.n > 0 and r.p25 <= r.p50 <= r.p75 <= r.p90
