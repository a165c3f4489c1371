"""Exact quantiles of columns that one value dominates."""

from __future__ import annotations

import numpy as np
import pytest

from cohortkit.operators.ranking import exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.9, 1.0]


def test_quantiles_of_mostly_equal_values_equal_numpy(spark):
    rng = np.random.default_rng(8)
    groups = {"zeros": np.where(rng.random(3000) < 0.9, 0.0, rng.normal(size=3000)), "few": np.array([3.0, -1.0]),
              "one": np.array([7.0]), "spread": rng.normal(size=500)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("few", None), ("few", float("nan"))]
    frame = spark.createDataFrame(rows, "g string, v double").repartition(6)
    got = {r.g: [r[f"q_{i}"] for i in range(len(PROBS))] for r in exact_quantiles(frame, "v", PROBS, ["g"]).collect()}
    assert got == {g: pytest.approx(np.quantile(values, PROBS).tolist()) for g, values in groups.items()}
    whole = exact_quantiles(frame, "v", [0.5]).first()
    assert whole.q_0 == pytest.approx(np.median(np.concatenate(list(groups.values()))))
