"""Support vector machines fitted together, against one fitted alone."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.sql import functions as F

from cohortkit.operators.fold_svm import fold_svms
from cohortkit.operators.models import VEC, assemble
from cohortkit.plans import district_models as dm


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows with noisy labels, so that no line parts them.
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 4)).round(1)
    y = (x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(size=600) > 0).astype(int)
    return spark.createDataFrame([(f"p{i:03d}", i % 3, int(y[i]), float(y[i]), *map(float, x[i])) for i in range(600)],
                                 "person_id string, fold int, place int, _y double, a double, b double, c double, d double").coalesce(1).cache()


def test_machines_fitted_together_reach_the_loss_of_one_fitted_alone(rows):
    features, c = ["a", "b", "c", "d"], 0.1
    counts = {r.fold: r["count"] for r in rows.groupBy("fold").count().collect()}
    models = fold_svms(rows, features, "place", 2, counts, [c, 10.0])
    assert set(models) == {(w, fold) for w in (c, 10.0) for fold in range(3)}
    fit = rows.where("fold != 1")
    known = fit.toPandas()
    alone = LinearSVC(featuresCol=VEC, labelCol="_y", regParam=1 / (c * len(known)), standardization=False).fit(
        assemble(fit, features))

    def loss(w: np.ndarray, b: float) -> float:
        gap = 1 - (2 * known["place"] - 1) * (known[features].to_numpy() @ w + b)
        return float(w @ w / 2 + c * np.maximum(gap, 0).sum())

    assert loss(models[c, 1].weights[:, 1], models[c, 1].intercept[1]) <= 1.01 * loss(
        alone.coefficients.toArray(), alone.intercept)


def test_a_search_takes_as_many_passes_for_many_penalties_as_for_few(spark, rows):
    train = rows.withColumn("label_math", F.col("place") * 2 - 1)
    spark.sparkContext.setJobGroup("penalties", "search")
    accuracy = dm.svm_accuracy(train, ["a", "b", "c", "d"], [0.01, 0.1, 1.0, 10.0, 100.0])
    spark.sparkContext.setJobGroup("other", "other")
    assert len(accuracy) == 5 and min(accuracy) > 0.5
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("penalties")) < 80
