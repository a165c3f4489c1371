"""Classifiers of several classes, each fitted by Spark on all rows that it is given.

Every family gives one score per class, the likeliest class having the highest,
so that models of different kinds can be compared. Families without a form for
several classes fit one model per class against the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier, LinearSVC, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.knn import exact_neighbours
from cohortkit.operators.models import VEC, assemble, parallel_map

#: Fitted per class; n is the number of training rows. Spark averages the loss over them.
ONE_AGAINST_REST = {
    "Ridge": lambda n, alpha: LinearRegression(solver="normal", regParam=alpha / n, standardization=False),
    "Linear SVM": lambda n, c: LinearSVC(regParam=1 / (c * n), maxIter=50, tol=1e-4),
    "Gradient Boosting": lambda n, iters, depth: GBTClassifier(maxIter=iters, maxDepth=depth, stepSize=0.3, seed=42),
}


def class_scores(family: str, params: dict, train: DataFrame, rows: DataFrame, key: str, label: str,
                 features: Sequence[str], classes: Sequence[int]) -> DataFrame:
    """(key, label, scores): the class scores that a model fitted on `train` gives to every row.

    A class that `train` lacks gets the lowest score.
    """
    if family == "KNN":
        k = params["k"]
        shares = F.array(*(F.size(F.filter("nn", lambda n: n["rlabel"] == c)) / k for c in classes))
        near = exact_neighbours(train, rows, key, label, features, k)
        return rows.select(key, label).join(near.select(F.col("qid").alias(key), shares.alias("scores")), key)

    place = F.array_position(F.array(*map(F.lit, classes)), F.col(label)) - 1
    data = assemble(train, features).select(VEC, place.cast("double").alias("_class"), *[
        (place == i).cast("double").alias(f"_is_{i}") for i in range(len(classes))]).cache()
    n = max(data.count(), 1)
    scored = assemble(rows, features).select(key, label, VEC)
    if family == "Random Forest":
        forest = RandomForestClassifier(numTrees=params["trees"], maxDepth=params["depth"], seed=42, featuresCol=VEC,
                                        labelCol="_class").fit(data)
        scored = forest.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_s").transform(scored)
        scores = [_entry("_s", i) for i in range(len(classes))]
    else:
        models = parallel_map(lambda i: ONE_AGAINST_REST[family](n, **params).setFeaturesCol(VEC).setLabelCol(f"_is_{i}")
                              .fit(data), range(len(classes)))
        for i, model in enumerate(models):
            if family == "Ridge":
                model.setPredictionCol(f"_s{i}")
            else:
                model.setPredictionCol("").setRawPredictionCol(f"_s{i}")
            if family == "Gradient Boosting":
                model.setProbabilityCol("")
            scored = model.transform(scored)
        scores = [F.col(f"_s{i}") if family == "Ridge" else _entry(f"_s{i}", 1) for i in range(len(classes))]
    data.unpersist()
    return scored.select(key, label, F.array(*scores).alias("scores"))


def _entry(vector: str, place: int) -> Column:
    return F.coalesce(F.get(vector_to_array(vector), F.lit(place)), F.lit(float("-inf")))


def likeliest(scores: str, classes: Sequence[int]) -> Column:
    """The class with the highest score; the first listed one wins ties."""
    return F.element_at(F.array(*map(F.lit, classes)), F.array_position(scores, F.array_max(scores)).cast("int"))
