"""Models of the long-COVID outcome over a person feature table.

Input is a wide feature table: person_id, one numeric column per feature and
the label. Parts come from the seeded person_id hash of the stratified
cohort split (80 % train); grid points are chosen on a second hash split of
the training part (80 % fit, 20 % validation). Features with at most four
distinct training values are marked categorical (Spark's VectorIndexer), so
the tree learners split them by category.

Fits are Spark ML estimators (distributed); independent fits of a grid run
concurrently from driver threads. Only scalar results (areas, parameter
values, importances: one number per feature) reach the driver.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.operators.feature_table import feature_moments, standardized_columns
from cohortkit.operators.models import VEC, assemble, parallel_map
from cohortkit.operators.nested_trees import families, nested_scores
from cohortkit.operators.split import TEST, TRAIN, hash_split
from cohortkit.plans.cohort import (
    LABEL,
    assembled_names,
    dem_or_dia_features_wide,
    holdout_dem_or_dia_features_wide,
)
from cohortkit.plans.feature_jobs import training_table
from cohortkit.session import checkpoint_root
from cohortkit.sources.sinks import store, store_side
from cohortkit.sources.tables import Tables

IDX = "features_idx"
Y = "_y"
MAX_CATEGORIES = 4
SPLIT_SEED = "42"
VALIDATION_SEED = "42/validation"


def _grid(**axes) -> list[dict]:
    names = list(axes)
    return [dict(zip(names, values)) for values in itertools.product(*axes.values())]


# Parameter grids, by model family (Spark ML parameter names).
GRIDS = {
    "decision_tree": _grid(maxDepth=[5, 10, 20, 30], impurity=["entropy", "gini"],
                           minInstancesPerNode=[1, 5, 10], minInfoGain=[0.0, 0.1, 0.5],
                           minWeightFractionPerNode=[0.0, 0.1, 0.3]),
    "logistic_regression": _grid(maxIter=[10, 50, 100, 200, 500], regParam=[0.0, 0.01, 0.1, 0.5, 1.0],
                                 elasticNetParam=[0.0, 0.25, 0.5, 0.75, 1.0]),
    "random_forest": _grid(maxDepth=[10, 20, 30], impurity=["entropy", "gini"],
                           minInstancesPerNode=[1, 5, 10], numTrees=[20, 50, 100]),
    "gradient_boosted_trees": _grid(maxDepth=[5, 10, 20], maxIter=[10, 20, 50], stepSize=[0.05, 0.1, 0.2],
                                    minInstancesPerNode=[1, 5, 10], subsamplingRate=[0.5, 0.8, 1.0],
                                    maxBins=[16, 32, 64]),
}

ESTIMATORS = {
    "decision_tree": lambda p: DecisionTreeClassifier(featuresCol=IDX, labelCol=Y, seed=42, **p),
    "logistic_regression": lambda p: LogisticRegression(featuresCol=IDX, labelCol=Y, family="binomial", **p),
    # rows remember the node they are at: in deep trees the way there from the root is long
    "random_forest": lambda p: RandomForestClassifier(featuresCol=IDX, labelCol=Y, seed=42, cacheNodeIds=True, **p),
    "gradient_boosted_trees": lambda p: GBTClassifier(featuresCol=IDX, labelCol=Y, seed=42, **p),
}

METRICS = ["accuracy", "weighted_precision", "weighted_recall", "weighted_f1", "auc_roc", "auc_pr"]
_MULTICLASS = {"accuracy": "accuracy", "weighted_precision": "weightedPrecision",
               "weighted_recall": "weightedRecall", "weighted_f1": "f1"}


# ------------------------------------------------------------------ inputs

def saved_training_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The diagnosis feature table, written once so that no fit goes back to the event tables."""
    table, names = training_table(spark, data_dir)
    return store(table, "model_training_table"), names


def indexed(train: DataFrame, frames: Sequence[DataFrame], features: Sequence[str]) -> list[DataFrame]:
    """Assemble the features and mark those with at most MAX_CATEGORIES
    distinct training values as categorical; the same indexing is applied
    to every frame (values unseen in training go to an extra category)."""
    checkpoint_root(train.sparkSession)  # forests save there which nodes the rows are at
    indexer = VectorIndexer(inputCol=VEC, outputCol=IDX, maxCategories=MAX_CATEGORIES,
                            handleInvalid="keep").fit(assemble(train, features))
    return [indexer.transform(assemble(f, features)).drop(VEC) for f in frames]


def with_target(df: DataFrame) -> DataFrame:
    return df.withColumn(Y, F.col(LABEL).cast("double"))


def positive_probability(scored: DataFrame) -> F.Column:
    return vector_to_array("probability")[1]


def evaluate(scored: DataFrame) -> dict[str, float]:
    """The six test metrics of a scored frame (label in Y)."""
    scored = scored.select(Y, "prediction", "probability").cache()
    out = {m: MulticlassClassificationEvaluator(labelCol=Y, predictionCol="prediction", metricName=n)
           .evaluate(scored) for m, n in _MULTICLASS.items()}
    for m, n in (("auc_roc", "areaUnderROC"), ("auc_pr", "areaUnderPR")):
        out[m] = BinaryClassificationEvaluator(labelCol=Y, rawPredictionCol="probability", metricName=n,
                                               numBins=0).evaluate(scored)
    scored.unpersist()
    return out


def validation_auc(family: str, params: dict, fit_rows: DataFrame, val_rows: DataFrame) -> float:
    model = ESTIMATORS[family](params).fit(fit_rows)
    return BinaryClassificationEvaluator(labelCol=Y, rawPredictionCol="probability", metricName="areaUnderROC",
                                         numBins=0).evaluate(model.transform(val_rows))


def validation_aucs(family: str, grid: Sequence[dict], fit_rows: DataFrame, val_rows: DataFrame) -> list[float]:
    """The validation area of every grid point. Trees that are part of larger ones are not fitted again."""
    if family not in ("decision_tree", "random_forest"):
        return parallel_map(lambda p: validation_auc(family, p, fit_rows, val_rows), grid)

    def areas(task: tuple[dict, list[int]]) -> list[tuple[int, float]]:
        params, places = task
        model = ESTIMATORS[family](params).fit(fit_rows)
        scored = nested_scores(model, val_rows, Y, [grid[i] for i in places]).cache()
        found = [(i, BinaryClassificationEvaluator(labelCol=Y, rawPredictionCol=f"s{at}", numBins=0).evaluate(scored))
                 for at, i in enumerate(places)]
        scored.unpersist()
        return found

    return [area for _, area in sorted(pair for found in parallel_map(areas, families(grid)) for pair in found)]


# ------------------------------------------------------------------ tuning

def tune(spark: SparkSession, table: DataFrame, features: Sequence[str], family: str,
         grid: Sequence[dict] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Grid search of one model family.

    Returns (report rows (scope, metric, value, text_value), best-parameter
    rows, test-part predictions of the tuned model). Both tables are written.
    A parameter that is text, such as the impurity, has it in `text_value`.
    """
    grid = list(grid if grid is not None else GRIDS[family])
    data = with_target(hash_split(table, "person_id", SPLIT_SEED))
    train, test = data.where(F.col("split") == TRAIN), data.where(F.col("split") == TEST)
    inner = hash_split(train.drop("split"), "person_id", VALIDATION_SEED)
    fit_rows, val_rows = inner.where(F.col("split") == TRAIN), inner.where(F.col("split") == TEST)

    fit_rows, val_rows = indexed(fit_rows, [fit_rows, val_rows], features)
    fit_rows, val_rows = fit_rows.cache(), val_rows.cache()
    aucs = validation_aucs(family, grid, fit_rows, val_rows)
    best = grid[int(np.nanargmax(np.where(np.isnan(aucs), -np.inf, aucs)))]
    fit_rows.unpersist()
    val_rows.unpersist()

    train_i, test_i = indexed(train, [train, test], features)
    train_i = train_i.cache()
    all_i = indexed(data, [data], features)[0].cache()
    baseline, tuned, tuned_all = parallel_map(
        lambda task: ESTIMATORS[family](task[0]).fit(task[1]).transform(task[2]),
        [({}, train_i, test_i), (best, train_i, test_i), (best, all_i, all_i)])

    rows = []
    for scope, scored in (("baseline_test", baseline), ("tuned_test", tuned), ("tuned_all", tuned_all)):
        rows += [(scope, m, float(v)) for m, v in evaluate(scored).items()]
    rows = [(*row, None) for row in rows]
    rows += [("best_param", k, None, v) if isinstance(v, str) else ("best_param", k, float(v), None)
             for k, v in best.items()]
    report = spark.createDataFrame(rows, "scope string, metric string, value double, text_value string")

    params = spark.createDataFrame([(family, k, str(v)) for k, v in best.items()],
                                   "model string, param string, value string")
    params = store(params, f"best_params_{family}")
    predictions = store(tuned.select("person_id", F.col("prediction").cast("int").alias("prediction"),
                                     positive_probability(tuned).alias("probability")),
                        f"tuned_predictions_{family}")
    train_i.unpersist()
    all_i.unpersist()
    return report, params, predictions


def _tune_diagnosis(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    table, names = saved_training_table(spark, data_dir)
    return tune(spark, table, names, family)[0]


def tune_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree grid search on the diagnosis feature table."""
    return _tune_diagnosis(spark, data_dir, "decision_tree")


def tune_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression grid search on the diagnosis feature table."""
    return _tune_diagnosis(spark, data_dir, "logistic_regression").drop("text_value")


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest grid search on the diagnosis feature table."""
    return _tune_diagnosis(spark, data_dir, "random_forest")


def tune_gradient_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees grid search on the diagnosis feature table."""
    return _tune_diagnosis(spark, data_dir, "gradient_boosted_trees").drop("text_value")


# ------------------------------------------------------------------ scoring

def _parse_param(value: str):
    for cast in (int, float):
        try:
            return cast(value)
        except ValueError:
            pass
    return value


def one_row_per_holdout_person(holdout: DataFrame) -> DataFrame:
    """Where a person has a demographic-only and a diagnosis row, keep the
    diagnosis row (a window per person: each group is one person's rows)."""
    w = Window.partitionBy("person_id").orderBy(F.col("from_diagnosis").desc())
    return holdout.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "from_diagnosis")


def fit_and_score(family: str, params: dict, train: DataFrame, score: DataFrame,
                  features: Sequence[str]) -> DataFrame:
    """(person_id, prediction, probability) of `score` rows; prediction = 1
    exactly when the class-1 probability exceeds 0.5."""
    train = with_target(train)
    train_i, score_i = indexed(train, [train, score], features)
    train_i = train_i.cache()
    scored = ESTIMATORS[family](params).fit(train_i).transform(score_i)
    train_i.unpersist()
    out = scored.select("person_id", positive_probability(scored).alias("probability"))
    return out.select("person_id", (F.col("probability") > 0.5).cast("int").alias("prediction"), "probability")


def score_holdout_with(spark: SparkSession, data_dir: str, params: DataFrame, train: DataFrame,
                       names: Sequence[str]) -> DataFrame:
    """Fit the model described by best-parameter rows (model, param, value)
    on all labelled training rows and score every hold-out person."""
    rows = params.collect()
    family = rows[0]["model"]
    best = {r["param"]: _parse_param(r["value"]) for r in rows}
    holdout = one_row_per_holdout_person(holdout_dem_or_dia_features_wide(spark, data_dir, tag_source=True))
    out = fit_and_score(family, best, train, holdout, names)
    return store(out, f"holdout_scores_{family}")


def score_with_best_params(spark: SparkSession, data_dir: str, family: str = "random_forest") -> DataFrame:
    """Tune `family` (which writes its best-parameter table), read that table
    back and score the hold-out cohort with a model fitted on it."""
    table, names = saved_training_table(spark, data_dir)
    _, params, _ = tune(spark, table, names, family)
    return score_holdout_with(spark, data_dir, params, table, names).select("person_id", "prediction", "probability")


FINAL_FOREST = {"numTrees": 50, "maxDepth": 20, "impurity": "gini", "minInstancesPerNode": 1}


def final_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed random forest fitted on the final training table, scoring
    every hold-out person; validation metrics on a 20 % held-back part are
    written as a side report."""
    names = assembled_names(Tables(spark, data_dir).concept_set)
    train = store(dem_or_dia_features_wide(spark, data_dir), "final_model_training_table")
    parts = with_target(hash_split(train, "person_id", SPLIT_SEED))
    fit_part, held = parts.where(F.col("split") == TRAIN), parts.where(F.col("split") == TEST)
    fit_i, held_i = indexed(fit_part, [fit_part, held], names)
    fit_i = fit_i.cache()
    metrics = evaluate(ESTIMATORS["random_forest"](FINAL_FOREST).fit(fit_i).transform(held_i))
    fit_i.unpersist()
    store_side(spark.createDataFrame(list(metrics.items()), "metric string, value double"),
               "final_model_validation")

    holdout = one_row_per_holdout_person(holdout_dem_or_dia_features_wide(spark, data_dir, tag_source=True))
    out = fit_and_score("random_forest", FINAL_FOREST, train, holdout, names)
    return store(out.select("person_id", "prediction"), "final_model_scores")


# --------------------------------------------------------- feature selection

def lasso_scores(table: DataFrame, features: Sequence[str], c: float = 0.1) -> DataFrame:
    """L1 logistic regression on standardised features of the training part.

    The penalty weighs the summed loss by C; Spark averages the loss, hence
    regParam = 1 / (C n). The intercept is not penalised.
    """
    spark = table.sparkSession
    train = with_target(hash_split(table, "person_id", SPLIT_SEED)).where(F.col("split") == TRAIN)
    moments = feature_moments(train, features)
    z = train.select(Y, *[F.coalesce(col, F.lit(0.0)).alias(f)
                          for col, f in zip(standardized_columns(features, moments), features)])
    data = assemble(z, features).cache()
    n = data.count()
    model = LogisticRegression(featuresCol=VEC, labelCol=Y, family="binomial", elasticNetParam=1.0,
                               regParam=1.0 / (c * max(n, 1)), standardization=False, maxIter=500).fit(data)
    coefs = model.coefficients.toArray()
    rows = [(f, "Lasso", "Logistic Regression", float(w), int(w != 0.0)) for f, w in zip(features, coefs)]
    data.unpersist()
    return spark.createDataFrame(rows, "feature string, method string, model string, score double, selected int")


def forest_importance_scores(table: DataFrame, features: Sequence[str], trees: int = 100) -> DataFrame:
    """Normalised impurity importances of a random forest fitted on the
    training part; selected when above the median importance."""
    spark = table.sparkSession
    train = with_target(hash_split(table, "person_id", SPLIT_SEED)).where(F.col("split") == TRAIN)
    (train_i,) = indexed(train, [train], features)
    train_i = train_i.cache()
    model = RandomForestClassifier(featuresCol=IDX, labelCol=Y, numTrees=trees, seed=42).fit(train_i)
    train_i.unpersist()
    imp = model.featureImportances.toArray()
    med = float(np.median(imp)) if len(imp) else 0.0
    rows = [(f, "Feature Importance", "Random Forest", float(s), int(s > med)) for f, s in zip(features, imp)]
    return spark.createDataFrame(rows, "feature string, method string, model string, score double, selected int")


def lasso_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with a non-zero L1 logistic coefficient (C = 0.1)."""
    table, names = saved_training_table(spark, data_dir)
    return lasso_scores(table, names)


def forest_importance_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features whose random-forest importance is above the median."""
    table, names = saved_training_table(spark, data_dir)
    return forest_importance_scores(table, names)


# ---------------------------------------------------------------- subgroups

SUBGROUP_PREFIXES = ("age_", "gender_", "race_", "ethnicity_")


def subgroup_metrics(scored: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Per flag the quality of the scores (Y, probability_1) of the persons who have it.

    A measure is null when no person is there to take it from. The area under
    the ROC curve counts equal scores one half.
    """
    scored = scored.cache()
    y, p = F.col(Y), F.col("probability_1")
    aggs = []
    for i, flag in enumerate(flags):
        member = F.col(flag) == 1
        hit = F.when(p > 0.5, 1.0).otherwise(0.0)
        aggs += [F.count_if(member).alias(f"n{i}"), F.count_if(member & (y == 1)).alias(f"pos{i}"),
                 F.avg(F.when(member, p)).alias(f"p{i}"), F.avg(F.when(member & (y == 1), hit)).alias(f"r{i}"),
                 F.avg(F.when(member & (y == 0), hit)).alias(f"f{i}")]
    row = scored.agg(*aggs).first()

    def area(i: int) -> float | None:
        if not 0 < row[f"pos{i}"] < row[f"n{i}"]:
            return None
        return BinaryClassificationEvaluator(labelCol=Y, rawPredictionCol="probability_1", numBins=0).evaluate(
            scored.where(F.col(flags[i]) == 1))

    areas = parallel_map(area, range(len(flags)))
    scored.unpersist()
    return scored.sparkSession.createDataFrame(
        [(flag, *(row[f"{c}{i}"] for c in ("n", "pos", "p", "r", "f")), areas[i]) for i, flag in enumerate(flags)],
        "subgroup string, persons long, positives long, mean_probability double, recall double, "
        "false_positive_rate double, auc double")


def subgroup_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the final forest works per age group, gender, race and ethnicity, on the test part."""
    table, names = saved_training_table(spark, data_dir)
    parts = with_target(hash_split(table, "person_id", SPLIT_SEED)).where(F.col(Y).isNotNull())
    train, test = indexed(parts.where(F.col("split") == TRAIN),
                          [parts.where(F.col("split") == part) for part in (TRAIN, TEST)], names)
    scored = ESTIMATORS["random_forest"](FINAL_FOREST).fit(train).transform(test)
    flags = [n for n in names if n.startswith(SUBGROUP_PREFIXES)]
    return subgroup_metrics(scored.select(Y, positive_probability(scored).alias("probability_1"), *flags), flags)
