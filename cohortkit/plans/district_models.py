"""Three-class models of the district learning-change label (math).

Model table: districts with a math label (-1, 0, 1); features are every
column ending in _1819, _2021, _19, _21 or _10, standardised with the
training part's mean and population standard deviation (constant columns
give 0) and nulls set to 0 afterwards; 80/20 split by a seeded hash of
district_id, 10 folds by the same hash within training.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression, OneVsRest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.exprs import hash_key
from cohortkit.operators import metrics as M
from cohortkit.operators import task_models
from cohortkit.operators.class_models import class_scores, likeliest
from cohortkit.operators.feature_table import feature_moments, standardized_columns
from cohortkit.operators.fold_scores import held_out_accuracy
from cohortkit.operators.fold_svm import fold_svms
from cohortkit.operators.knn import approximate_neighbours, exact_neighbours, vote
from cohortkit.operators.models import VEC, argmax_class, assemble, parallel_map
from cohortkit.operators.split import TEST, TRAIN, hash_split
from cohortkit.plans.district import with_labels
from cohortkit.sources.sinks import store
from cohortkit.sources.tables import Tables

CLASSES = [-1, 0, 1]
CLASS_NAMES = {-1: "loss", 0: "expected", 1: "gain"}
FEATURE_SUFFIXES = ("_1819", "_2021", "_19", "_21", "_10")
FOLDS = 10


def model_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """(district_id, label_math, split, fold, standardised features...), feature names."""
    d = with_labels(Tables(spark, data_dir).district_periods).where(F.col("label_math").isNotNull())
    feats = [c for c in d.columns if c.endswith(FEATURE_SUFFIXES) or c == "on_campus_pct_2020_10"]
    d = hash_split(d, "district_id", seed="42")
    d = d.withColumn("fold", F.pmod(hash_key("district_id", "42"), F.lit(FOLDS)).cast("int"))
    moments = feature_moments(d.where(F.col("split") == TRAIN), feats)
    z = [F.coalesce(c, F.lit(0.0)).alias(f) for c, f in zip(standardized_columns(feats, moments), feats)]
    return d.select("district_id", F.col("label_math").cast("int").alias("label_math"), "split", "fold", *z), feats


def _index_label(df: DataFrame) -> DataFrame:
    """Spark classifiers need labels 0..k-1: class c becomes c + 1."""
    return df.withColumn("_y", (F.col("label_math") + 1).cast("double"))


def _place() -> Column:
    """Position of the label among CLASSES."""
    return F.array_position(F.array(*map(F.lit, CLASSES)), F.col("label_math")) - 1


# ------------------------------------------------------------------ KNN

def knn_predict(train: DataFrame, test: DataFrame, feats: list[str], k: int = 3,
                approximate: bool = False) -> DataFrame:
    """(district_id, prediction) by majority vote of the k nearest training rows."""
    find = approximate_neighbours if approximate else exact_neighbours
    nn = find(train, test, "district_id", "label_math", feats, k)
    return vote(nn).select(F.col("qid").alias("district_id"), F.col("prediction").cast("int"))


def knn_exact_classify(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each test district labelled by its k nearest training districts (exact)."""
    d, feats = model_table(spark, data_dir)
    d = d.cache()
    train, test = d.where(F.col("split") == TRAIN), d.where(F.col("split") == TEST)
    pred = knn_predict(train, test, feats, k)
    return test.select("district_id", "label_math").join(pred, "district_id")


def knn_approximate_classify(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each test district labelled by approximately found nearest neighbours."""
    d, feats = model_table(spark, data_dir)
    d = d.cache()
    train, test = d.where(F.col("split") == TRAIN), d.where(F.col("split") == TEST)
    pred = knn_predict(train, test, feats, k, approximate=True)
    return test.select("district_id", "label_math").join(pred, "district_id")


# ------------------------------------------------------------------ SVMs

def svm_margins(train: DataFrame, score: DataFrame, feats: list[str], c: float) -> DataFrame:
    """One-vs-rest linear SVM; adds margin_<class> columns to `score`.

    C is the weight of the summed hinge loss; Spark averages it, hence
    regParam = 1 / (C * n).
    """
    n = train.count()
    svc = LinearSVC(featuresCol=VEC, labelCol="_y", regParam=1.0 / (c * max(n, 1)), maxIter=50, tol=1e-4)
    rows = assemble(_index_label(train), feats).cache()
    model = OneVsRest(classifier=svc, featuresCol=VEC, labelCol="_y", parallelism=len(CLASSES)).fit(rows)
    rows.unpersist()
    out = model.transform(assemble(score, feats))
    arr = vector_to_array("rawPrediction")
    return out.select(*score.columns, *[arr[i].alias(f"margin_{CLASS_NAMES[cl]}") for i, cl in enumerate(CLASSES)])


def margin_prediction(prefix: str = "margin_") -> F.Column:
    return argmax_class({cl: F.col(f"{prefix}{CLASS_NAMES[cl]}") for cl in CLASSES})


def linear_svm_classify(spark: SparkSession, data_dir: str, grid=(0.1, 1.0, 10.0, 100.0)) -> DataFrame:
    """One-vs-rest linear SVM; C chosen by 10-fold accuracy on the training part."""
    d, feats = model_table(spark, data_dir)
    d = store(d, "district_svm_table").cache()
    train, test = d.where(F.col("split") == TRAIN), d.where(F.col("split") == TEST)
    best = grid[int(np.argmax(svm_accuracy(train, feats, grid)))]
    out = svm_margins(train, test, feats, best)
    return out.select("district_id", "label_math", margin_prediction().alias("prediction"),
                      "margin_loss", "margin_expected", "margin_gain")


def svm_accuracy(train: DataFrame, feats: list[str], grid: Sequence[float]) -> list[float]:
    """Mean accuracy over the folds of every C, each fold scored by machines fitted on all others."""
    rows = train.withColumn("place", _place()).coalesce(train.sparkSession.sparkContext.defaultParallelism)
    fold_rows = {r.fold: r["count"] for r in rows.groupBy("fold").count().collect()}
    models = fold_svms(rows, feats, "place", len(CLASSES), fold_rows, grid)
    tried = [(c, held) for c in grid for held in fold_rows]
    accuracy = held_out_accuracy(rows, feats, "place", fold_rows, [(range(len(feats)), held) for _, held in tried],
                                 lambda i: models[tried[i]])
    return np.reshape(accuracy, (len(grid), len(fold_rows))).mean(axis=1).tolist()


# ------------------------------------------------------ random Fourier features

def fourier_map(dims: int, out_dims: int, gamma: float, seed: int = 42):
    """Weights of z(x) = sqrt(2/D) cos(W x + b), W ~ N(0, 2 gamma), b ~ U(0, 2 pi):
    inner products of z approximate the kernel exp(-gamma |x - y|^2)."""
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(dims, out_dims))
    b = rng.uniform(0.0, 2.0 * math.pi, size=out_dims)
    return w, b


def fourier_features(df: DataFrame, feats: list[str], keep: list[str], out_dims: int = 128,
                     gamma: float | None = None, seed: int = 42, prefix: str = "rff_") -> DataFrame:
    """Append out_dims random cosine features; numpy on Arrow batches per task."""
    gamma = gamma if gamma is not None else 1.0 / max(len(feats), 1)
    w, b = fourier_map(len(feats), out_dims, gamma, seed)
    bc = df.sparkSession.sparkContext.broadcast((w, b))
    names = [f"{prefix}{i}" for i in range(out_dims)]
    schema = df.select(*keep).schema
    for n in names:
        schema = schema.add(n, "double")

    def transform(batches):
        ww, bb = bc.value
        scale = math.sqrt(2.0 / out_dims)
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=np.float64, na_value=0.0)
            z = scale * np.cos(x @ ww + bb)
            out = pdf[keep].reset_index(drop=True)
            yield pd.concat([out, pd.DataFrame(z, columns=names)], axis=1)

    return df.select(*keep, *feats).mapInPandas(transform, schema), names


def random_fourier_features(spark: SparkSession, data_dir: str, out_dims: int = 64) -> DataFrame:
    """Standardised district features mapped to random cosine features."""
    d, feats = model_table(spark, data_dir)
    mapped, names = fourier_features(d, feats, ["district_id", "label_math", "split"], out_dims)
    return mapped.select("district_id", "label_math", "split", F.array(*names).alias("features"))


def rbf_svm_probabilities(spark: SparkSession, data_dir: str, out_dims: int = 256, c: float = 1.0) -> DataFrame:
    """Radial-kernel SVM (random Fourier features + one-vs-rest linear SVM),
    margins calibrated to probabilities by per-class logistic fits on
    held-back training rows (Platt scaling), normalised per row."""
    d, feats = model_table(spark, data_dir)
    mapped, names = fourier_features(d, feats, ["district_id", "label_math", "split"], out_dims)
    mapped = mapped.withColumn("_cal", F.pmod(hash_key("district_id", "7"), F.lit(100)) < 25).cache()
    to_fit = (F.col("split") == TRAIN) & ~F.col("_cal")
    margins = svm_margins(mapped.where(to_fit), mapped.where(~to_fit), names, c)
    cal, scored = margins.where(F.col("split") == TRAIN), margins.where(F.col("split") == TEST)
    probs = {}
    for cl in CLASSES:
        m = f"margin_{CLASS_NAMES[cl]}"
        lr = LogisticRegression(featuresCol="_m", labelCol="_t", regParam=0.0, maxIter=100)
        data = assemble(cal.withColumn("_t", (F.col("label_math") == cl).cast("double")), [m], "_m")
        model = lr.fit(data)
        w, b = float(model.coefficients[0]), float(model.intercept)
        probs[cl] = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(w) * F.col(m) + F.lit(b))))
    total = sum(probs.values())
    p = {cl: (e / total).alias(f"p_{CLASS_NAMES[cl]}") for cl, e in probs.items()}
    out = scored.select("district_id", "label_math", *p.values())
    return out.select("district_id", "label_math",
                      argmax_class({cl: F.col(f"p_{CLASS_NAMES[cl]}") for cl in CLASSES}).alias("prediction"),
                      "p_loss", "p_expected", "p_gain")


# ------------------------------------------------------------- leaderboard

LEADERBOARD_GRID = {
    "Ridge": [{"alpha": a} for a in (0.1, 1.0, 10.0)],
    "Linear SVM": [{"c": c} for c in (0.1, 1.0, 10.0)],
    "KNN": [{"k": k} for k in (1, 3, 5, 7, 9, 11)],
    "Random Forest": [{"trees": t, "depth": d} for t in (50, 100) for d in (5, 10)],
    "Gradient Boosting": [{"iters": i, "depth": d} for i in (20,) for d in (3, 5)],
}


def grid_accuracy(train: DataFrame, features: list[str], points: list[tuple[str, dict]], fit_rows: int) -> list[float]:
    """Mean accuracy over the folds of every (family, parameters).

    The fits run inside tasks, on at most `fit_rows` districts; each fold is
    scored on all of its districts.
    """
    spark = train.sparkSession
    sample = task_models.sample_rows(train, "district_id", fit_rows)
    data = spark.sparkContext.broadcast((sample[features].to_numpy(float), sample["fold"].to_numpy(),
                                         (sample["label_math"].to_numpy()[:, None] == CLASSES).astype(float)))
    rows = train.withColumn("place", _place())
    fold_rows = {r.fold: r["count"] for r in rows.groupBy("fold").count().collect()}
    work = [(family, params, fold) for family, params in points for fold in sorted(fold_rows)]

    def fit(task: tuple[str, dict, int]):
        family, params, held = task
        x, fold, t = data.value
        return task_models.FITS[family](x[fold != held], t[fold != held], **params)

    grown = iter(task_models.run_in_tasks(spark, [w for w in work if w[0] != "KNN"], fit))
    models = spark.sparkContext.broadcast([None if w[0] == "KNN" else next(grown) for w in work])
    columns = range(len(features))
    accuracy = held_out_accuracy(rows, features, "place", fold_rows, [(columns, held) for _, _, held in work],
                                 lambda i: models.value[i] or fit(work[i]))  # neighbours need no fit but the rows
    return np.reshape(accuracy, (len(points), len(fold_rows))).mean(axis=1).tolist()


def cv_model_leaderboard(spark: SparkSession, data_dir: str, grid: dict | None = None,
                         fit_rows: int = 20_000) -> DataFrame:
    """10-fold grid search per model family; families ranked by MCC, then F1, then name.

    The best point of each family is fitted again by Spark, on all training
    districts, and scored on the test part. `fit_rows` bounds the fits of the search.
    """
    grid = grid or LEADERBOARD_GRID
    d, feats = model_table(spark, data_dir)
    d = store(d, "district_model_table").cache()
    train, test = d.where(F.col("split") == TRAIN), d.where(F.col("split") == TEST)
    points = [(family, params) for family, choices in grid.items() for params in choices]
    accuracy = grid_accuracy(train, feats, points, fit_rows)
    names = {c: f"s_{CLASS_NAMES[c]}" for c in CLASSES}

    def row(family: str) -> tuple:
        best = points[max((i for i, p in enumerate(points) if p[0] == family), key=lambda i: (accuracy[i], -i))][1]
        scored = class_scores(family, best, train, test, "district_id", "label_math", feats, CLASSES).select(
            "label_math", likeliest("scores", CLASSES).alias("prediction"),
            *[F.get("scores", F.lit(i)).alias(name) for i, name in enumerate(names.values())]).cache()
        conf = M.confusion_counts(scored, "label_math", "prediction")
        w, mcc = M.weighted_metrics(conf).first(), M.mcc(conf).first()["mcc"]
        auc = M.ovr_auc(scored, "label_math", names).where(F.col("class").isNull()).first()
        scored.unpersist()
        return (family, w["accuracy"], w["weighted_precision"], w["weighted_recall"], w["weighted_f1"], mcc,
                auc["auc"] if auc else None, ", ".join(f"{k}={v}" for k, v in best.items()))

    ranked = sorted(parallel_map(row, grid), key=lambda r: (-(r[5] or 0.0), -(r[4] or 0.0), r[0]))
    d.unpersist()
    return spark.createDataFrame([r + (i + 1,) for i, r in enumerate(ranked)],
                                 "model string, accuracy double, precision double, recall double, "
                                 "f1 double, mcc double, auc_ovr double, params string, rank int")
