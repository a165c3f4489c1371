"""Classification metrics as aggregates over (label, prediction[, score]) rows.

Everything starts from small aggregates - a confusion table (one row per
label/prediction pair) or per-score class counts - so the evaluated rows are
read once and never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.ranking import prefix_sums


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(label, prediction, count) for every pair of classes seen in either
    column, zero cells included. The class grid is built by exploding the
    class list twice (classes x classes rows), not by joining the data."""
    counts = df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("count"))
    classes = (df.select(F.col(label).alias("c")).unionByName(df.select(F.col(prediction).alias("c")))
               .where(F.col("c").isNotNull()).agg(F.array_sort(F.collect_set("c")).alias("cs")))
    grid = (classes.select(F.explode("cs").alias("label"), "cs")
            .select("label", F.explode("cs").alias("prediction")))
    return (grid.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def per_class_stats(confusion: DataFrame) -> DataFrame:
    """class, true_n, pred_n, correct, precision, recall, f1 from a confusion table."""
    true_side = confusion.groupBy(F.col("label").alias("class")).agg(
        F.sum("count").alias("true_n"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0)).alias("correct"))
    pred_side = confusion.groupBy(F.col("prediction").alias("class")).agg(F.sum("count").alias("pred_n"))
    s = true_side.join(pred_side, "class", "full_outer").select(
        "class", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("true_n", "pred_n", "correct")])
    p = F.when(F.col("pred_n") > 0, F.col("correct") / F.col("pred_n")).otherwise(F.lit(0.0))
    r = F.when(F.col("true_n") > 0, F.col("correct") / F.col("true_n")).otherwise(F.lit(0.0))
    s = s.withColumn("precision", p).withColumn("recall", r)
    return s.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                     2 * F.col("precision") * F.col("recall")
                                     / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0)))


def weighted_metrics(confusion: DataFrame) -> DataFrame:
    """One row: accuracy and support-weighted precision, recall and F1."""
    s = per_class_stats(confusion)
    total = F.sum("true_n")
    return s.agg(
        (F.sum("correct") / total).alias("accuracy"),
        (F.sum(F.col("precision") * F.col("true_n")) / total).alias("weighted_precision"),
        (F.sum(F.col("recall") * F.col("true_n")) / total).alias("weighted_recall"),
        (F.sum(F.col("f1") * F.col("true_n")) / total).alias("weighted_f1"))


def mcc(confusion: DataFrame) -> DataFrame:
    """One row: multi-class Matthews correlation and the row count."""
    st = per_class_stats(confusion).agg(
        F.sum("true_n").cast("double").alias("s"), F.sum("correct").cast("double").alias("c"),
        F.sum(F.col("true_n") * F.col("pred_n")).cast("double").alias("tp"),
        F.sum(F.col("pred_n") * F.col("pred_n")).cast("double").alias("pp"),
        F.sum(F.col("true_n") * F.col("true_n")).cast("double").alias("tt"))
    den = F.sqrt((F.col("s") * F.col("s") - F.col("pp")) * (F.col("s") * F.col("s") - F.col("tt")))
    value = F.when(den > 0, (F.col("c") * F.col("s") - F.col("tp")) / den).otherwise(F.lit(0.0))
    return st.select(value.alias("mcc"), F.coalesce(F.col("s"), F.lit(0.0)).cast("bigint").alias("rows"))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Per-class precision/recall/F1/support plus macro and weighted averages."""
    s = per_class_stats(confusion)
    rows = s.select(F.col("class").cast("string").alias("row_name"), "precision", "recall", "f1",
                    F.col("true_n").alias("support"))
    macro = s.agg(F.lit("macro avg").alias("row_name"), F.avg("precision").alias("precision"),
                  F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                  F.sum("true_n").alias("support"))
    total = F.sum("true_n")
    weighted = s.agg(F.lit("weighted avg").alias("row_name"),
                     (F.sum(F.col("precision") * F.col("true_n")) / total).alias("precision"),
                     (F.sum(F.col("recall") * F.col("true_n")) / total).alias("recall"),
                     (F.sum(F.col("f1") * F.col("true_n")) / total).alias("f1"),
                     total.alias("support"))
    return rows.unionByName(macro).unionByName(weighted).withColumn("support", F.col("support").cast("bigint"))


def hard_binary_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                        positive=1) -> DataFrame:
    """Tidy (metric, value) rows: accuracy, weighted P/R/F1 and the ROC and PR
    areas of a hard 0/1 prediction (single operating point)."""
    conf = confusion_counts(df, label, prediction)
    w = weighted_metrics(conf)
    pos = F.col("label") == F.lit(positive)
    ppos = F.col("prediction") == F.lit(positive)
    c = conf.agg(
        F.sum(F.when(pos & ppos, F.col("count"))).alias("tp"),
        F.sum(F.when(~pos & ppos, F.col("count"))).alias("fp"),
        F.sum(F.when(pos, F.col("count"))).alias("p"),
        F.sum(F.when(~pos, F.col("count"))).alias("n"))
    c = c.select(*[F.coalesce(x, F.lit(0)).cast("double").alias(x) for x in ("tp", "fp", "p", "n")])
    tpr = F.when(F.col("p") > 0, F.col("tp") / F.col("p")).otherwise(F.lit(0.0))
    fpr = F.when(F.col("n") > 0, F.col("fp") / F.col("n")).otherwise(F.lit(0.0))
    prec = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(F.lit(0.0))
    pi = F.col("p") / (F.col("p") + F.col("n"))
    areas = c.select(((F.lit(1.0) + tpr - fpr) / 2).alias("auc_roc_hard"),
                     (tpr * prec + (F.lit(1.0) - tpr) * (prec + pi) / 2).alias("auc_pr_hard"))
    names = ["accuracy", "weighted_precision", "weighted_recall", "weighted_f1"]
    first = w.unpivot([], names, "metric", "value")
    second = areas.unpivot([], ["auc_roc_hard", "auc_pr_hard"], "metric", "value")
    return first.unionByName(second)


def score_counts(df: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """Per distinct score: positives and negatives (non-null scores)."""
    return (df.where(F.col(score).isNotNull())
            .groupBy(F.col(score).cast("double").alias("score"))
            .agg(F.count_if(F.col(label) == F.lit(positive)).alias("pos"),
                 F.count_if(F.col(label) != F.lit(positive)).alias("neg")))


def class_totals(counts: DataFrame) -> tuple[int, int]:
    """(positives, negatives): two numbers, so they come back to the driver
    and enter the curve expressions as literals."""
    row = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    return int(row.P or 0), int(row.N or 0)


def roc_points(df: DataFrame, label: str = "label", score: str = "score", positive=1) -> DataFrame:
    """ROC curve: (rank, threshold, fpr, tpr, auc), one point per distinct
    score in descending order after a first point (0, 0) at +infinity. auc is
    the trapezoid area, equal to the tie-averaged rank statistic. No rows
    when one class is absent."""
    spark = df.sparkSession
    schema = "rank int, threshold double, fpr double, tpr double, auc double"
    counts = score_counts(df, label, score, positive)
    p, n = class_totals(counts)
    if p == 0 or n == 0:
        return spark.createDataFrame([], schema)
    cum = prefix_sums(counts, [F.col("score").desc()], ["pos", "neg"])
    # area: each positive beats the negatives below it and ties half of those level with it
    auc = cum.agg(F.sum(F.col("pos") * (F.lit(n) - F.col("cum_neg") + F.col("neg") * 0.5))
                  / F.lit(float(p) * n)).first()[0]
    points = cum.select((F.col("row_pos") + 1).cast("int").alias("rank"), F.col("score").alias("threshold"),
                        (F.col("cum_neg") / F.lit(float(n))).alias("fpr"),
                        (F.col("cum_pos") / F.lit(float(p))).alias("tpr"))
    first = spark.createDataFrame([(0, float("inf"), 0.0, 0.0)], "rank int, threshold double, fpr double, tpr double")
    return first.unionByName(points).withColumn("auc", F.lit(auc).cast("double"))


def pr_points(df: DataFrame, label: str = "label", score: str = "score", positive=1) -> DataFrame:
    """Precision-recall curve: (threshold, precision, recall) per distinct
    score, plus a last point (null, 1, 0). No rows without positives."""
    spark = df.sparkSession
    counts = score_counts(df, label, score, positive)
    p, _ = class_totals(counts)
    if p == 0:
        return spark.createDataFrame([], "threshold double, precision double, recall double")
    cum = prefix_sums(counts, [F.col("score").desc()], ["pos", "neg"])
    pts = cum.select(F.col("score").alias("threshold"),
                     (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"),
                     (F.col("cum_pos") / F.lit(float(p))).alias("recall"))
    last = spark.createDataFrame([(None, 1.0, 0.0)], "threshold double, precision double, recall double")
    return pts.unionByName(last)


def ovr_auc(df: DataFrame, label: str, class_scores: dict) -> DataFrame:
    """One-vs-rest ROC area per class from per-class score columns, plus a
    support-weighted average (class null). Classes with no rows or all rows
    are left out. Rank form with tie-averaged ranks, computed per class from
    per-score counts with grouped prefix sums."""
    parts = None
    for cls, col in class_scores.items():
        part = df.select(F.lit(cls).alias("class"), (F.col(label) == F.lit(cls)).alias("is_pos"),
                         F.col(col).cast("double").alias("score"))
        parts = part if parts is None else parts.unionByName(part)
    counts = (parts.where(F.col("score").isNotNull()).groupBy("class", "score")
              .agg(F.count_if("is_pos").alias("pos"), F.count_if(~F.col("is_pos")).alias("neg")))
    cum = prefix_sums(counts, ["score"], ["pos", "neg"], group_cols=["class"])
    # negatives strictly below the score + half of the tied negatives
    per = cum.groupBy("class").agg(
        F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") * 0.5)).alias("wins"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    per = per.where((F.col("P") > 0) & (F.col("N") > 0)).select(
        F.col("class").cast("int").alias("class"), F.col("P").cast("bigint").alias("support"),
        (F.col("wins") / (F.col("P") * F.col("N"))).alias("auc"))
    avg = per.agg(F.lit(None).cast("int").alias("class"), F.sum("support").cast("bigint").alias("support"),
                  (F.sum(F.col("auc") * F.col("support")) / F.sum("support")).alias("auc"))
    return per.unionByName(avg.where(F.col("support").isNotNull()))
