"""Evaluation jobs: the metric operators applied to evaluation rows built from
the tables.

Two kinds of evaluation rows are used:
- multi-class: districts with both a math and a reading learning-change
  label; label = math label, prediction = reading label (classes -1, 0, 1);
- binary: labelled persons; label = outcome after four weeks, prediction =
  outcome before four weeks (null as 0), score = the person's distinct
  condition occurrences.
Every metric job also accepts any other (label, prediction[, score]) table
through the operators in `cohortkit.operators.metrics`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators import metrics as M
from cohortkit.operators.ranking import exact_quantiles
from cohortkit.plans.district import with_labels
from cohortkit.sources.tables import Tables


def district_eval_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    d = with_labels(Tables(spark, data_dir).district_periods)
    return (d.where(F.col("label_math").isNotNull() & F.col("label_reading").isNotNull())
            .select("district_id", F.col("label_math").alias("label"),
                    F.col("label_reading").alias("prediction"), "loss_pct_reading"))


def person_eval_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    occ = (t.condition_events.groupBy("person_id")
           .agg(F.countDistinct("condition_occurrence_id").alias("occurrences")))
    return (t.person_outcome.join(occ, "person_id", "left")
            .select("person_id", F.col("pasc_code_after_four_weeks").alias("label"),
                    F.coalesce("pasc_code_prior_four_weeks", F.lit(0)).alias("prediction"),
                    F.coalesce("occurrences", F.lit(0)).cast("double").alias("score")))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (true, predicted) class pair, zero cells included."""
    return M.confusion_counts(district_eval_rows(spark, data_dir)).select(
        F.col("label").cast("int"), F.col("prediction").cast("int"), "count")


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1."""
    return M.weighted_metrics(M.confusion_counts(district_eval_rows(spark, data_dir)))


def mcc_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-class Matthews correlation."""
    return M.mcc(M.confusion_counts(district_eval_rows(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support with macro and weighted averages."""
    return M.classification_report(M.confusion_counts(district_eval_rows(spark, data_dir)))


def auc_ovr_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest ROC area per class and its support-weighted average.

    Class scores: loss for -1 is -change, gain for 1 is +change, expected
    for 0 is minus the distance of the change from its median.
    """
    rows = district_eval_rows(spark, data_dir)
    med = exact_quantiles(rows, "loss_pct_reading", [0.5]).first()
    median = med.q_0 if med else None
    x = F.col("loss_pct_reading").cast("double")
    scored = rows.select("label", (-x).alias("s_loss"), x.alias("s_gain"),
                         (-F.abs(x - F.lit(median))).alias("s_expected"))
    return M.ovr_auc(scored, "label", {-1: "s_loss", 0: "s_expected", 1: "s_gain"})


def binary_metrics_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tidy table of accuracy, weighted P/R/F1 and hard-label ROC and PR areas."""
    return M.hard_binary_metrics(person_eval_rows(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points per distinct score threshold with the trapezoid area."""
    return M.roc_points(person_eval_rows(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points per distinct score threshold."""
    return M.pr_points(person_eval_rows(spark, data_dir))
