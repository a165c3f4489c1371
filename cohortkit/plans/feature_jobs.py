"""Jobs over the assembled training feature table (diagnosis features).

Each takes the table in wide form (one column per feature) - the features of
the stored map column, in the map's order - so any other feature table with
the same shape can be passed to the operators directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.exprs import feature_list_text, parse_feature_list
from cohortkit.operators.code_index import frequency_index, indexed_rows
from cohortkit.operators.feature_table import (
    categorical_values,
    collapse_profiles,
    feature_moments,
    long_features,
    standardized_columns,
    variance_selection,
)
from cohortkit.operators.split import TRAIN, hash_split
from cohortkit.plans.cohort import LABEL, assembled_names, diagnosis_features_wide, features_map
from cohortkit.plans.features import distinct_occurrences
from cohortkit.sources.sinks import store
from cohortkit.sources.tables import Tables


def training_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """(wide diagnosis feature table, feature names)."""
    names = assembled_names(Tables(spark, data_dir).concept_set)
    return diagnosis_features_wide(spark, data_dir), names


def standardize(df: DataFrame, features: list[str], key: str = "person_id") -> DataFrame:
    """Long (key, split, feature, z) with the training part's mean and
    population standard deviation applied to both parts."""
    split = hash_split(df, key, seed="42")
    moments = feature_moments(split.where(F.col("split") == TRAIN), features)
    z = split.select(key, "split", *standardized_columns(features, moments))
    return long_features(z, [key, "split"], features, "z")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of every feature of the diagnosis table, per person and part."""
    df, names = training_table(spark, data_dir)
    return standardize(df, names)


def feature_category_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with at most 4 distinct values and their category indexes."""
    df, names = training_table(spark, data_dir)
    return categorical_values(df, names, 4)


def dedup_feature_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct (features, label) profile: smallest person_id, row count."""
    df, names = training_table(spark, data_dir)
    prof = collapse_profiles(df, "person_id", names, LABEL)
    return prof.select("person_id", "persons", features_map(names), LABEL)


def variance_threshold_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features whose population variance exceeds 0.8 * (1 - 0.8)."""
    df, names = training_table(spark, data_dir)
    return variance_selection(df, names)


def feature_list_report(selection: DataFrame) -> DataFrame:
    """Per (method, model): the selected features as bracketed quoted text,
    the form feature lists take in exported model reports. A list holds at
    most one entry per feature column."""
    chosen = selection.where(F.col("selected") == 1)
    return (chosen.groupBy("method", "model")
            .agg(F.array_sort(F.collect_list("feature")).alias("_features"))
            .select("method", "model", feature_list_text("_features").alias("features_text")))


def parse_feature_list_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature lists of the variance selection report, written as text and
    parsed back into string arrays."""
    df, names = training_table(spark, data_dir)
    report = feature_list_report(variance_selection(df, names))
    return report.withColumn("features", parse_feature_list("features_text"))


def code_features(events: DataFrame, persons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(numbering of the condition codes, records per person and numbered code).

    Codes are numbered by their records in the training cohort; both cohorts
    use that numbering, so codes that only hold-out persons have are skipped.
    """
    records = distinct_occurrences(events.select("condition_occurrence_id", "person_id", "condition_concept_id"))
    per_person = records.groupBy("person_id", "condition_concept_id").agg(F.count(F.lit(1)).alias("records"))
    cohorts = persons.where(F.col("cohort").isin("train", "test")).select("person_id", "cohort")
    counts = store(per_person.join(cohorts, "person_id"), "person_code_counts")
    numbers = store(frequency_index(counts.where("cohort = 'train'"), "condition_concept_id", "records"),
                    "condition_code_index")
    return numbers, indexed_rows(counts, numbers, "condition_concept_id").select(
        "person_id", "cohort", "condition_concept_id", "code_index", "records")


def concept_code_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered condition codes of training and hold-out persons, as raw features for a model."""
    t = Tables(spark, data_dir)
    return store(code_features(t.condition_events, t.person)[1], "concept_code_features")
