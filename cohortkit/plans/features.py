"""Per-person feature tables from condition, drug and observation events.

Each table has one row per person found in the event table and one column per
concept set of the domain (plus an Other column for conditions and drugs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.pivot import concept_pivot
from cohortkit.plans.concept_sets import OTHER_CONDITION, OTHER_DRUG, set_map, set_names
from cohortkit.sources.sinks import store
from cohortkit.sources.tables import Tables

LABEL = "pasc_code_after_four_weeks"


def distinct_occurrences(events: DataFrame) -> DataFrame:
    """One row per event. Repeated deliveries are exact copies, so whole rows
    are compared: a hash aggregate, where keeping one row per id would sort."""
    return events.distinct()


# ---------------------------------------------------------------- conditions

def condition_features(conditions: DataFrame, concept_set: DataFrame, how: str) -> DataFrame:
    """Condition feature table; how = 'max' (longest duration), 'sum' (total
    duration over distinct occurrences) or 'binary'."""
    names = set_names(concept_set, "Condition")
    events = conditions.select("person_id", "condition_occurrence_id",
                               "condition_concept_name", "condition_duration")
    if how == "sum":
        events = distinct_occurrences(events)
    return concept_pivot(events, "person_id", "condition_concept_name",
                         set_map(concept_set, "Condition", by="name"), names,
                         value=None if how == "binary" else "condition_duration",
                         how=how, other=OTHER_CONDITION)


def condition_features_max_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest matching condition duration per person and condition set."""
    t = Tables(spark, data_dir)
    return store(condition_features(t.condition_events, t.concept_set, "max"),
                 "condition_features")


def condition_features_total_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed duration of distinct matching occurrences per person and set."""
    t = Tables(spark, data_dir)
    return store(condition_features(t.condition_events, t.concept_set, "sum"),
                 "condition_features_total")


def condition_features_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 per person and condition set: any matching condition row."""
    t = Tables(spark, data_dir)
    return store(condition_features(t.condition_events, t.concept_set, "binary"),
                 "condition_features_binary")


def condition_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (person, exact condition name): records with an occurrence count,
    visit-linked records and distinct visits, over distinct occurrences."""
    t = Tables(spark, data_dir)
    events = distinct_occurrences(
        t.condition_events.select("condition_occurrence_id", "person_id", "condition_concept_name",
                                  "condition_occurrence_count", "visit_occurrence_id"))
    return (events.where(F.col("condition_concept_name").isNotNull())
            .groupBy("person_id", "condition_concept_name")
            .agg(F.count("condition_occurrence_count").alias("event_rows"),
                 F.count("visit_occurrence_id").alias("visit_rows"),
                 F.countDistinct("visit_occurrence_id").alias("distinct_visits")))


# --------------------------------------------------------------------- drugs

def drug_features(drugs: DataFrame, concept_set: DataFrame, how: str) -> DataFrame:
    """Drug feature table; how = 'max' (longest exposure) or 'binary'."""
    names = set_names(concept_set, "Drug")
    events = drugs.select("person_id", "drug_concept_name", "drug_exposure_duration")
    return concept_pivot(events, "person_id", "drug_concept_name",
                         set_map(concept_set, "Drug", by="name"), names,
                         value=None if how == "binary" else "drug_exposure_duration",
                         how=how, other=OTHER_DRUG)


def drug_features_max_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest matching drug exposure per person and drug set."""
    t = Tables(spark, data_dir)
    return store(drug_features(t.drug_exposure, t.concept_set, "max"), "drug_features")


def drug_features_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 per person and drug set: any matching exposure."""
    t = Tables(spark, data_dir)
    return store(drug_features(t.drug_exposure, t.concept_set, "binary"), "drug_features_binary")


# -------------------------------------------------------------- observations

def observation_features(observations: DataFrame, concept_set: DataFrame,
                         outcome: DataFrame, how: str) -> DataFrame:
    """Observation feature table matched by concept id, label attached.

    how = 'max' (longest observation period) or 'binary'. There is no Other
    column. The label comes from the outcome table, null when absent.
    """
    names = set_names(concept_set, "Observation")
    events = observations.select("person_id", "observation_concept_id",
                                 "observation_period_duration")
    pivot = concept_pivot(events, "person_id", "observation_concept_id",
                          set_map(concept_set, "Observation", by="id"), names,
                          value=None if how == "binary" else "observation_period_duration",
                          how=how)
    labels = outcome.select("person_id", LABEL)
    return pivot.join(labels, "person_id", "left")


def observation_features_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest observation period per person and observation set, with label."""
    t = Tables(spark, data_dir)
    return store(observation_features(t.observation_events, t.concept_set, t.person_outcome, "max"),
                 "observation_features")


def observation_features_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 per person and observation set, with label."""
    t = Tables(spark, data_dir)
    return store(observation_features(t.observation_events, t.concept_set, t.person_outcome,
                                      "binary"), "observation_features_binary")
