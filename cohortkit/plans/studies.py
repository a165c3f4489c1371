"""Cohort studies: outcomes derived from records, onsets, treatment periods,
matched controls and the drift between a training and a hold-out cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.exprs import flag, safe_ratio
from cohortkit.operators.feature_table import long_features
from cohortkit.operators.pivot import SET_COL, tag_with_sets
from cohortkit.operators.ranking import prefix_sums
from cohortkit.plans.cohort import (
    DEMOGRAPHIC_FLAGS,
    LABEL,
    assembled_names,
    demographics_train,
    diagnosis_features_wide,
    holdout_diagnosis_features_wide,
)
from cohortkit.plans.concept_sets import set_map
from cohortkit.sources.sinks import store
from cohortkit.sources.tables import Tables

COVID, POST_ACUTE = "COVID-19", "Post-acute COVID-19"
ACUTE_DAYS = 28  # the acute phase, from the COVID index date


# ------------------------------------------------------------------ outcomes

def outcomes_from_records(conditions: DataFrame, concept: DataFrame) -> DataFrame:
    """COVID index date and post-acute outcome codes of everyone with a COVID record.

    Records count by concept id, so that the recorded name's spelling plays no
    part. A person's post-acute start dates are gathered as a set, which is as
    long as the calendar at most.
    """
    wanted = (concept.where((F.col("domain_id") == "Condition") & F.col("concept_name").isin(COVID, POST_ACUTE))
              .select(F.col("concept_id").alias("condition_concept_id"), "concept_name").distinct())
    records = (conditions.select("person_id", "condition_concept_id", "condition_start_date")
               .join(wanted, "condition_concept_id"))
    start = F.col("condition_start_date")
    persons = (records.groupBy("person_id")
               .agg(F.min(F.when(F.col("concept_name") == COVID, start)).alias("covid_index"),
                    F.collect_set(F.when(F.col("concept_name") == POST_ACUTE, start)).alias("starts"))
               .where("covid_index is not null"))
    days = F.transform("starts", lambda d: F.datediff(d, "covid_index"))
    first_late = F.array_min(F.filter("days", lambda d: d >= ACUTE_DAYS))
    return persons.withColumn("days", days).select(
        "person_id", "covid_index", flag(first_late.isNotNull()).alias(LABEL),
        flag(F.exists("days", lambda d: d < ACUTE_DAYS)).alias("pasc_code_prior_four_weeks"),
        first_late.alias("time_to_pasc"))


def derive_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A label table made from condition records, for cohorts that come without one."""
    t = Tables(spark, data_dir)
    return store(outcomes_from_records(t.condition_events, t.concept), "derived_outcome_labels")


def new_onset_after_covid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per condition set and outcome: persons whose first such condition came
    before, during or after the acute phase, and the share of those still free
    of it after that phase who get it later."""
    t = Tables(spark, data_dir)
    sets = set_map(t.concept_set, "Condition", by="name")
    outcome = t.person_outcome.select("person_id", "covid_index", LABEL)
    onsets = (tag_with_sets(t.condition_events.select("person_id", "condition_concept_name", "condition_start_date"),
                            "condition_concept_name", sets)
              .where(F.col(SET_COL).isNotNull())
              .groupBy("person_id", SET_COL).agg(F.min("condition_start_date").alias("onset")))
    day = F.datediff("onset", "covid_index")
    counts = onsets.join(outcome, "person_id").groupBy(F.col(SET_COL).alias("set_name"), LABEL).agg(
        F.count_if(day < 0).alias("before"), F.count_if(day.between(0, ACUTE_DAYS - 1)).alias("acute"),
        F.count_if(day >= ACUTE_DAYS).alias("after"))
    names = [r.set_name for r in sets.select("set_name").distinct().collect()]  # as many as the specification has
    every = (outcome.groupBy(LABEL).agg(F.count(F.lit(1)).alias("persons"))
             .withColumn("set_name", F.explode(F.array(*map(F.lit, names)).cast("array<string>"))))
    before, acute, after = (F.coalesce(c, F.lit(0)) for c in ("before", "acute", "after"))
    return every.join(counts, ["set_name", LABEL], "left").select(
        "set_name", LABEL, "persons", before.alias("onset_before"), acute.alias("onset_acute"),
        after.alias("onset_after"), safe_ratio(after, F.col("persons") - before - acute).alias("later_share"))


# --------------------------------------------------------- treatment periods

def treatment_eras(exposures: DataFrame, drug_sets: DataFrame, max_gap: int = 30) -> DataFrame:
    """Exposures of a person to a drug set, merged where at most `max_gap` days lie between.

    Exposures that start on the same day are first combined, so the ordered
    pass over a person's exposures sees one row per calendar day at most.
    """
    start, end = F.col("drug_exposure_start_date"), F.col("drug_exposure_end_date")
    rows = exposures.select("drug_exposure_id", "person_id", "drug_concept_name", start, end).distinct()
    days = (tag_with_sets(rows, "drug_concept_name", drug_sets).where(F.col(SET_COL).isNotNull())
            .groupBy("person_id", F.col(SET_COL).alias("set_name"), start.alias("start"))
            .agg(F.max(F.greatest(start, end)).alias("last"), F.count(F.lit(1)).alias("exposures")))
    in_order = Window.partitionBy("person_id", "set_name").orderBy("start")
    covered_to = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.col("apart")
    eras = (days.withColumn("apart", F.datediff("start", covered_to))
            .withColumn("era", F.sum(flag(apart.isNull() | (apart > max_gap))).over(in_order)))
    uncovered = F.when((apart > 1) & (apart <= max_gap), apart - 1).otherwise(0)
    return (eras.groupBy("person_id", "set_name", "era")
            .agg(F.min("start").alias("era_start"), F.max("last").alias("era_end"),
                 F.sum("exposures").alias("exposures"), F.sum(uncovered).cast("int").alias("gap_days"))
            .drop("era"))


def drug_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous treatment periods per person and drug."""
    t = Tables(spark, data_dir)
    return treatment_eras(t.drug_exposure, set_map(t.concept_set, "Drug", by="name"))


# ---------------------------------------------------------- matched controls

def nearest_controls(persons: DataFrame, k: int = 3) -> DataFrame:
    """(case_id, rank, control_id, days_apart): for every case the k controls
    of its profile with the closest dates; the smaller id goes first on ties.

    `persons` has person_id, profile, day and is_case. Cases and controls are
    never paired. The k closest controls of a day lie on the k control days
    before it and the k after it, and only k controls of a day can matter, so
    a day has 2 k^2 candidates however large its profile is.
    """
    by_id = Window.partitionBy("profile", "day").orderBy("person_id")
    controls = (persons.where("not is_case").withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k)
                .select("profile", "day", F.col("person_id").alias("control_id")))
    days = (persons.where("day is not null").groupBy("profile", "day")
            .agg(F.max("is_case").alias("has_cases"), F.max(~F.col("is_case")).alias("has_controls"))
            .withColumn("place", F.sum(flag("has_controls")).over(Window.partitionBy("profile").orderBy("day"))))
    control_days = days.where("has_controls").select("profile", "place", "day")
    near = (days.where("has_cases")
            .select("profile", F.col("day").alias("case_day"),
                    F.explode(F.sequence(F.col("place") - k + 1, F.col("place") + k)).alias("place"))
            .join(control_days, ["profile", "place"]).join(controls, ["profile", "day"])
            .withColumn("days_apart", F.abs(F.datediff("day", "case_day"))))
    closest = Window.partitionBy("profile", "case_day").orderBy("days_apart", "control_id")
    chosen = near.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= k)
    cases = persons.where("is_case").select(F.col("person_id").alias("case_id"), "profile",
                                            F.col("day").alias("case_day"))
    return cases.join(chosen, ["profile", "case_day"]).select("case_id", "rank", "control_id", "days_apart")


def matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three controls of the same age group and gender for every person with the outcome."""
    t = Tables(spark, data_dir)
    flags = [c for c in DEMOGRAPHIC_FLAGS if c.startswith(("age_", "gender_"))]
    persons = (demographics_train(t.person, t.person_outcome)
               .join(t.person_outcome.select("person_id", "covid_index"), "person_id")
               .select("person_id", F.concat(*flags).alias("profile"), F.col("covid_index").alias("day"),
                       (F.col(LABEL) == 1).alias("is_case")))
    return nearest_controls(store(persons, "matching_candidates"))


# -------------------------------------------------------------------- drift

def drift_report(train: DataFrame, holdout: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: both means, their difference in standard deviations, and
    the largest gap between the two cumulative distributions."""
    sides = train.select(F.lit(True).alias("_train"), *features).unionByName(
        holdout.select(F.lit(False).alias("_train"), *features))
    rows = long_features(sides, ["_train"], features).withColumn("value", F.col("value").cast("double"))
    on_train, on_holdout = F.when(F.col("_train"), F.col("value")), F.when(~F.col("_train"), F.col("value"))
    moments = rows.groupBy("feature").agg(
        F.avg(on_train).alias("train_mean"), F.avg(on_holdout).alias("holdout_mean"),
        F.sqrt((F.var_pop(on_train) + F.var_pop(on_holdout)) / 2).alias("spread"),
        F.count(on_train).alias("n_train"), F.count(on_holdout).alias("n_holdout"))
    counts = rows.where("value is not null").groupBy("feature", "value").agg(
        F.count(on_train).alias("train"), F.count(on_holdout).alias("holdout"))
    running = prefix_sums(counts, ["value"], ["train", "holdout"], ["feature"]).join(moments, "feature")
    gap = F.abs(safe_ratio("cum_train", "n_train") - safe_ratio("cum_holdout", "n_holdout"))
    gaps = running.groupBy("feature").agg(F.max(gap).alias("max_gap"))
    return moments.join(gaps, "feature", "left").select(
        "feature", "train_mean", "holdout_mean",
        safe_ratio(F.col("holdout_mean") - F.col("train_mean"), "spread").alias("std_difference"), "max_gap")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every diagnosis feature between training and hold-out persons."""
    names = assembled_names(Tables(spark, data_dir).concept_set)
    return drift_report(store(diagnosis_features_wide(spark, data_dir), "drift_training_side"),
                        store(holdout_diagnosis_features_wide(spark, data_dir), "drift_holdout_side"), names)
