"""Encounter-style record exports: ingest, patient flags, spans, cohorts, costs.

The exports carry dates as text ('YYYY-MM-DD' or 'YYYY-MM-DDTHH:MM:SSZ') and
repeated rows; every job parses with the same rule and says how it treats the
repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.functions.exprs import (
    decimal_value,
    flag,
    fractional_days,
    not_equals_flag,
    parse_record_time,
    safe_ratio,
)
from cohortkit.operators.encode import one_hot_observed as one_hot
from cohortkit.sources.sinks import store, store_side
from cohortkit.sources.tables import Tables

REFERENCE_YEAR = 2021

# Cumulative age flags of the record export: (column, operator, years).
RECORD_AGE_FLAGS = [
    ("age_infant", "<=", 2),
    ("age_toddler", ">", 2),
    ("age_adolescent", ">", 4),
    ("age_young_adult", ">", 14),
    ("age_adult", ">", 30),
    ("age_older_adult", ">", 50),
    ("age_elderly", ">", 90),
]
# Inverted category flags of the record export (0 when equal, else 1):
# (column, source column, value).
RECORD_CATEGORY_FLAGS = [
    ("race_white", "RACE", "white"),
    ("race_native", "RACE", "native"),
    ("race_asian", "RACE", "asian"),
    ("race_black", "RACE", "black"),
    ("race_other", "RACE", "other"),
    ("gender_m", "GENDER", "M"),
    ("gender_f", "GENDER", "F"),
    ("ethnicity_non", "ETHNICITY", "nonhispanic"),
    ("ethnicity_his", "ETHNICITY", "hispanic"),
]


def ingest_conditions(record_conditions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantined rows with a reason) of the condition export."""
    parsed = record_conditions.withColumn("start_ts", parse_record_time("START"))
    good = parsed.where(F.col("start_ts").isNotNull()).select(
        "start_ts", parse_record_time("STOP").alias("stop_ts"),
        "PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION")
    bad = (parsed.where(F.col("start_ts").isNull()).drop("start_ts")
           .withColumn("reason", F.lit("START is not a date or an ISO time")))
    return good, bad


def record_conditions_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed condition records; rows with an unparseable START are quarantined."""
    good, bad = ingest_conditions(Tables(spark, data_dir).record_conditions)
    store_side(bad, "record_conditions_quarantine")
    return store(good, "record_conditions_parsed")


def vocabulary_events(parsed: DataFrame, concept: DataFrame) -> DataFrame:
    """Parsed condition records as condition events with vocabulary concepts.

    A description matches a condition concept by name, whatever its letter
    case, outer spaces and closing remark in brackets: 'Cough (finding)' is
    'Cough'. Descriptions are matched once each, so a frequent one is no hot key.
    """
    def name(text: Column) -> Column:
        return F.lower(F.trim(text))

    text = F.trim("DESCRIPTION")
    plain = F.when(text.endswith(")"), F.regexp_replace(text, r"\([^(]*$", "")).otherwise(text)
    vocabulary = (concept.where(F.col("domain_id") == "Condition").groupBy(name(F.col("concept_name")).alias("_name"))
                  .agg(F.min(F.struct("concept_id", "concept_name")).alias("_concept")))
    described = (parsed.select("DESCRIPTION").distinct().withColumn("_name", name(plain))
                 .join(vocabulary, "_name").select("DESCRIPTION", "_concept"))
    start, end = F.col("start_ts").cast("date"), F.col("stop_ts").cast("date")
    return parsed.join(described, "DESCRIPTION", "left").select(
        F.col("PATIENT").alias("person_id"), F.col("ENCOUNTER").alias("visit_id"),
        F.coalesce("_concept.concept_id", F.lit("0")).alias("condition_concept_id"),
        F.coalesce("_concept.concept_name", F.lit("No matching concept")).alias("condition_concept_name"),
        start.alias("condition_start_date"), end.alias("condition_end_date"),
        F.datediff(end, start).alias("condition_duration"), F.col("CODE").alias("source_code"))


def record_conditions_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition records in the form that the cohort feature jobs read; each record once."""
    t = Tables(spark, data_dir)
    good, bad = ingest_conditions(t.record_conditions.distinct())
    store_side(bad, "record_events_quarantine")
    return store(vocabulary_events(good, t.concept), "record_condition_events")


def patient_flags(patients: DataFrame) -> DataFrame:
    """Cumulative age flags and inverted category flags per record patient."""
    age = F.lit(REFERENCE_YEAR) - F.substring("BIRTHDATE", 1, 4).try_cast("int")
    ops = {"<=": lambda a, k: a <= k, ">": lambda a, k: a > k}
    age_cols = [flag(ops[op](age, k)).alias(name) for name, op, k in RECORD_AGE_FLAGS]
    cat_cols = [not_equals_flag(src, v).alias(name) for name, src, v in RECORD_CATEGORY_FLAGS]
    return patients.select(F.col("Id").alias("PATIENT"), *age_cols, *cat_cols)


def record_patient_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and demographic flag columns per record patient."""
    return store(patient_flags(Tables(spark, data_dir).record_patients), "record_patient_flags")


def code_spans(records: DataFrame, code_name: str, desc_name: str) -> DataFrame:
    """Per (patient, code): total duration in days; per row's encounter: rows
    of that encounter; per (patient, code): rows with an encounter. Repeated
    rows count. Distinct result rows, encounter and dates dropped.

    Each measure is a grouped aggregate (combinable, pre-aggregated per task)
    joined back to the distinct (patient, code, description, encounter) rows,
    so a patient with very many rows never lands whole in one window task.
    """
    rows = records.select("PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION",
                          fractional_days(parse_record_time("START"),
                                          parse_record_time("STOP")).alias("duration"))
    per_code = rows.groupBy("PATIENT", "CODE").agg(
        F.coalesce(F.sum("duration"), F.lit(0.0)).alias("total_duration"),
        F.count("ENCOUNTER").alias("encounters_per_code"))
    per_encounter = (rows.where(F.col("ENCOUNTER").isNotNull())
                     .groupBy("PATIENT", "ENCOUNTER").agg(F.count(F.lit(1)).alias("codes_per_encounter")))
    keys = rows.select("PATIENT", "CODE", "DESCRIPTION", "ENCOUNTER").distinct()
    joined = (keys.join(per_encounter, ["PATIENT", "ENCOUNTER"], "left")
              .join(per_code, ["PATIENT", "CODE"]))
    return joined.select(
        "PATIENT", F.col("CODE").alias(code_name), F.col("DESCRIPTION").alias(desc_name),
        "total_duration", "codes_per_encounter", "encounters_per_code").distinct()


def record_condition_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition durations and encounter counts per patient and code."""
    spans = code_spans(Tables(spark, data_dir).record_conditions, "CONDITION_CODE", "CONDITION_DESC")
    return store(spans, "record_condition_spans")


def record_medication_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescription durations and encounter counts per patient and medication code."""
    spans = code_spans(Tables(spark, data_dir).record_medications, "MEDICATION_CODE", "MEDICATION_DESC")
    return store(spans, "record_medication_spans")


def covid_cohort_padded(spark: SparkSession, data_dir: str,
                        description: str = "COVID-19") -> DataFrame:
    """Records with the exact description, right-joined to all record patients."""
    t = Tables(spark, data_dir)
    hits = t.record_conditions.where(F.col("DESCRIPTION") == description)
    patients = t.record_patients
    joined = hits.join(patients, hits["PATIENT"] == patients["Id"], "right")
    return store(joined.select("Id", "BIRTHDATE", "RACE", "ETHNICITY", "GENDER",
                               "START", "STOP", "ENCOUNTER", "CODE"), "covid_cohort")


def record_observations_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation records right-joined to all record patients, renamed, TYPE dropped."""
    t = Tables(spark, data_dir)
    obs = t.record_observations.drop("TYPE")
    patients = t.record_patients.select("Id")
    joined = obs.join(patients, obs["PATIENT"] == patients["Id"], "right")
    return store(joined.select(
        F.col("Id").alias("PATIENT"), F.col("DATE").alias("OBS_DATE"), F.col("CODE").alias("OBS_CODE"),
        F.col("DESCRIPTION").alias("OBS_DESC"), F.col("VALUE").alias("OBS_VALUE"),
        F.col("UNITS").alias("OBS_UNITS")), "record_observations_by_patient")


def record_observation_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (code, unit) of numeric observations: parsed, unparsed and null
    value counts with mean, min and max; identical rows count once."""
    rows = Tables(spark, data_dir).record_observations.where(F.col("TYPE") == "numeric").distinct()
    v = decimal_value("VALUE")
    return (rows.withColumn("_v", v).groupBy("CODE", "UNITS")
            .agg(F.count("_v").alias("values"),
                 F.count_if(F.col("VALUE").isNotNull() & F.col("_v").isNull()).alias("unparsed"),
                 F.count_if(F.col("VALUE").isNull()).alias("nulls"),
                 F.avg("_v").alias("mean"), F.min("_v").alias("min"), F.max("_v").alias("max")))


def medication_cost_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, cost, coverage and share of all cost per payer (identical rows once)."""
    rows = Tables(spark, data_dir).record_medications.distinct()
    per_payer = rows.groupBy("PAYER").agg(
        F.count(F.lit(1)).alias("records"), F.sum("TOTALCOST").alias("total_cost"),
        F.sum("PAYER_COVERAGE").alias("covered"))
    # the window runs over the per-payer aggregate, one row per payer
    everything = Window.partitionBy()
    return per_payer.select(
        "PAYER", "records", "total_cost", "covered",
        safe_ratio("covered", "total_cost").alias("coverage_share"),
        safe_ratio(F.col("total_cost"), F.sum("total_cost").over(everything)).alias("cost_share"))


def code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (code, description) of condition records with row count and first start."""
    rows = Tables(spark, data_dir).record_conditions
    return rows.groupBy("CODE", "DESCRIPTION").agg(
        F.count(F.lit(1)).alias("record_rows"),
        F.min(parse_record_time("START")).alias("first_start"))


def one_hot_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record patients with race_, ethnicity_ and gender_ flag columns, one
    per value that occurs."""
    patients = Tables(spark, data_dir).record_patients.select("Id", "RACE", "ETHNICITY", "GENDER")
    return one_hot(patients, ["RACE", "ETHNICITY", "GENDER"], ["race", "ethnicity", "gender"])
