"""Declared schemas and readers for the project's input tables.

Every table is read with its declared schema. A file that lacks a declared
column is refused: its values would otherwise read as null. Only the columns a
plan selects are read from parquet (column pruning and filter push-down reach
the scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "concept": (
        "concept_id string, concept_name string, domain_id string, vocabulary_id string, "
        "concept_class_id string, concept_code string, standard_concept string, "
        "invalid_reason string, valid_start_date date"
    ),
    "concept_set": "set_name string, domain_id string, concept_id string, concept_name string",
    "person": (
        "person_id string, year_of_birth string, month_of_birth int, is_age_90_or_older string, "
        "gender_concept_name string, race_concept_name string, ethnicity_concept_name string, "
        "location_id bigint, care_site_id bigint, data_partner_id int, cohort string"
    ),
    "person_outcome": (
        "person_id string, pasc_code_after_four_weeks int, pasc_code_prior_four_weeks int, "
        "covid_index date, time_to_pasc int, age_at_index string"
    ),
    "condition_events": (
        "condition_occurrence_id bigint, person_id string, visit_occurrence_id bigint, "
        "condition_concept_id string, condition_concept_name string, condition_start_date date, "
        "condition_end_date date, condition_duration int, condition_occurrence_count int, "
        "data_partner_id int, loaded_at timestamp_ntz"
    ),
    "condition_deliveries": (
        "condition_occurrence_id bigint, person_id string, visit_occurrence_id bigint, "
        "condition_concept_id string, condition_concept_name string, condition_start_date date, "
        "condition_end_date date, condition_duration int, condition_occurrence_count int, "
        "data_partner_id int, loaded_at timestamp_ntz"
    ),
    "drug_exposure": (
        "drug_exposure_id bigint, person_id string, visit_occurrence_id bigint, "
        "drug_concept_id string, drug_concept_name string, drug_exposure_start_date date, "
        "drug_exposure_end_date date, drug_exposure_duration int, quantity double, "
        "route_concept_name string, data_partner_id int, loaded_at timestamp_ntz"
    ),
    "observation_events": (
        "observation_id bigint, person_id string, visit_occurrence_id bigint, "
        "observation_concept_id string, observation_concept_name string, observation_date date, "
        "observation_period_id bigint, observation_period_duration int, value_as_string string, "
        "visit_concept_id string, data_partner_id int, loaded_at timestamp_ntz"
    ),
    "record_patients": (
        "Id string, BIRTHDATE string, DEATHDATE string, RACE string, ETHNICITY string, "
        "GENDER string, COUNTY string, HEALTHCARE_EXPENSES double"
    ),
    "record_conditions": (
        "START string, STOP string, PATIENT string, ENCOUNTER string, CODE bigint, DESCRIPTION string"
    ),
    "record_medications": (
        "START string, STOP string, PATIENT string, PAYER string, ENCOUNTER string, CODE bigint, "
        "DESCRIPTION string, BASE_COST double, PAYER_COVERAGE double, DISPENSES int, "
        "TOTALCOST double, REASONCODE bigint"
    ),
    "record_observations": (
        "DATE string, PATIENT string, ENCOUNTER string, CODE string, DESCRIPTION string, "
        "VALUE string, UNITS string, TYPE string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of `data_dir`; project tables use their declared schema."""
    stored = read_as_stored(spark, data_dir, name)
    if name not in SCHEMAS:
        return stored
    declared = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    missing = sorted(set(declared.columns) - set(stored.columns))
    if missing:
        raise ValueError(f"{table_path(data_dir, name)} lacks the columns {', '.join(missing)}")
    return declared


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with the columns and types that its files have."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: `Tables(spark, data_dir).condition_events`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
