"""Demographic feature tables, labels and the assembled training/hold-out tables.

The assembled tables carry their 65 features as one `features` map column
(condition sets, demographic flags, drug sets), so every row of every cohort
has the same names whatever its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.exprs import flag, whole_number
from cohortkit.operators.encode import range_flags, value_flags
from cohortkit.operators.joins import members_first
from cohortkit.plans.concept_sets import OTHER_CONDITION, OTHER_DRUG, set_names
from cohortkit.plans.features import condition_features, drug_features
from cohortkit.sources.sinks import store
from cohortkit.sources.tables import Tables

LABEL = "pasc_code_after_four_weeks"

# Reference year for ages of the hold-out cohort, and the birth year assigned
# to persons whose birth year is masked because they are 90 or older.
REFERENCE_YEAR = 2021
MASKED_90_BIRTH_YEAR = 1932

# Age bands [low, high) in years.
AGE_BANDS = [
    ("age_infant", None, 2),
    ("age_toddler", 2, 4),
    ("age_adolescent", 4, 14),
    ("age_young_adult", 14, 30),
    ("age_adult", 30, 50),
    ("age_older_adult", 50, 90),
]
# Demographic value flags: (column name, concept name(s)).
GENDER_FLAGS = [("gender_fem", "FEMALE"), ("gender_mal", "MALE")]
RACE_FLAGS = [
    ("race_none", "None"),
    ("race_mult", "Multiple race"),
    ("race_unk", "Unknown"),
    ("race_whi", "White"),
    ("race_his", "Hispanic"),
    ("race_asi", "Asian"),
    ("race_bla", "Black or African American"),
    ("race_nat", "Native Hawaiian or Other Pacific Islander"),
    ("race_ind", "American Indian or Alaska Native"),
]
ETHNICITY_FLAGS = [
    ("ethnicity_unk", ("Unknown", "No matching concept")),
    ("ethnicity_his", "Hispanic or Latino"),
    ("ethnicity_not_his", "Not Hispanic or Latino"),
]

DEMOGRAPHIC_FLAGS = ([b[0] for b in AGE_BANDS] + ["age_elderly"]
                     + [g[0] for g in GENDER_FLAGS] + ["gender_unk"]
                     + [r[0] for r in RACE_FLAGS] + [e[0] for e in ETHNICITY_FLAGS])


def demographic_columns(age: F.Column) -> list[F.Column]:
    """The 22 demographic flags plus `age`, from a person row and its age."""
    gender = F.col("gender_concept_name")
    return (range_flags(age, AGE_BANDS)
            + [flag(F.col("is_age_90_or_older") == "true").alias("age_elderly")]
            + value_flags(gender, GENDER_FLAGS)
            + [flag(~F.coalesce(gender.isin("FEMALE", "MALE"), F.lit(False))).alias("gender_unk")]
            + value_flags("race_concept_name", RACE_FLAGS)
            + value_flags("ethnicity_concept_name", ETHNICITY_FLAGS)
            + [age.alias("age")])


def demographics_train(person: DataFrame, outcome: DataFrame) -> DataFrame:
    """Training cohort persons with an outcome row; age from age at index."""
    joined = (person.where(F.col("cohort") == "train")
              .join(outcome.select("person_id", "age_at_index", LABEL), "person_id"))
    return joined.select("person_id", *demographic_columns(whole_number("age_at_index")), LABEL)


def demographics_holdout(person: DataFrame) -> DataFrame:
    """Hold-out cohort; age at the reference year, 90+ persons born in 1932."""
    birth = (F.when(F.col("is_age_90_or_older") == "true", F.lit(MASKED_90_BIRTH_YEAR))
             .otherwise(whole_number("year_of_birth")))
    age = (F.lit(REFERENCE_YEAR) - birth).cast("int")
    return (person.where(F.col("cohort") == "test")
            .select("person_id", *demographic_columns(age)))


def outcome_label_table(outcome: DataFrame) -> DataFrame:
    after = F.col(LABEL)
    prior = F.col("pasc_code_prior_four_weeks")
    return outcome.select("person_id", after,
                          flag((after == 1) | (prior == 1)).alias("pasc_any"))


# ------------------------------------------------------------- feature maps

def feature_names(concept_set: DataFrame) -> tuple[list[str], list[str]]:
    """(condition columns, drug columns) of the assembled tables, Other included."""
    cond = set_names(concept_set, "Condition") + [OTHER_CONDITION]
    drug = set_names(concept_set, "Drug") + [OTHER_DRUG]
    return cond, drug


def assembled_names(concept_set: DataFrame) -> list[str]:
    cond, drug = feature_names(concept_set)
    return cond + DEMOGRAPHIC_FLAGS + drug


def features_map(names: list[str]) -> F.Column:
    """map<string,int> of the named columns, in the given key order."""
    pairs = []
    for n in names:
        pairs += [F.lit(n), F.col(n).cast("int")]
    return F.create_map(*pairs).alias("features")


def diagnosis_wide(conditions: DataFrame, drugs: DataFrame, demographics: DataFrame,
                   concept_set: DataFrame, label: bool) -> DataFrame:
    """Persons present in all three feature tables, 65 feature columns wide.

    All three inputs are one row per person and come out of aggregates
    hash-partitioned on person_id, so the joins need no further exchange of
    the condition and drug sides.
    """
    cond_names, drug_names = feature_names(concept_set)
    cond = condition_features(members_first(conditions, demographics, "person_id"), concept_set, "max")
    drug = drug_features(members_first(drugs, demographics, "person_id"), concept_set, "max")
    dem_cols = DEMOGRAPHIC_FLAGS + ([LABEL] if label else [])
    wide = (cond.join(demographics.select("person_id", *dem_cols), "person_id")
            .join(drug, "person_id"))
    return wide.select("person_id", *cond_names, *DEMOGRAPHIC_FLAGS, *drug_names,
                       *([LABEL] if label else []))


def demographic_wide(demographics: DataFrame, concept_set: DataFrame, label: bool) -> DataFrame:
    """Demographic rows padded to the 65 names: condition and drug columns 0."""
    cond_names, drug_names = feature_names(concept_set)
    zeros = {n: F.lit(0) for n in cond_names + drug_names}
    return demographics.withColumns(zeros).select(
        "person_id", *cond_names, *DEMOGRAPHIC_FLAGS, *drug_names, *([LABEL] if label else []))


def to_feature_map(wide: DataFrame, names: list[str], label: bool) -> DataFrame:
    return wide.select("person_id", features_map(names), *([LABEL] if label else []))


def dem_or_dia_wide(demographics: DataFrame, diagnosis: DataFrame, concept_set: DataFrame) -> DataFrame:
    """Union of demographic-only and diagnosis rows; rows with equal features
    and label collapse to one that keeps the smallest person_id.

    The collapse groups by the scalar feature columns (maps are not
    groupable); min() is combinable, so a very common profile is merged
    map-side before the shuffle.
    """
    names = assembled_names(concept_set)
    stacked = demographic_wide(demographics, concept_set, True).unionByName(diagnosis)
    return (stacked.groupBy(*names, LABEL).agg(F.min("person_id").alias("person_id"))
            .select("person_id", *names, LABEL))


# ------------------------------------------------------------------ jobs

def demographic_features_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographic flags, age and label of labelled training persons."""
    t = Tables(spark, data_dir)
    return store(demographics_train(t.person, t.person_outcome), "demographic_features")


def demographic_features_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demographic flags and age of the hold-out cohort."""
    t = Tables(spark, data_dir)
    return store(demographics_holdout(t.person), "demographic_features_holdout")


def outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome after four weeks and an any-time outcome flag per labelled person."""
    t = Tables(spark, data_dir)
    return store(outcome_label_table(t.person_outcome), "outcome_labels")


def diagnosis_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return diagnosis_wide(t.condition_events, t.drug_exposure,
                          demographics_train(t.person, t.person_outcome), t.concept_set, True)


def holdout_diagnosis_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return diagnosis_wide(t.condition_events, t.drug_exposure,
                          demographics_holdout(t.person), t.concept_set, False)


def dem_or_dia_features_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    dem = demographics_train(t.person, t.person_outcome)
    dia = diagnosis_wide(t.condition_events, t.drug_exposure, dem, t.concept_set, True)
    return dem_or_dia_wide(dem, dia, t.concept_set)


def holdout_dem_or_dia_features_wide(spark: SparkSession, data_dir: str, tag_source: bool = False) -> DataFrame:
    """Hold-out demographic rows and diagnosis rows; rows equal in person_id and
    features collapse. With tag_source, `from_diagnosis` tells a row's origin
    (a collapsed pair counts as diagnosis)."""
    t = Tables(spark, data_dir)
    names = assembled_names(t.concept_set)
    dem = demographics_holdout(t.person)
    dia = diagnosis_wide(t.condition_events, t.drug_exposure, dem, t.concept_set, False)
    stacked = (demographic_wide(dem, t.concept_set, False).withColumn("from_diagnosis", F.lit(0))
               .unionByName(dia.withColumn("from_diagnosis", F.lit(1))))
    out = stacked.groupBy("person_id", *names).agg(F.max("from_diagnosis").alias("from_diagnosis"))
    return out if tag_source else out.drop("from_diagnosis")


def diagnosis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training persons with condition, demographic and drug features."""
    names = assembled_names(Tables(spark, data_dir).concept_set)
    return store(to_feature_map(diagnosis_features_wide(spark, data_dir), names, True),
                 "diagnosis_features")


def holdout_diagnosis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out persons with condition, demographic and drug features."""
    names = assembled_names(Tables(spark, data_dir).concept_set)
    return store(to_feature_map(holdout_diagnosis_features_wide(spark, data_dir), names, False),
                 "holdout_diagnosis_features")


def dem_or_dia_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final training table: demographic-only and diagnosis rows, profiles collapsed."""
    names = assembled_names(Tables(spark, data_dir).concept_set)
    return store(to_feature_map(dem_or_dia_features_wide(spark, data_dir), names, True),
                 "dem_or_dia_features")


def holdout_dem_or_dia_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out scoring table: demographic and diagnosis rows of test persons."""
    names = assembled_names(Tables(spark, data_dir).concept_set)
    return store(to_feature_map(holdout_dem_or_dia_features_wide(spark, data_dir), names, False),
                 "holdout_dem_or_dia_features")


def persons_missing_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training persons lacking condition or drug records."""
    t = Tables(spark, data_dir)
    labelled = (t.person.where(F.col("cohort") == "train").select("person_id")
                .join(t.person_outcome.select("person_id"), "person_id"))
    with_cond = t.condition_events.select("person_id").distinct().withColumn("has_conditions", F.lit(True))
    with_drug = t.drug_exposure.select("person_id").distinct().withColumn("has_drugs", F.lit(True))
    out = (labelled.join(with_cond, "person_id", "left").join(with_drug, "person_id", "left")
           .select("person_id",
                   F.coalesce("has_conditions", F.lit(False)).alias("has_conditions"),
                   F.coalesce("has_drugs", F.lit(False)).alias("has_drugs")))
    return out.where(~(F.col("has_conditions") & F.col("has_drugs")))


def train_holdout_column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns present on only one of the stored training and hold-out demographic tables."""
    return column_diff(demographic_features_train(spark, data_dir), demographic_features_holdout(spark, data_dir))


def column_diff(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """(column_name, side) of the columns that only one of two tables has."""
    rows = ([(c, "train_only") for c in train.columns if c not in holdout.columns]
            + [(c, "holdout_only") for c in holdout.columns if c not in train.columns])
    return train.sparkSession.createDataFrame(rows, "column_name string, side string")
