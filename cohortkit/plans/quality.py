"""Data-quality checks, profiles and descriptive counts of the event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.exprs import whole_number
from cohortkit.operators.joins import broadcast_if_small
from cohortkit.operators.profile import null_profile as null_profile_of
from cohortkit.operators.profile import schema_profile as schema_profile_of
from cohortkit.operators.ranking import global_positions
from cohortkit.plans.features import condition_features, distinct_occurrences
from cohortkit.session import fresh_run_path
from cohortkit.sources.sinks import store, store_side
from cohortkit.sources.tables import Tables, read_as_stored, read_table

# Columns checked per event table: (id, concept id, concept name, duration).
EVENT_TABLES = {
    "condition_events": ("condition_occurrence_id", "condition_concept_id",
                         "condition_concept_name", "condition_duration"),
    "drug_exposure": ("drug_exposure_id", "drug_concept_id", "drug_concept_name",
                      "drug_exposure_duration"),
    "observation_events": ("observation_id", "observation_concept_id",
                           "observation_concept_name", "observation_period_duration"),
}
RULES = ["orphan_person", "null_concept_name", "null_duration", "negative_duration",
         "unmapped_concept", "repeated_row"]


def validate_events(events: DataFrame, person: DataFrame, table_name: str) -> DataFrame:
    """Rule violation counts of one event table, one row per rule.

    Orphans are found on per-person row counts (pre-aggregated, so a person
    with a huge share of rows is one row in the anti-join); repeats from
    per-id counts.
    """
    id_col, concept_col, name_col, dur_col = EVENT_TABLES[table_name]
    simple = events.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(name_col).isNull()).alias("null_concept_name"),
        F.count_if(F.col(dur_col).isNull()).alias("null_duration"),
        F.count_if(F.col(dur_col) < 0).alias("negative_duration"),
        F.count_if(F.col(concept_col) == "0").alias("unmapped_concept"))
    per_person = events.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
    known = person.select("person_id").distinct().withColumn("_known", F.lit(True))
    orphans = (per_person.join(known, "person_id", "left")
               .agg(F.sum("n").alias("total_rows"),
                    F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("n"))), F.lit(0))
                    .alias("orphan_person")))
    repeats = (events.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
               .agg(F.sum("n").alias("total_rows"),
                    F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_row")))
    long = (simple.unpivot(["total_rows"], RULES[1:5], "rule", "failing_rows")
            .unionByName(orphans.unpivot(["total_rows"], ["orphan_person"], "rule", "failing_rows"))
            .unionByName(repeats.unpivot(["total_rows"], ["repeated_row"], "rule", "failing_rows")))
    return long.select(F.lit(table_name).alias("table_name"), "rule",
                       F.coalesce(F.col("failing_rows"), F.lit(0)).cast("bigint").alias("failing_rows"),
                       F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"))


def event_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations (orphans, null names, null/negative durations, unmapped
    concepts, repeated deliveries) of the three clinical event tables."""
    t = Tables(spark, data_dir)
    parts = [validate_events(read_table(spark, data_dir, name), t.person, name) for name in EVENT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_sets(entries: DataFrame, concept: DataFrame, names: DataFrame) -> DataFrame:
    """What each concept set entry finds: in the vocabulary, in other sets, and in the records.

    `names` has (domain_id, recorded, records): how many records have a name.
    """
    entries = entries.select("domain_id", "set_name", "concept_name").distinct()
    known = concept.select("domain_id", "concept_name").distinct().withColumn("_known", F.lit(True))
    sets = entries.groupBy("domain_id", "concept_name").agg(F.count(F.lit(1)).alias("_sets"))
    found = (entries.select("domain_id", "concept_name").distinct().withColumn("_plain", F.lower(F.trim("concept_name")))
             .join(names.withColumn("_plain", F.lower(F.trim("recorded"))), ["domain_id", "_plain"])
             .groupBy("domain_id", "concept_name")
             .agg(F.sum(F.when(F.col("recorded") == F.col("concept_name"), F.col("records"))).alias("_exact"),
                  F.sum(F.when(F.col("recorded") != F.col("concept_name"), F.col("records"))).alias("_missed")))
    keys = ["domain_id", "concept_name"]
    return entries.join(known, keys, "left").join(sets, keys, "left").join(found, keys, "left").select(
        "domain_id", "set_name", "concept_name", F.coalesce("_known", F.lit(False)).alias("in_vocabulary"),
        F.coalesce(F.col("_sets") - 1, F.lit(0)).cast("int").alias("other_sets"),
        F.coalesce("_exact", F.lit(0)).alias("records"), F.coalesce("_missed", F.lit(0)).alias("missed_records"))


def concept_set_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition and drug set entries that match nothing, lie in several sets,
    or miss records whose name is only spelt differently."""
    t = Tables(spark, data_dir)

    def recorded(table: str, domain: str) -> DataFrame:
        id_col, _, name_col, _ = EVENT_TABLES[table]
        return (read_table(spark, data_dir, table).where(F.col(name_col).isNotNull()).select(id_col, name_col).distinct()
                .groupBy(F.lit(domain).alias("domain_id"), F.col(name_col).alias("recorded"))
                .agg(F.count(F.lit(1)).alias("records")))

    names = recorded("condition_events", "Condition").unionByName(recorded("drug_exposure", "Drug"))
    return audit_sets(t.concept_set.where(F.col("domain_id").isin("Condition", "Drug")), t.concept, names)


def schema_profile(spark: SparkSession, data_dir: str, table: str = "person") -> DataFrame:
    """Column name, position, type and non-null count of any input table."""
    return schema_profile_of(read_as_stored(spark, data_dir, table))


def null_profile(spark: SparkSession, data_dir: str, table: str = "person") -> DataFrame:
    """Null (and NaN) count and share per column of any input table."""
    return null_profile_of(read_as_stored(spark, data_dir, table))


def vocabulary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary name, domain and class attached to every condition record."""
    t = Tables(spark, data_dir)
    vocab = t.concept.select(F.col("concept_id").alias("_cid"),
                             F.col("concept_name").alias("vocabulary_name"),
                             "domain_id", "concept_class_id")
    ev = t.condition_events.select("condition_occurrence_id", "condition_concept_id", "condition_concept_name")
    joined = ev.join(broadcast_if_small(vocab), ev["condition_concept_id"] == F.col("_cid"), "left")
    name, vname = F.col("condition_concept_name"), F.col("vocabulary_name")
    return joined.select(
        "condition_occurrence_id", "condition_concept_id", "vocabulary_name", "domain_id", "concept_class_id",
        F.when(name.isNotNull() & vname.isNotNull(), name == vname).alias("name_matches"))


def event_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition records with repeated deliveries removed (one row per occurrence)."""
    ev = Tables(spark, data_dir).condition_events
    return store(distinct_occurrences(ev), "condition_events_deduplicated")


def concept_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and distinct persons per condition name, ranked most frequent first."""
    ev = distinct_occurrences(
        Tables(spark, data_dir).condition_events.select(
            "condition_occurrence_id", "person_id", "condition_concept_name"))
    counts = ev.groupBy("condition_concept_name").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("person_id").alias("persons"))
    ranked = global_positions(
        counts, [F.col("records").desc(), F.col("condition_concept_name").asc_nulls_last()], "_pos")
    return ranked.select("condition_concept_name", "records", "persons",
                         (F.col("_pos") + 1).cast("int").alias("rank"))


def approx_persons_per_concept(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct persons per condition concept id."""
    ev = Tables(spark, data_dir).condition_events
    return ev.groupBy("condition_concept_id").agg(
        F.approx_count_distinct("person_id", rsd=rsd).alias("persons"))


def approx_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of duration per concept id
    (rank error at most n / accuracy), with the exact count."""
    ev = distinct_occurrences(
        Tables(spark, data_dir).condition_events.select(
            "condition_occurrence_id", "condition_concept_id", "condition_duration")).where(F.col("condition_duration").isNotNull())
    q = F.percentile_approx("condition_duration", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = ev.groupBy("condition_concept_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("condition_concept_id", "n",
                      *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])])


def condition_duration_by_partner(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Records, persons, mean/max duration and late-load share per data partner."""
    ev = distinct_occurrences(Tables(spark, data_dir).condition_events)
    due = F.col("condition_start_date").cast("timestamp_ntz") + F.make_interval(days=F.lit(late_days))
    return ev.groupBy("data_partner_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("person_id").alias("persons"),
        F.avg("condition_duration").alias("mean_duration"),
        F.max("condition_duration").alias("max_duration"),
        (F.count_if(F.col("loaded_at") > due) / F.count(F.lit(1))).alias("late_share"))


def person_condition_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """First/last condition date, span, occurrences, distinct concepts and visits per person."""
    ev = distinct_occurrences(Tables(spark, data_dir).condition_events)
    agg = ev.groupBy("person_id").agg(
        F.min("condition_start_date").alias("first_date"),
        F.greatest(F.max("condition_start_date"), F.max("condition_end_date")).alias("last_date"),
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("condition_concept_id").alias("distinct_concepts"),
        F.countDistinct("visit_occurrence_id").alias("distinct_visits"))
    return agg.select("person_id", "first_date", "last_date",
                      F.datediff("last_date", "first_date").alias("span_days"),
                      "occurrences", "distinct_concepts", "distinct_visits")


def person_first_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest condition per person (smallest occurrence id among same-day rows)
    with the number of distinct occurrences on that day.

    Two combinable aggregates: per (person, day), then per person.
    """
    ev = distinct_occurrences(Tables(spark, data_dir).condition_events)
    per_day = ev.groupBy("person_id", "condition_start_date").agg(
        F.count(F.lit(1)).alias("rows_on_day"),
        F.min(F.struct("condition_occurrence_id", "condition_concept_id", "condition_concept_name",
                       "condition_duration")).alias("first_row"))
    per_person = per_day.groupBy("person_id").agg(
        F.min(F.struct("condition_start_date", "rows_on_day", "first_row")).alias("f"))
    return per_person.select(
        "person_id", F.col("f.condition_start_date").alias("first_start_date"),
        F.col("f.first_row.condition_occurrence_id").alias("condition_occurrence_id"),
        F.col("f.first_row.condition_concept_id").alias("condition_concept_id"),
        F.col("f.first_row.condition_concept_name").alias("condition_concept_name"),
        F.col("f.first_row.condition_duration").alias("condition_duration"),
        F.col("f.rows_on_day").alias("rows_on_first_day"))


def ingest_person(person: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed persons, quarantined rows with a reason)."""
    yob = F.col("year_of_birth")
    bad_cond = yob.isNotNull() & whole_number(yob).isNull()
    good = person.where(~bad_cond).select(
        "person_id", whole_number(yob).alias("birth_year"),
        F.when(F.col("is_age_90_or_older") == "true", F.lit(True))
        .when(F.col("is_age_90_or_older") == "false", F.lit(False)).alias("age_90_or_older"),
        "gender_concept_name", "race_concept_name", "ethnicity_concept_name", "data_partner_id", "cohort")
    bad = person.where(bad_cond).withColumn("reason", F.lit("year_of_birth is not a whole number"))
    return good, bad


def person_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed person table; rows with an unparseable birth year are quarantined."""
    good, bad = ingest_person(Tables(spark, data_dir).person)
    store_side(bad, "person_quarantine")
    return store(good, "person_typed")


def string_index_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense index of person ids by condition row count (desc), then id."""
    counts = Tables(spark, data_dir).condition_events.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("rows"))
    ranked = global_positions(counts, [F.col("rows").desc(), F.col("person_id").asc()], "index")
    return ranked.select("person_id", "rows", "index")


def export_csv(df: DataFrame, name: str, separator: str = ",") -> DataFrame:
    r"""Write `df` as header CSV files (no row index) into a fresh folder and
    read them back with the original schema.

    Outer spaces, quotes, line breaks and empty texts survive. Nulls are
    written as \N, so a text of just these two characters reads as null.
    """
    spark = df.sparkSession
    path = fresh_run_path(spark, f"{name}_csv")
    form = {"header": True, "sep": separator, "escape": '"', "nullValue": r"\N", "emptyValue": "",
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("errorifexists").options(**form, quoteAll=True).csv(path)
    return spark.read.options(**form, multiLine=True).schema(df.schema).csv(path)


def feature_table_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition feature table exported as header CSV and read back unchanged."""
    t = Tables(spark, data_dir)
    return export_csv(condition_features(t.condition_events, t.concept_set, "max"), "condition_features")

