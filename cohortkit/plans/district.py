"""School-district exploration: learning-change labels, reshapes and summaries.

The district table is wide: one row per district, measures per period in
columns suffixed _1819 and _2021. Jobs reshape it to long rows (district,
measure, period, value) with `unpivot` and aggregate there, instead of
transposing in the driver. Column names are parsed once from the schema.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cohortkit.functions.exprs import safe_ratio, text_between
from cohortkit.operators.ranking import exact_quantiles
from cohortkit.sources.sinks import store
from cohortkit.sources.tables import Tables

PERIODS = ("1819", "2021")
SUBJECTS = ("math", "reading", "all")
STUDENT_MEASURES = ("total_students", "white_students", "black_students",
                    "hispanic_students", "asian_students")
RACES = ("white", "black", "hispanic", "asian")
# Display text of the learning-change labels; a missing label shows as '-100'.
LABEL_TEXT = {-1: "-1: Loss", 0: "0: Expected", 1: "1: Gain"}
MISSING_LABEL_TEXT = "-100"

SCORE_RE = re.compile(r"^avg_score_(?P<subject>[a-z]+)_all_grade(?P<grade>\d+)_(?P<period>\d{4})$")
TESTED_RE = re.compile(r"^tested_pct_(?P<subject>[a-z]+)_grade(?P<grade>\d+)_(?P<period>\d{4})$")


def period_columns(df: DataFrame) -> list[tuple[str, str, str]]:
    """(column, measure, period) for every column ending in a period suffix."""
    out = []
    for c in df.columns:
        for p in PERIODS:
            if c.endswith(f"_{p}"):
                out.append((c, c[: -len(p) - 1], p))
    return out


def long_periods(df: DataFrame, keys: list[str], cols: list[tuple[str, str, str]]) -> DataFrame:
    """Long rows (keys..., measure, period, value double) for the given columns."""
    pairs = [F.struct(F.lit(m).alias("measure"), F.lit(p).alias("period"),
                      F.col(c).cast("double").alias("value")) for c, m, p in cols]
    return (df.select(*keys, F.explode(F.array(*pairs)).alias("_mp"))
            .select(*keys, "_mp.measure", "_mp.period", "_mp.value"))


# ------------------------------------------------------------------ labels

def loss_quartiles(districts: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """q1 and q3 of loss_pct_<subject> per subject (exact, linear interpolation).

    The values are sorted in a distributed way; only the 3 x 2 thresholds
    reach the driver, where they become literals of the label expressions.
    """
    long = districts.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("subject"), F.col(f"loss_pct_{s}").cast("double").alias("v"))
        for s in SUBJECTS])).alias("x")).select("x.subject", "x.v")
    q = exact_quantiles(long, "v", [0.25, 0.75], ["subject"]).collect()
    found = {r.subject: (r.q_0, r.q_1) for r in q}
    return {s: found.get(s, (None, None)) for s in SUBJECTS}


def label_expr(value: F.Column, q1: float | None, q3: float | None) -> F.Column:
    """-1 below q1, 1 above q3, 0 otherwise; null for a null value."""
    if q1 is None:
        return F.lit(None).cast("int")
    return (F.when(value.isNull(), F.lit(None).cast("int"))
            .when(value < F.lit(q1), F.lit(-1))
            .when(value > F.lit(q3), F.lit(1))
            .otherwise(F.lit(0)))


def with_labels(districts: DataFrame) -> DataFrame:
    """Add label_math, label_reading and label_all."""
    qs = loss_quartiles(districts)
    return districts.withColumns({f"label_{s}": label_expr(F.col(f"loss_pct_{s}"), *qs[s])
                                  for s in SUBJECTS})


def label_text(label: F.Column) -> F.Column:
    expr = F.when(label.isNull(), F.lit(MISSING_LABEL_TEXT))
    for k, v in LABEL_TEXT.items():
        expr = expr.when(label == k, F.lit(v))
    return expr


def district_quartile_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-class learning-change label per district and subject."""
    d = with_labels(Tables(spark, data_dir).district_periods)
    return store(d.select("district_id", "label_math", "label_reading", "label_all"),
                 "district_labels")


def district_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts per subject and label, with the label's display text."""
    d = with_labels(Tables(spark, data_dir).district_periods)
    long = d.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("subject"), F.col(f"label_{s}").alias("label")) for s in SUBJECTS]))
        .alias("x")).select("x.subject", "x.label")
    return (long.groupBy("subject", "label").agg(F.count(F.lit(1)).alias("districts"))
            .select("subject", "label", label_text(F.col("label")).alias("label_text"), "districts"))


def district_locale_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Districts per math label and short locale type."""
    d = with_labels(Tables(spark, data_dir).district_periods)
    return (d.groupBy("label_math", text_between("locale", "-", ":").alias("locale_short"))
            .agg(F.count(F.lit(1)).alias("districts")))


# ----------------------------------------------------------------- reshapes

def district_period_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long rows (district, measure, period, value) of every per-period column."""
    d = Tables(spark, data_dir).district_periods
    return long_periods(d, ["district_id"], period_columns(d))


def district_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Difference and relative change 2020-21 vs 2018-19 per district and measure."""
    d = Tables(spark, data_dir).district_periods
    cols = set(d.columns)
    measures = [c[:-5] for c in d.columns if c.endswith("_1819") and f"{c[:-5]}_2021" in cols]
    rows = [F.struct(F.lit(m).alias("measure"), F.col(f"{m}_1819").cast("double").alias("before"),
                     F.col(f"{m}_2021").cast("double").alias("after")) for m in measures]
    long = d.select("district_id", F.explode(F.array(*rows)).alias("x")).select(
        "district_id", "x.measure", "x.before", "x.after")
    return long.select("district_id", "measure", "before", "after",
                       (F.col("after") - F.col("before")).alias("difference"),
                       safe_ratio(F.col("after") - F.col("before"), F.col("before")).alias("relative_change"))


def district_county_mean_then_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period and student measure: sum over counties of the county mean."""
    d = Tables(spark, data_dir).district_periods
    cols = [(f"{m}_{p}", m, p) for p in PERIODS for m in STUDENT_MEASURES]
    long = long_periods(d, ["county_id"], cols)
    county = long.groupBy("county_id", "period", "measure").agg(F.avg("value").alias("county_mean"))
    return (county.groupBy("period", "measure")
            .agg(F.sum("county_mean").cast("double").alias("sum_of_county_means")))


def district_race_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students of each race group and their share of the four groups, per period."""
    d = Tables(spark, data_dir).district_periods
    sums = d.agg(*[F.sum(f"{r}_students_{p}").alias(f"{r}_{p}") for p in PERIODS for r in RACES])
    rows = [F.struct(F.lit(p).alias("period"), F.lit(r).alias("race"),
                     F.col(f"{r}_{p}").cast("bigint").alias("students"),
                     safe_ratio(F.col(f"{r}_{p}"), sum(F.col(f"{x}_{p}") for x in RACES)).alias("share"))
            for p in PERIODS for r in RACES]
    return sums.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def row_mean(cols: list[str]) -> F.Column:
    """Mean of the non-null values among `cols`; null when all are null."""
    total = sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols)
    count = sum(F.col(c).isNotNull().cast("int") for c in cols)
    return F.when(count > 0, total / count)


def district_label_period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per math label and period: mean district score, free-lunch and attendance shares."""
    d = with_labels(Tables(spark, data_dir).district_periods)
    rows = []
    for p in PERIODS:
        score_cols = [c for c in d.columns if c.startswith("avg_score_") and c.endswith(f"_{p}")]
        rows.append(F.struct(F.lit(p).alias("period"), row_mean(score_cols).alias("score"),
                             F.col(f"free_lunch_pct_{p}").cast("double").alias("free_lunch"),
                             F.col(f"ada_pct_{p}").cast("double").alias("ada")))
    long = d.select("label_math", F.explode(F.array(*rows)).alias("x")).select("label_math", "x.*")
    return long.groupBy("label_math", "period").agg(
        F.avg("score").alias("mean_score"), F.avg("free_lunch").alias("mean_free_lunch_pct"),
        F.avg("ada").alias("mean_ada_pct"))


def district_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric column."""
    d = Tables(spark, data_dir).district_periods
    numeric = [f.name for f in d.schema if isinstance(f.dataType, NumericType)
               and f.name not in ("district_id", "county_id")]
    long = d.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in numeric]))
        .alias("x")).select("x.column_name", "x.v")
    long = long.where(F.col("v").isNotNull() & ~F.isnan("v"))
    basic = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quart = exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["column_name"])
    names = spark.createDataFrame([(c,) for c in numeric], "column_name string")
    out = names.join(basic, "column_name", "left").join(quart, "column_name", "left")
    return out.select("column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "std",
                      "min", F.col("q_0").alias("p25"), F.col("q_1").alias("p50"),
                      F.col("q_2").alias("p75"), "max")


def district_loss_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of loss_pct_<subject> per subject, empty bins included."""
    d = Tables(spark, data_dir).district_periods
    long = d.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("subject"), F.col(f"loss_pct_{s}").cast("double").alias("v"))
        for s in SUBJECTS])).alias("x")).select("x.subject", "x.v").where(F.col("v").isNotNull())
    stats = long.groupBy("subject").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = (long.join(stats, "subject")
              .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.lit(0))
                          .otherwise(F.least(F.floor((F.col("v") - F.col("lo")) / width).cast("int"),
                                             F.lit(bins - 1))))
              .groupBy("subject", "bin").agg(F.count(F.lit(1)).alias("districts")))
    grid = stats.select("subject", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(binned, ["subject", "bin"], "left")
            .select("subject", "bin",
                    (F.col("lo") + F.col("bin") * width).alias("bin_low"),
                    (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_high"),
                    F.coalesce("districts", F.lit(0)).cast("bigint").alias("districts")))


def district_grade_score_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and tested share per subject, grade and period across districts."""
    d = Tables(spark, data_dir).district_periods
    tested = {}
    for c in d.columns:
        m = TESTED_RE.match(c)
        if m:
            tested[(m["subject"], int(m["grade"]), m["period"])] = c
    rows = []
    for c in d.columns:
        m = SCORE_RE.match(c)
        if m:
            key = (m["subject"], int(m["grade"]), m["period"])
            t = tested.get(key)
            rows.append(F.struct(F.lit(key[0]).alias("subject"), F.lit(key[1]).alias("grade"),
                                 F.lit(key[2]).alias("period"), F.col(c).cast("double").alias("score"),
                                 (F.col(t).cast("double") if t else F.lit(None).cast("double")).alias("tested")))
    long = d.select(F.explode(F.array(*rows)).alias("x")).select("x.*")
    return long.groupBy("subject", "grade", "period").agg(
        F.avg("score").alias("mean_score"), F.avg("tested").alias("mean_tested_pct"),
        F.count("score").alias("districts"))
