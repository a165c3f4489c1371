"""Operators over a wide feature table (key, feature columns..., [label]).

Per-feature statistics are computed for all features in ONE aggregate pass;
their number is that of the features, so they come back to the driver as a
single row and enter later expressions as literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import isfinite

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Variance threshold of a 0/1 feature that is 80 % constant: p * (1 - p).
VARIANCE_THRESHOLD = 0.8 * (1 - 0.8)


def feature_moments(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """{feature: (mean, population std)} over non-null values, one pass."""
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {f: (row[f"m{i}"], row[f"s{i}"]) for i, f in enumerate(features)}


def standardized_columns(features: Sequence[str], moments: dict) -> list:
    """z = (x - m) / s per feature; 0 when s is 0 or undefined."""
    cols = []
    for f in features:
        m, s = moments[f]
        x = F.col(f).cast("double")
        if not s:
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(m)) / F.lit(s)
        cols.append(z.alias(f))
    return cols


def long_features(df: DataFrame, keys: Sequence[str], features: Sequence[str],
                  value_name: str = "value") -> DataFrame:
    """(keys..., feature, value) rows of the wide table."""
    return df.unpivot(list(keys), list(features), "feature", value_name)


def variance_selection(df: DataFrame, features: Sequence[str],
                       threshold: float = VARIANCE_THRESHOLD) -> DataFrame:
    """feature, method, model, population variance, selected (variance >= threshold).

    The comparison is exact: n * sum(x^2) - sum(x)^2 against threshold * n^2,
    in fractions, so that a variance equal to the threshold always counts.
    """
    values = [F.col(f).cast("double") for f in features]
    row = df.agg(*[agg.alias(f"{name}{i}") for i, v in enumerate(values) for name, agg in (
        ("v", F.var_pop(v)), ("n", F.count(v)), ("s", F.sum(v)), ("q", F.sum(v * v)))]).first()
    rows = []
    for i, f in enumerate(features):
        n, total, squares = row[f"n{i}"], row[f"s{i}"], row[f"q{i}"]
        reached = bool(n) and isfinite(squares) and (
            n * Fraction(squares) - Fraction(total) ** 2 >= Fraction(str(threshold)) * n * n)
        rows.append((f, "Variance Threshold", "None", row[f"v{i}"], int(reached)))
    return df.sparkSession.createDataFrame(
        rows, "feature string, method string, model string, variance double, selected int")


def categorical_values(df: DataFrame, features: Sequence[str], max_categories: int = 4) -> DataFrame:
    """(feature, value, category_index) for features with at most
    `max_categories` distinct non-null values; index counts values ascending.

    Distinct (feature, value) pairs are found by a combinable aggregate; the
    window that numbers the values only sees features already known to have
    few values.
    """
    long = long_features(df.select(*[F.col(f).cast("double").alias(f) for f in features]), [], features)
    pairs = long.where(F.col("value").isNotNull() & ~F.isnan("value")).select("feature", "value").distinct()
    small = (pairs.groupBy("feature").agg(F.count(F.lit(1)).alias("k"))
             .where(F.col("k") <= max_categories).select("feature"))
    kept = pairs.join(small, "feature")
    w = Window.partitionBy("feature").orderBy("value")
    return kept.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("category_index"))


def collapse_profiles(df: DataFrame, key: str, features: Sequence[str], label: str | None) -> DataFrame:
    """One row per distinct (features, label) profile with the smallest key
    and the number of rows; min/count are combinable, so a very common
    profile is merged on the map side before the shuffle."""
    group = list(features) + ([label] if label else [])
    return df.groupBy(*group).agg(F.min(key).alias(key), F.count(F.lit(1)).alias("persons"))
