"""Category and age encodings as generated 0/1 columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.exprs import col_, flag


def value_flags(c: str | Column, mapping: Sequence[tuple[str, str | Sequence[str]]]) -> list[Column]:
    """One 0/1 column per (name, value or values); exact matches, null gives 0."""
    out = []
    for name, values in mapping:
        vals = [values] if isinstance(values, str) else list(values)
        out.append(flag(col_(c).isin(*vals)).alias(name))
    return out


def range_flags(c: str | Column, bands: Sequence[tuple[str, float | None, float | None]]) -> list[Column]:
    """One 0/1 column per half-open band [low, high); None leaves a side open;
    a null value sets no band."""
    out = []
    for name, low, high in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (col_(c) >= low)
        if high is not None:
            cond = cond & (col_(c) < high)
        out.append(flag(cond).alias(name))
    return out


def one_hot_observed(df: DataFrame, columns: Sequence[str], prefixes: Sequence[str] | None = None,
                     sep: str = "_") -> DataFrame:
    """One 0/1 column per value actually observed in each of `columns`.

    The distinct values of the category columns (their number is that of the
    categories, not of the rows) define the output columns, named
    prefix + sep + value and sorted by value; the source columns are replaced.
    Null values get no column.
    """
    prefixes = list(prefixes or columns)
    distinct = df.select(*[F.collect_set(c).alias(c) for c in columns]).first()
    out = df
    for c, p in zip(columns, prefixes):
        values = sorted(v for v in (distinct[c] or []) if v is not None)
        out = out.withColumns({f"{p}{sep}{v}": flag(F.col(c) == F.lit(v)) for v in values}).drop(c)
    return out
