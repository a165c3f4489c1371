"""Column builders: pure expressions, no DataFrame in, no Python UDF.

All of them compile to JVM expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of the record exports: a plain date, or an ISO time with a literal Z
# read as wall-clock time without a zone shift.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
DATETIME_Z_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
WHOLE_NUMBER_PATTERN = r"^-?\d+(\.0+)?$"
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

MICROS_PER_DAY = 86_400_000_000.0


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(c: str | Column, seed: str) -> Column:
    """Unsigned value of the first 8 hex digits of md5(seed || ':' || c).

    A reproducible pseudo-random key: it depends only on the value, never on
    row order or partitioning, and every engine with md5 computes the same.
    """
    text = F.concat(F.lit(f"{seed}:"), col_(c).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def parse_record_time(c: str | Column) -> Column:
    """'YYYY-MM-DD' (midnight) or 'YYYY-MM-DDTHH:MM:SSZ' to timestamp_ntz; else null."""
    s = col_(c)
    wall_time = F.substring(s, 1, len("YYYY-MM-DDTHH:MM:SS"))  # without the Z, so no session zone plays a part
    return F.when(s.rlike(DATE_PATTERN) | s.rlike(DATETIME_Z_PATTERN), wall_time.try_cast("timestamp_ntz"))


def fractional_days(start: str | Column, stop: str | Column) -> Column:
    """(stop - start) in days as a double, negative when stop precedes start."""
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(stop))
    return micros.cast("double") / F.lit(MICROS_PER_DAY)


def whole_number(c: str | Column) -> Column:
    """'1957' or '1957.0' to int 1957; null for null, any other text or a number too large."""
    s = col_(c)
    return F.when(s.rlike(WHOLE_NUMBER_PATTERN),
                  F.regexp_extract(s, r"^(-?\d+)", 1).try_cast("int"))


def is_whole_number(c: str | Column) -> Column:
    return col_(c).rlike(WHOLE_NUMBER_PATTERN)


def decimal_value(c: str | Column) -> Column:
    """A decimal number after trimming spaces, as double; null otherwise."""
    s = F.trim(col_(c))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def flag(cond: str | Column) -> Column:
    """0/1 int flag; a null condition gives 0."""
    return F.when(col_(cond), F.lit(1)).otherwise(F.lit(0))


def equals_flag(c: str | Column, value) -> Column:
    """1 when c equals value exactly, else 0 (null counts as not equal)."""
    return flag(col_(c) == F.lit(value))


def not_equals_flag(c: str | Column, value) -> Column:
    """Inverted category flag: 0 when c equals value, else 1 (null gives 1)."""
    return F.when(col_(c) == F.lit(value), F.lit(0)).otherwise(F.lit(1))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double, null when den is 0 or either side is null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def text_between(c: str | Column, left: str, right: str) -> Column:
    """Text strictly between the first `left` and the first `right` after it;
    null when either mark is missing. `left` and `right` are single characters."""
    s = col_(c)
    lq, rq = re.escape(left), re.escape(right)
    pattern = f"^[^{lq}]*{lq}([^{rq}]*){rq}"
    return F.when(s.rlike(pattern), F.regexp_extract(s, pattern, 1))


# A quoted item of a bracketed list: '...' or "...", backslash escapes inside.
_QUOTED_ITEM = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""


def feature_list_text(c: str | Column) -> Column:
    """Array of strings as bracketed quoted text, e.g. ['age', 'fever_cond'].

    Items are single-quoted, or double-quoted when they hold a single quote;
    backslashes and the chosen quote are escaped. Null arrays give null.
    """
    def quote(x: Column) -> Column:
        esc = F.regexp_replace(x, r"\\", r"\\\\")
        return F.when(x.contains("'"), F.concat(F.lit('"'), F.regexp_replace(esc, '"', r'\\"'), F.lit('"'))) \
            .otherwise(F.concat(F.lit("'"), esc, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(F.transform(col_(c), quote), ", "), F.lit("]"))


def parse_feature_list(c: str | Column) -> Column:
    """Bracketed quoted list text back to an array of strings (the inverse of
    feature_list_text): every quoted item, quotes removed, escapes undone."""
    items = F.regexp_extract_all(col_(c), F.lit(_QUOTED_ITEM), 0)
    return F.transform(items, lambda m: F.regexp_replace(m.substr(F.lit(2), F.length(m) - 2), r"\\(.)", "$1"))


def finite_or_zero(c: str | Column) -> Column:
    """The number as a double; 0 where it is null, NaN or infinite."""
    x = col_(c).cast("double")
    return F.when(F.abs(x) < float("inf"), x).otherwise(0.0)
