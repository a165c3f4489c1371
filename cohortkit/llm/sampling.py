"""Bounded training samples and hashed folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 20240229


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of the key as text, modulo `folds`. Null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def labelled_sample(rows: DataFrame, key: str, label: str, per_label: int, max_labels: int) -> DataFrame:
    """About `per_label` rows of each of the `max_labels` most frequent labels.

    Rows are chosen by a seeded hash of their key, so a rerun takes the same
    ones, and only one count per label comes to the driver.
    """
    counts = (rows.where(F.col(label).isNotNull()).groupBy(label).count()
              .orderBy(F.desc("count"), label).limit(max_labels).collect())
    if not counts:
        return rows.limit(0)
    rates = F.create_map(*[F.lit(x) for r in counts for x in (r[label], per_label / r["count"])])
    place = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), key), 11) / F.lit(float(2**53))
    return rows.where(place < rates[F.col(label)])


def passage(text: Column, key: Column, length: Column) -> Column:
    """`length` characters from a place in the text that a hash of the key picks; a shorter text whole."""
    room = F.greatest(F.length(text) - length, F.lit(0)) + 1
    return F.substr(text, (1 + F.pmod(F.xxhash64(key, F.lit(SEED)), room)).cast("int"), length)
