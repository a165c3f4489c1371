"""Join helpers with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is shipped to every executor; above it the
# join falls back to a shuffle join chosen by the optimizer.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that `df` is at most `max_rows`.

    The count runs on the (small) dimension alone. Larger inputs are returned
    unhinted so Catalyst/AQE plan a sort-merge or shuffled hash join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def members_first(rows: DataFrame, members: DataFrame, key: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The rows of `members` alone if these are few enough to broadcast, else all rows.

    For rows that are aggregated by `key` and then joined with `members`: rows
    of others needn't be aggregated. With many members a join would shuffle
    the rows before they are aggregated, which costs more than it saves.
    """
    ids = members.select(key).distinct()
    if ids.limit(max_rows + 1).count() > max_rows:
        return rows
    return rows.join(F.broadcast(ids), key, "left_semi")
