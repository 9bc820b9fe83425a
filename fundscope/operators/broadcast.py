"""Broadcast hints given only behind a checked size.

A table is broadcast only when its row count is known to be small: either a
bound the caller can prove (one row per grid cell, per group times per
probability, ...) or a count of at most ``limit + 1`` rows taken from a
materialised table.  Larger tables are left to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Small tables of at most this many rows are broadcast to every task.
BROADCAST_ROWS = 2_000_000


def broadcast_if_at_most(df: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` when ``rows``, an upper bound on its row
    count, is within ``limit``."""
    return F.broadcast(df) if rows <= limit else df


def counted_broadcast(df: DataFrame, limit: int = BROADCAST_ROWS) -> tuple[DataFrame, int]:
    """Count ``df`` (reading at most ``limit + 1`` rows) and hint a broadcast
    when it fits; returns the table and the count (``limit + 1`` meaning
    "more than the limit").

    ``df`` should be materialised (checkpointed) so that the count does not
    recompute its lineage.
    """
    n = df.limit(limit + 1).count()
    return broadcast_if_at_most(df, n, limit), n
