"""Broadcasting only tables whose size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of rows broadcast to every task by the helpers below.
MAX_BROADCAST_ROWS = 100_000


def broadcast_rows(df: DataFrame, rows: int, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when ``rows`` (its known row count) is within ``limit``;
    otherwise unchanged, so the join falls back to a shuffle join."""
    return F.broadcast(df) if rows <= limit else df


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count at most ``limit + 1`` rows of ``df`` (one small job) and broadcast it only if it
    fits; ``df`` should be an aggregate whose size does not grow with the data."""
    return broadcast_rows(df, df.limit(limit + 1).count(), limit)
