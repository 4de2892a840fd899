"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows below which a per-file or per-run table is broadcast.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast after checking it has at most ``max_rows``
    rows; larger inputs are returned unmarked and joined by shuffle.

    Meant for small dimension-like tables (one row per file, per run); the
    count runs once on that table, not on the fact side."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
