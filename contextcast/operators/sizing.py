"""Size checks that guard broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows below which a side is broadcast to every task.
BROADCAST_ROWS = 1_000_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most limit + 1)."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the row count is proven at most ``max_rows``;
    otherwise return ``df`` unchanged so the planner shuffles (with AQE's skew
    handling) instead of shipping an unbounded side to every task."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
