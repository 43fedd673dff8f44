"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables (rules, hosts, categories, query batches) are broadcast only
# below this many rows; above it the join falls back to a shuffle join.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a lookup table only after checking that it is small.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large; a large table is returned unhinted and the
    planner (with AQE) picks a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
