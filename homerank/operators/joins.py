"""Size-checked broadcast of small dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is broadcast to every task.  The landed
# dimensions hold tens to hundreds of rows; anything beyond this bound is
# joined by a shuffle instead.
MAX_BROADCAST_ROWS = 100_000


def count_upto(df: DataFrame, max_rows: int) -> int | None:
    """Row count of ``df`` when it is at most ``max_rows``, else None.
    Reads at most ``max_rows + 1`` rows."""
    n = df.limit(max_rows + 1).count()
    return n if n <= max_rows else None


# A side whose planned size is at most this many bytes is small enough
# without counting its rows.
MAX_BROADCAST_BYTES = 4 * 1024 * 1024


def planned_size(df: DataFrame) -> int:
    """Spark's size estimate of ``df`` in bytes: exact for a file scan and an
    upper bound for filters, projections and aggregates over it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
         max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` is small enough to broadcast: its planned size is at
    most ``max_bytes``, or else it has at most ``max_rows`` rows.  The row
    count reads at most ``max_rows + 1`` rows, so the check stays cheap for
    a big table, and it is only needed when the plan cannot prove the bound."""
    if planned_size(df) <= max_bytes:
        return True
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only for a side whose row count was checked; a larger
    side is returned unchanged and the planner picks a shuffle join."""
    return F.broadcast(df) if fits(df, max_rows) else df
