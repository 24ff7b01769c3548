"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (countries, market pairs, symbols) are broadcast only when
# they are proven small; beyond these bounds the planner picks a shuffle join.
DIMENSION_ROW_LIMIT = 100_000
DIMENSION_BYTE_LIMIT = 32 * 1024 * 1024


def _estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (from file sizes; no job runs)."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT, max_bytes: int = DIMENSION_BYTE_LIMIT) -> DataFrame:
    """Hint a broadcast of ``df`` only when it is proven small.

    The optimizer's estimate is an upper bound for a filtered or aggregated
    scan of files, so a small estimate proves the bound without a job.
    Otherwise at most ``max_rows + 1`` rows are counted.
    """
    size = _estimated_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
