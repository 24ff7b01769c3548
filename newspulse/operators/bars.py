"""Price-bar operators: UTC hours, resampling, returns and direction labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newspulse.functions.timecodes import utc_hour, utc_wall_time
from newspulse.operators.joins import bounded_broadcast

BAR_COLUMNS = ("symbol", "Datetime", "Open", "High", "Low", "Close", "Volume")


def with_utc_hour(bars: DataFrame) -> DataFrame:
    """Adds ``hour`` (bar start floored to the UTC hour) and ``bar_time`` (UTC wall time)."""
    return bars.withColumns(
        {"hour": utc_hour(F.col("Datetime")), "bar_time": utc_wall_time(F.col("Datetime"))}
    )


def distinct_bars(bars: DataFrame) -> DataFrame:
    """Exact repeated bar rows count once."""
    return bars.select(*BAR_COLUMNS).dropDuplicates()


def clean_bars(bars: DataFrame) -> DataFrame:
    """One row for each symbol and time: exact repeats count once, and bars that differ all go.

    Nobody can tell which of two different bars at one time is right.
    """
    values = F.struct(*BAR_COLUMNS[2:])
    agreed = bars.groupBy("symbol", "Datetime").agg(F.min(values).alias("_least"), F.max(values).alias("_most"))
    return agreed.where(F.col("_least").eqNullSafe(F.col("_most"))).select("symbol", "Datetime", "_least.*")


def bars_in_span(bars: DataFrame, spans: DataFrame, time_col: str = "Datetime") -> DataFrame:
    """Bars of each span's symbol with ``first <= time < last + 1h``.

    ``spans`` holds (country, symbol, first_hour, last_hour) per market; it has
    one row per market, so it is broadcast after a size check and the range
    condition is applied next to the equi-join on symbol.
    """
    s = bounded_broadcast(spans.withColumnRenamed("symbol", "_span_symbol"))
    t = utc_wall_time(F.col(time_col))
    cond = (
        (bars["symbol"] == s["_span_symbol"])
        & (t >= s["first_hour"])
        & (t < F.timestamp_add("HOUR", F.lit(1), s["last_hour"]))
    )
    return bars.join(s, cond, "inner").drop("_span_symbol", "first_hour", "last_hour")


def forward_filled_returns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    close_col: str = "Close",
    filled_col: str | None = None,
) -> DataFrame:
    """Adds ``Return`` = c / previous c - 1 with c the forward-filled close.

    NULL on a series' first row, when the previous c is NULL, or when it is 0
    (a zero close would otherwise give an infinite return).  ``filled_col``
    keeps c under that name.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    filled = F.last(F.col(close_col), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    df = df.withColumn("_c", filled)
    prev = F.lag("_c", 1).over(w)
    df = df.withColumn("Return", F.try_divide(F.col("_c"), prev) - F.lit(1.0))
    return df.withColumnRenamed("_c", filled_col) if filled_col else df.drop("_c")


def resample_hourly(bars: DataFrame) -> DataFrame:
    """One OHLCV bar per (symbol, UTC hour).

    Open of the earliest bar, Close of the latest bar with a Close, extremes of
    High and Low, summed Volume (NULL if all NULL), and the count of distinct
    bar times.  ``min_by``/``max_by`` keep this a single partial aggregation.
    Two different bars at one time (a conflict) resolve to the smaller Open
    and the larger Close, so the result does not depend on row order.
    """
    b = with_utc_hour(distinct_bars(bars))
    has_close = F.col("Close").isNotNull()
    return b.groupBy("symbol", "hour").agg(
        F.min_by("Open", F.struct("bar_time", "Open")).alias("Open"),
        F.max("High").alias("High"),
        F.min("Low").alias("Low"),
        F.max_by(F.col("Close"), F.when(has_close, F.struct("bar_time", "Close"))).alias("Close"),
        F.sum("Volume").alias("Volume"),
        F.count_distinct("bar_time").alias("bars"),
    )
