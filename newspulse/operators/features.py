"""Feature operators: calendar parts, one-hot vocabulary, mean filling and scaling.

Fitted transforms have separate fit and apply steps, so statistics can come
from training rows only.  What a fit returns to the driver is bounded by the
feature list (a few numbers per feature) or the calendar (at most 43 values),
never by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMERIC_FEATURES = (
    "avg_goldstein",
    "total_mentions",
    "total_sources",
    "total_articles",
    "avg_tone",
    "event_count",
    "volume_adi",
    "momentum_rsi",
    "trend_macd",
)
# Calendar parts that are one-hot encoded, with the prefix of their columns.
CALENDAR_PARTS = (("day_of_week", "day_of_week"), ("month", "month"), ("hour_of_day", "hour"))


def with_calendar_parts(df: DataFrame, time_col: str = "hour") -> DataFrame:
    """Weekday (Monday 0), month, hour of day and minute of a UTC time."""
    t = F.col(time_col)
    return df.withColumns(
        {
            "day_of_week": F.weekday(t),
            "month": F.month(t),
            "hour_of_day": F.hour(t),
            "minute": F.minute(t),
        }
    )


def fit_calendar_vocabulary(df: DataFrame) -> list[tuple[str, str, int]]:
    """Observed values of each calendar part: (part column, output name, value), sorted."""
    row = df.agg(*[F.sort_array(F.collect_set(part)).alias(part) for part, _ in CALENDAR_PARTS]).first()
    vocab = []
    for part, prefix in CALENDAR_PARTS:
        for v in row[part] or []:
            vocab.append((part, f"{prefix}_{v}", int(v)))
    return vocab


def one_hot(vocab: Sequence[tuple[str, str, int]]) -> list[Column]:
    """One 0/1 double column per vocabulary entry, in vocabulary order."""
    return [(F.col(part) == F.lit(v)).cast("double").alias(name) for part, name, v in vocab]


def long_one_hot(df: DataFrame, vocab: Sequence[tuple[str, str, int]], keys: Sequence[str]) -> DataFrame:
    """One row per input row and vocabulary entry: (keys..., calendar_column, value)."""
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("calendar_column"), (F.col(part) == F.lit(v)).cast("double").alias("value"))
            for part, name, v in vocab
        ]
    )
    return df.select(*keys, F.explode(entries).alias("e")).select(*keys, "e.calendar_column", "e.value")


def _filled_sd(var_nn: Column, n_nn: Column, n: Column) -> Column:
    """Population deviation after NULLs are filled with the mean."""
    return F.sqrt(var_nn * n_nn / n)


def _z(x: Column, mean: Column, sd: Column) -> Column:
    return F.when(sd == 0, F.lit(0.0)).otherwise((F.coalesce(x, mean) - mean) / sd)


def scale_within(df: DataFrame, keys: Sequence[str], features: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Fill NULLs with the group mean and z-score with the population deviation, per group.

    Uses window aggregates over ``keys``; when the input is already
    partitioned by ``keys`` no further shuffle is needed.  A constant feature
    becomes 0; an all-NULL feature stays NULL.
    """
    w = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(w)
    cols = {}
    for f in features:
        x = F.col(f).cast("double")
        mean = F.avg(x).over(w)
        sd = _filled_sd(F.var_pop(x).over(w), F.count(x).over(w), n)
        cols[f] = _z(x, mean, sd)
    return df.withColumns(cols)


def fit_scaling(
    df: DataFrame, features: Sequence[str] = NUMERIC_FEATURES, where: Column | None = None, filled: bool = True
) -> dict[str, tuple[float, float]]:
    """Pooled (mean, population deviation) per feature with at least one value.

    With ``filled``, the deviation is that of the values after NULLs have become
    the mean; otherwise that of the values that are there.
    Features that are NULL in every fitting row are left out.  One small
    aggregate row comes back to the driver.
    """
    src = df.where(where) if where is not None else df
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"{f}__m"), F.var_pop(x).alias(f"{f}__v"), F.count(x).alias(f"{f}__c")]
    row = src.agg(*aggs).first()
    stats = {}
    for f in features:
        if row[f"{f}__c"]:
            sd = (row[f"{f}__v"] * (row[f"{f}__c"] / row["_n"] if filled else 1.0)) ** 0.5
            stats[f] = (row[f"{f}__m"], sd)
    return stats


def apply_scaling(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Apply fitted statistics: NULL becomes the mean, then (x - mean)/sd, 0 if sd is 0."""
    cols = {}
    for f, (mean, sd) in stats.items():
        x = F.col(f).cast("double")
        cols[f] = F.lit(0.0) if not sd else (F.coalesce(x, F.lit(mean)) - F.lit(mean)) / F.lit(sd)
    return df.withColumns(cols)
