"""Market jobs: news hours joined to price bars, returns, labels and splits."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newspulse.operators.bars import (
    clean_bars,
    forward_filled_returns,
    resample_hourly,
    with_utc_hour,
)
from newspulse.operators.events import market_pairs
from newspulse.operators.joins import bounded_broadcast
from newspulse.operators.splits import chronological_split as split_by_time
from newspulse.operators.splits import shuffled_split as split_by_hash
from newspulse.params import DEFAULT_AS_OF, DEFAULT_HOURS, NewsWindow
from newspulse.plans import sqlparts as sp
from newspulse.plans.news import HOURLY_ROLLUP_SELECT, ROLLUP_COLUMNS, news_hours
from newspulse.sources import tables

MARKET_KEYS = ["country", "symbol"]


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounded_broadcast(market_pairs(tables.market_map(spark, data_dir)))


def market_hours(spark: SparkSession, data_dir: str, window: NewsWindow) -> DataFrame:
    """Hourly news joined to each mapped symbol's bars of that UTC hour, with returns.

    The join runs news-hours (countries x hours, already aggregated) against
    bars through the broadcast market map, so the only shuffles are the ones
    of the bars, of the rollup and of the per-market window.  Exact repeated
    bars count once, conflicting ones not at all.  All rows are kept,
    including those without a return.
    """
    hourly = news_hours(spark, data_dir, window)
    bars = with_utc_hour(clean_bars(tables.price_bars(spark, data_dir)))
    joined = hourly.join(_pairs(spark, data_dir), "country").join(bars, ["symbol", "hour"])
    return forward_filled_returns(joined, MARKET_KEYS, ["hour", "bar_time"])


def market_hour_rows(spark: SparkSession, data_dir: str, window: NewsWindow) -> DataFrame:
    """Joined market hours that have a return, with ``direction``."""
    return (
        market_hours(spark, data_dir, window)
        .where(F.col("Return").isNotNull())
        .withColumn("direction", (F.col("Return") > 0).cast("int"))
    )


def market_hour_direction(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Per market and hour with news and a bar: news volume, tone and whether the index rose."""
    return market_hour_rows(spark, data_dir, NewsWindow(as_of, hours)).select(
        "country",
        "symbol",
        "hour",
        "bar_time",
        "event_count",
        "total_mentions",
        "avg_tone",
        "Return",
        "direction",
    )


MARKET_HOURS_WITH = (
    sp.latest_events_with(ROLLUP_COLUMNS)
    + ", hourly AS ("
    + HOURLY_ROLLUP_SELECT.format(src="latest")
    + "),"
    + sp.MARKET_PAIRS_CTE
    + ","
    + sp.CLEAN_BARS_CTE
    + """,
j AS (
  SELECT h.*, p.symbol, b.bar_time, b.Open, b.High, b.Low, b.Close, b.Volume
  FROM hourly h JOIN pairs p ON h.country = p.country
  JOIN bars b ON b.symbol = p.symbol AND b.hour = h.hour
),
f AS (
  SELECT *, last_value(Close IGNORE NULLS) OVER (
    PARTITION BY country, symbol ORDER BY hour, bar_time
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM j
),
r AS (
  SELECT * EXCLUDE (prev_c), CASE WHEN prev_c = 0 THEN NULL ELSE c / prev_c - 1 END AS Return
  FROM (SELECT *, lag(c) OVER (PARTITION BY country, symbol ORDER BY hour, bar_time) AS prev_c FROM f)
),
mhd AS (
  SELECT *, CAST(Return > 0 AS INTEGER) AS direction FROM r WHERE Return IS NOT NULL
)"""
)

MARKET_HOUR_DIRECTION_SQL = (
    MARKET_HOURS_WITH
    + """
SELECT country, symbol, hour, bar_time, event_count, total_mentions, avg_tone, Return, direction FROM mhd"""
)


def news_bar_join(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Hourly news joined to every bar row (repeats kept) of the mapped symbol's UTC hour."""
    hourly = news_hours(spark, data_dir, NewsWindow(as_of, hours))
    bars = with_utc_hour(tables.price_bars(spark, data_dir))
    return (
        hourly.join(_pairs(spark, data_dir), "country")
        .join(bars, ["symbol", "hour"])
        .select("country", "symbol", "hour", "bar_time", "event_count", "avg_tone", "Close", "Volume")
    )


NEWS_BAR_JOIN_SQL = (
    sp.latest_events_with(ROLLUP_COLUMNS)
    + ", hourly AS ("
    + HOURLY_ROLLUP_SELECT.format(src="latest")
    + "),"
    + sp.MARKET_PAIRS_CTE
    + """
SELECT h.country, p.symbol, h.hour, b.Datetime AT TIME ZONE 'UTC' AS bar_time, h.event_count, h.avg_tone, b.Close, b.Volume
FROM hourly h JOIN pairs p ON h.country = p.country
JOIN price_bars b ON b.symbol = p.symbol AND date_trunc('hour', b.Datetime AT TIME ZONE 'UTC') = h.hour"""
)


def series_bounds(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """First and last hour and row count of each market's news series and bar series."""
    news = (
        news_hours(spark, data_dir, NewsWindow(as_of, hours))
        .groupBy(F.col("country").alias("key"))
        .agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), F.count(F.lit(1)).alias("row_count"))
        .withColumn("series", F.lit("news"))
    )
    symbols = bounded_broadcast(market_pairs(tables.market_map(spark, data_dir)).select("symbol").distinct())
    bars = (
        with_utc_hour(tables.price_bars(spark, data_dir))
        .join(symbols, "symbol", "left_semi")
        .groupBy(F.col("symbol").alias("key"))
        .agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), F.count(F.lit(1)).alias("row_count"))
        .withColumn("series", F.lit("bars"))
    )
    cols = ["series", "key", "first_hour", "last_hour", "row_count"]
    return news.select(cols).unionByName(bars.select(cols))


SERIES_BOUNDS_SQL = (
    sp.latest_events_with(ROLLUP_COLUMNS)
    + ", hourly AS ("
    + HOURLY_ROLLUP_SELECT.format(src="latest")
    + """)
SELECT 'news' AS series, country AS key, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS row_count
FROM hourly GROUP BY country
UNION ALL
SELECT 'bars', symbol, min(date_trunc('hour', Datetime AT TIME ZONE 'UTC')), max(date_trunc('hour', Datetime AT TIME ZONE 'UTC')), count(*)
FROM price_bars WHERE symbol IN (SELECT symbol FROM market_map WHERE country IS NOT NULL AND symbol IS NOT NULL)
GROUP BY symbol"""
)


def market_readiness(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Per market: news hours, bars in the news span, joined rows, usable samples, and a status."""
    window = NewsWindow(as_of, hours)
    pairs = _pairs(spark, data_dir)
    hourly = news_hours(spark, data_dir, window)
    news = hourly.groupBy("country").agg(
        F.count(F.lit(1)).alias("news_hours"),
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
    )
    bars = with_utc_hour(tables.price_bars(spark, data_dir))
    span = (
        pairs.join(news, "country")
        .join(bars, "symbol")
        .where((F.col("bar_time") >= F.col("first_hour")) & (F.col("bar_time") < F.timestamp_add("HOUR", F.lit(1), F.col("last_hour"))))
        .groupBy("country", "symbol")
        .agg(F.count(F.lit(1)).alias("span_bars"))
    )
    joined = (
        hourly.join(pairs, "country")
        .join(bars, ["symbol", "hour"])
        .groupBy("country", "symbol")
        .agg(F.count(F.lit(1)).alias("joined_rows"))
    )
    samples = market_hour_rows(spark, data_dir, window).groupBy("country", "symbol").agg(F.count(F.lit(1)).alias("samples"))
    zero = F.lit(0).cast("long")
    out = (
        pairs.join(news.select("country", "news_hours"), "country", "left")
        .join(span, MARKET_KEYS, "left")
        .join(joined, MARKET_KEYS, "left")
        .join(samples, MARKET_KEYS, "left")
        .select(
            "country",
            "symbol",
            *[F.coalesce(F.col(c), zero).alias(c) for c in ("news_hours", "span_bars", "joined_rows", "samples")],
        )
    )
    status = (
        F.when(F.col("news_hours") == 0, "no_news")
        .when(F.col("span_bars") == 0, "no_bars")
        .when(F.col("joined_rows") == 0, "no_overlap")
        .when(F.col("samples") < 2, "too_few")
        .otherwise("ready")
    )
    return out.withColumn("status", status)


MARKET_READINESS_SQL = (
    MARKET_HOURS_WITH
    + """,
news AS (SELECT country, count(*) AS news_hours, min(hour) AS first_hour, max(hour) AS last_hour FROM hourly GROUP BY country),
span AS (
  SELECT p.country, p.symbol, count(*) AS span_bars
  FROM pairs p JOIN news n ON p.country = n.country JOIN price_bars b ON b.symbol = p.symbol
  WHERE b.Datetime AT TIME ZONE 'UTC' >= n.first_hour AND b.Datetime AT TIME ZONE 'UTC' < n.last_hour + INTERVAL 1 HOUR
  GROUP BY 1, 2
),
jr AS (
  SELECT p.country, p.symbol, count(*) AS joined_rows
  FROM hourly h JOIN pairs p ON h.country = p.country
  JOIN price_bars b ON b.symbol = p.symbol AND date_trunc('hour', b.Datetime AT TIME ZONE 'UTC') = h.hour
  GROUP BY 1, 2
),
sm AS (SELECT country, symbol, count(*) AS samples FROM mhd GROUP BY 1, 2),
o AS (
  SELECT p.country, p.symbol, coalesce(n.news_hours, 0) AS news_hours, coalesce(s.span_bars, 0) AS span_bars,
         coalesce(jr.joined_rows, 0) AS joined_rows, coalesce(sm.samples, 0) AS samples
  FROM pairs p LEFT JOIN news n ON p.country = n.country
  LEFT JOIN span s ON s.country = p.country AND s.symbol = p.symbol
  LEFT JOIN jr ON jr.country = p.country AND jr.symbol = p.symbol
  LEFT JOIN sm ON sm.country = p.country AND sm.symbol = p.symbol
)
SELECT *, CASE WHEN news_hours = 0 THEN 'no_news' WHEN span_bars = 0 THEN 'no_bars'
  WHEN joined_rows = 0 THEN 'no_overlap' WHEN samples < 2 THEN 'too_few' ELSE 'ready' END AS status
FROM o"""
)


DEFAULT_SCAN_SYMBOL = "IDX.TH"
DEFAULT_SCAN_START = datetime(2024, 1, 1, tzinfo=timezone.utc)
DEFAULT_SCAN_END = datetime(2024, 4, 1, tzinfo=timezone.utc)


def scan_hourly_bars(
    spark: SparkSession,
    data_dir: str,
    symbol: str = DEFAULT_SCAN_SYMBOL,
    start: datetime = DEFAULT_SCAN_START,
    end: datetime = DEFAULT_SCAN_END,
) -> DataFrame:
    """One symbol's bars with ``start <= Datetime < end``, the time column named ``Date``.

    The instant is kept as is (no zone conversion or flooring).  Both bounds
    are pushed into the Parquet scan.
    """
    lo = F.timestamp_micros(F.lit(int(start.timestamp() * 1_000_000)))
    hi = F.timestamp_micros(F.lit(int(end.timestamp() * 1_000_000)))
    return (
        tables.price_bars(spark, data_dir)
        .where((F.col("symbol") == F.lit(symbol)) & (F.col("Datetime") >= lo) & (F.col("Datetime") < hi))
        .select("symbol", F.col("Datetime").alias("Date"), "Open", "High", "Low", "Close", "Volume")
    )


def hourly_bars_resampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """One OHLCV bar per symbol and UTC hour, so sub-hour bars do not fan out joins."""
    return resample_hourly(tables.price_bars(spark, data_dir)).select(
        "symbol", "hour", "Open", "High", "Low", "Close", "Volume", "bars"
    )


HOURLY_BARS_RESAMPLED_CTE = """
rs AS (
  SELECT symbol, hour,
         arg_min(Open, struct_pack(t := bar_time, o := Open)) AS Open, max(High) AS High, min(Low) AS Low,
         arg_max(Close, struct_pack(t := bar_time, c := Close)) FILTER (WHERE Close IS NOT NULL) AS Close,
         CAST(sum(Volume) AS BIGINT) AS Volume, count(DISTINCT bar_time) AS bars
  FROM bars GROUP BY symbol, hour
)"""

HOURLY_BARS_RESAMPLED_SQL = (
    "WITH "
    + sp.DISTINCT_BARS_CTE
    + ","
    + HOURLY_BARS_RESAMPLED_CTE
    + """
SELECT symbol, hour, Open, High, Low, Close, Volume, bars FROM rs"""
)


def symbol_hourly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-to-bar return of each symbol's resampled hourly series (forward-filled closes)."""
    rs = resample_hourly(tables.price_bars(spark, data_dir))
    return forward_filled_returns(rs, ["symbol"], ["hour"]).select("symbol", "hour", "Close", "Return")


SYMBOL_HOURLY_RETURNS_SQL = (
    "WITH "
    + sp.DISTINCT_BARS_CTE
    + ","
    + HOURLY_BARS_RESAMPLED_CTE
    + """,
f AS (
  SELECT *, last_value(Close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY hour
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM rs
),
p AS (SELECT *, lag(c) OVER (PARTITION BY symbol ORDER BY hour) AS prev_c FROM f)
SELECT symbol, hour, Close, CASE WHEN prev_c = 0 THEN NULL ELSE c / prev_c - 1 END AS Return FROM p"""
)


def labelled_rows(df: DataFrame, horizon: int = 0) -> DataFrame:
    """Adds ``label``: 1 if the Return ``horizon`` rows later in the market is positive.

    Rows with no row ``horizon`` positions later are dropped.
    """
    if horizon < 0:
        raise ValueError("horizon must be >= 0")
    w = Window.partitionBy(*MARKET_KEYS).orderBy("hour", "bar_time")
    ahead = F.lead("Return", horizon).over(w) if horizon else F.col("Return")
    return (
        df.withColumn("_ahead", ahead)
        .where(F.col("_ahead").isNotNull())
        .withColumn("label", (F.col("_ahead") > 0).cast("int"))
        .drop("_ahead")
    )


def direction_labels(
    spark: SparkSession,
    data_dir: str,
    horizon: int = 0,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
) -> DataFrame:
    """Label each joined market hour by the sign of the return ``horizon`` rows ahead."""
    rows = market_hour_rows(spark, data_dir, NewsWindow(as_of, hours))
    return labelled_rows(rows, horizon).select(
        "country", "symbol", "bar_time", F.lit(horizon).cast("int").alias("horizon"), "label"
    )


DIRECTION_LABELS_SQL = (
    MARKET_HOURS_WITH
    + """
SELECT country, symbol, bar_time, CAST(0 AS INTEGER) AS horizon, CAST(Return > 0 AS INTEGER) AS label FROM mhd"""
)


def chronological_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = 0.2,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
) -> DataFrame:
    """Per market, the latest ``test_share`` of rows (rounded up) are 'test'."""
    rows = market_hour_rows(spark, data_dir, NewsWindow(as_of, hours))
    return split_by_time(rows, MARKET_KEYS, "bar_time", test_share).select("country", "symbol", "bar_time", "split")


CHRONOLOGICAL_SPLIT_SQL = (
    MARKET_HOURS_WITH
    + """
SELECT country, symbol, bar_time,
  CASE WHEN row_number() OVER (PARTITION BY country, symbol ORDER BY bar_time)
            > count(*) OVER (PARTITION BY country, symbol) - ceil(0.2 * count(*) OVER (PARTITION BY country, symbol))
       THEN 'test' ELSE 'train' END AS split
FROM mhd"""
)


def shuffled_split(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    test_share: float = 0.2,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
) -> DataFrame:
    """Pooled seeded split with exactly ``ceil(test_share * n)`` test rows."""
    rows = market_hour_rows(spark, data_dir, NewsWindow(as_of, hours)).select("country", "symbol", "bar_time")
    return split_by_hash(rows, ["country", "symbol", "bar_time"], seed, test_share)


def tone_return_correlation(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Per market, Pearson correlation of hourly tone with the same-hour and next-hour return."""
    rows = market_hour_rows(spark, data_dir, NewsWindow(as_of, hours))
    w = Window.partitionBy(*MARKET_KEYS).orderBy("bar_time")
    rows = rows.withColumn("_next", F.lead("Return", 1).over(w))
    tone = F.col("avg_tone")
    same = tone.isNotNull() & F.col("Return").isNotNull()
    nxt = tone.isNotNull() & F.col("_next").isNotNull()

    def guarded(x, y, ok):
        n = F.count(F.when(ok, F.lit(1)))
        c = F.corr(F.when(ok, x), F.when(ok, y))
        return F.when(n >= 2, F.nanvl(c, F.lit(None).cast("double")))

    return rows.groupBy(*MARKET_KEYS).agg(
        F.count(F.when(same, F.lit(1))).alias("pairs"),
        guarded(tone, F.col("Return"), same).alias("same_hour_corr"),
        guarded(tone, F.col("_next"), nxt).alias("next_hour_corr"),
    )


def _sql_corr(x: str, y: str) -> str:
    ok = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (
        f"CASE WHEN count(*) FILTER (WHERE {ok}) >= 2 AND var_pop({x}) FILTER (WHERE {ok}) > 0 "
        f"AND var_pop({y}) FILTER (WHERE {ok}) > 0 THEN corr({y}, {x}) FILTER (WHERE {ok}) END"
    )


TONE_RETURN_CORRELATION_SQL = (
    MARKET_HOURS_WITH
    + """,
nx AS (SELECT *, lead(Return) OVER (PARTITION BY country, symbol ORDER BY bar_time) AS next_return FROM mhd)
SELECT country, symbol, count(*) FILTER (WHERE avg_tone IS NOT NULL AND Return IS NOT NULL) AS pairs, """
    + _sql_corr("avg_tone", "Return")
    + " AS same_hour_corr, "
    + _sql_corr("avg_tone", "next_return")
    + """ AS next_hour_corr
FROM nx GROUP BY country, symbol"""
)
