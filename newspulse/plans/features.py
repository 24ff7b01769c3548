"""Feature jobs: indicators, hourly market series, the feature table and its fitted transforms."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newspulse.operators.bars import bars_in_span, clean_bars, forward_filled_returns, resample_hourly, with_utc_hour
from newspulse.operators.events import hourly_rollup, market_pairs
from newspulse.operators.features import (
    NUMERIC_FEATURES,
    apply_scaling,
    fit_calendar_vocabulary,
    fit_scaling,
    long_one_hot,
    one_hot,
    scale_within,
    with_calendar_parts,
)
from newspulse.operators.indicators import add_indicators
from newspulse.operators.joins import bounded_broadcast
from newspulse.operators.splits import chronological_split as split_by_time
from newspulse.params import DEFAULT_AS_OF, DEFAULT_HOURS, NewsWindow
from newspulse.plans import sqlparts as sp
from newspulse.plans.markets import MARKET_HOURS_WITH, MARKET_KEYS, market_hour_rows
from newspulse.plans.news import HOURLY_ROLLUP_SELECT, ROLLUP_COLUMNS, joined_market_news
from newspulse.session import balanced, cut_lineage, run_dir
from newspulse.sources import tables

log = logging.getLogger(__name__)

def symbol_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """ADI, RSI and MACD over each symbol's whole resampled hourly series."""
    rs = resample_hourly(tables.price_bars(spark, data_dir))
    w = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = rs.withColumn("close_filled", F.last("Close", ignorenulls=True).over(w)).where(
        F.col("close_filled").isNotNull()
    )
    return add_indicators(filled, ["symbol"], ["hour"], close="close_filled").select(
        "symbol", "hour", "volume_adi", "momentum_rsi", "trend_macd"
    )


def _sql_ema(col: str, alpha: str) -> str:
    return f"list_reduce(list({col}) OVER run, lambda acc, x: x * ({alpha}) + acc * (1 - ({alpha})))"


def _sql_indicators(src: str, keys: str, order: str, extra: str = "") -> str:
    """CTEs ``ind_d`` and ``ind`` adding volume_adi, momentum_rsi, trend_macd to ``src`` (needs column c)."""
    return f""",
ind_d AS (
  SELECT *, coalesce(c - lag(c) OVER w, 0) AS dlt,
    sum(coalesce(Volume, 0) * CASE WHEN High = Low THEN 0 ELSE ((c - Low) - (High - c)) / (High - Low) END)
      OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS adi,
    count(*) OVER (PARTITION BY {keys}) AS n_series
  FROM {src} WINDOW w AS (PARTITION BY {keys} ORDER BY {order})
),
ind_e AS (
  SELECT *, {_sql_ema("greatest(dlt, 0)", "1.0/14")} AS up, {_sql_ema("greatest(-dlt, 0)", "1.0/14")} AS down,
    {_sql_ema("c", "2.0/13")} AS fast, {_sql_ema("c", "2.0/27")} AS slow
  FROM ind_d WINDOW run AS (PARTITION BY {keys} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ind AS (
  SELECT *, CASE WHEN n_series > 1 THEN adi END AS volume_adi,
    CASE WHEN n_series > 1 THEN CASE WHEN down = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1 + up / down) END END AS momentum_rsi,
    CASE WHEN n_series > 1 THEN fast - slow END AS trend_macd{extra}
  FROM ind_e
)"""


SYMBOL_INDICATORS_SQL = (
    "WITH "
    + sp.DISTINCT_BARS_CTE
    + ","
    + """
rs AS (
  SELECT symbol, hour,
         arg_min(Open, struct_pack(t := bar_time, o := Open)) AS Open, max(High) AS High, min(Low) AS Low,
         arg_max(Close, struct_pack(t := bar_time, c := Close)) FILTER (WHERE Close IS NOT NULL) AS Close,
         CAST(sum(Volume) AS BIGINT) AS Volume
  FROM bars GROUP BY symbol, hour
),
cf AS (
  SELECT * FROM (
    SELECT *, last_value(Close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY hour
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM rs)
  WHERE c IS NOT NULL
)"""
    + _sql_indicators("cf", "symbol", "hour")
    + """
SELECT symbol, hour, volume_adi, momentum_rsi, trend_macd FROM ind"""
)


def market_news_series(spark: SparkSession, data_dir: str, window: NewsWindow) -> DataFrame:
    """Hourly news per country from the joined market news (article fan-out rows all count)."""
    return hourly_rollup(joined_market_news(spark, data_dir, window, ROLLUP_COLUMNS, ("GKGRECORDID",)))


def market_series(spark: SparkSession, data_dir: str, window: NewsWindow) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(hourly news, bars inside each market's news span, markets stopped for lack of either).

    The hourly series is kept before all three use it, so events and articles are read once.
    """
    news = cut_lineage(market_news_series(spark, data_dir, window))
    pairs = bounded_broadcast(market_pairs(tables.market_map(spark, data_dir)))
    spans = pairs.join(
        news.groupBy("country").agg(F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour")), "country"
    )
    bars = with_utc_hour(bars_in_span(tables.price_bars(spark, data_dir), spans))
    have_bars = bars.select("country", "symbol").distinct().withColumn("_has_bars", F.lit(True))
    stopped = (
        pairs.join(spans.select("country", "symbol", F.lit(True).alias("_has_news")), MARKET_KEYS, "left")
        .join(have_bars, MARKET_KEYS, "left")
        .where(F.col("_has_news").isNull() | F.col("_has_bars").isNull())
        .select(*MARKET_KEYS, F.when(F.col("_has_news").isNull(), "no_news").otherwise("no_bars").alias("reason"))
    )
    return news, bars, stopped


SERIES_COLUMNS = (
    ("series", "string"),
    ("country", "string"),
    ("symbol", "string"),
    ("hour", "timestamp_ntz"),
    ("bar_time", "timestamp_ntz"),
    ("Close", "double"),
    ("Volume", "bigint"),
    ("avg_goldstein", "double"),
    ("avg_tone", "double"),
    ("total_mentions", "bigint"),
    ("total_sources", "bigint"),
    ("total_articles", "bigint"),
    ("event_count", "bigint"),
)


def _as_series(df: DataFrame, name: str) -> DataFrame:
    present = set(df.columns)
    return df.select(
        *[
            (F.lit(name) if c == "series" else F.col(c) if c in present else F.lit(None)).cast(t).alias(c)
            for c, t in SERIES_COLUMNS
        ]
    )


def load_market_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    out_dir: str | None = None,
) -> DataFrame:
    """Hourly news series per country and each mapped symbol's bars within that series' span.

    Writes both series (partitioned by series and country) and the list of
    stopped markets, then returns the written series.
    """
    window = NewsWindow(as_of, hours)
    news, bars, stopped = market_series(spark, data_dir, window)
    out = out_dir or run_dir(spark, "market_series")
    both = _as_series(news, "news").unionByName(_as_series(bars, "bars"))
    balanced(both, "series", "country").write.mode("errorifexists").partitionBy("series", "country").parquet(f"{out}/series")
    stopped.write.mode("errorifexists").parquet(f"{out}/stopped")
    for r in spark.read.parquet(f"{out}/stopped").collect():  # one row per stopped market
        log.warning("market %s/%s stopped: %s", r["country"], r["symbol"], r["reason"])
    written = spark.read.parquet(f"{out}/series")
    return written.select(*[F.col(c).cast(t) for c, t in SERIES_COLUMNS])


LOAD_MARKET_SERIES_SQL = (
    sp.JOINED_EVENTS_WITH
    + ", hourly AS ("
    + HOURLY_ROLLUP_SELECT.format(src="joined")
    + "),"
    + sp.MARKET_PAIRS_CTE
    + """,
spans AS (SELECT country, min(hour) AS fh, max(hour) AS lh FROM hourly GROUP BY country)
SELECT 'news' AS series, country, CAST(NULL AS VARCHAR) AS symbol, hour, CAST(NULL AS TIMESTAMP) AS bar_time,
       CAST(NULL AS DOUBLE) AS Close, CAST(NULL AS BIGINT) AS Volume, avg_goldstein, avg_tone,
       total_mentions, total_sources, total_articles, event_count
FROM hourly
UNION ALL
SELECT 'bars', p.country, p.symbol, date_trunc('hour', b.Datetime AT TIME ZONE 'UTC'), b.Datetime AT TIME ZONE 'UTC',
       b.Close, b.Volume, NULL, NULL, NULL, NULL, NULL, NULL
FROM pairs p JOIN spans s ON p.country = s.country JOIN price_bars b ON b.symbol = p.symbol
WHERE b.Datetime AT TIME ZONE 'UTC' >= s.fh AND b.Datetime AT TIME ZONE 'UTC' < s.lh + INTERVAL 1 HOUR"""
)


def unscaled_feature_rows(spark: SparkSession, data_dir: str, window: NewsWindow) -> DataFrame:
    """Hourly news joined to bars per market, with Return, Target, indicators and calendar parts."""
    return features_of_news(spark, data_dir, market_news_series(spark, data_dir, window))


def features_of_news(spark: SparkSession, data_dir: str, news: DataFrame) -> DataFrame:
    """Feature rows of an hourly news series, as each market's bars go with it.

    Exact repeated bars count once and conflicting ones not at all, so country,
    symbol and bar time tell rows apart.  Rows without a return are dropped
    before the indicators run.
    """
    pairs = bounded_broadcast(market_pairs(tables.market_map(spark, data_dir)))
    bars = with_utc_hour(clean_bars(tables.price_bars(spark, data_dir)))
    joined = news.join(pairs, "country").join(bars, ["symbol", "hour"])
    ret = forward_filled_returns(joined, MARKET_KEYS, ["bar_time"], filled_col="close_filled")
    labelled = ret.where(F.col("Return").isNotNull()).withColumn("Target", (F.col("Return") > 0).cast("int"))
    ind = add_indicators(labelled, MARKET_KEYS, ["bar_time"], close="close_filled")
    return with_calendar_parts(ind, "hour")


FEATURE_TABLE_COLUMNS = (
    "country",
    "symbol",
    "hour",
    "bar_time",
    "Return",
    "Target",
    "volume_adi",
    "momentum_rsi",
    "trend_macd",
    "avg_tone",
    "avg_goldstein",
    "event_count",
    "total_mentions",
    "total_sources",
    "total_articles",
    "day_of_week",
    "month",
    "hour_of_day",
)


def feature_rows(spark: SparkSession, data_dir: str, window: NewsWindow) -> DataFrame:
    """Feature rows with the nine numeric features filled and scaled within each market."""
    return scale_within(unscaled_feature_rows(spark, data_dir, window), MARKET_KEYS)


def prepare_feature_table(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Labelled, scaled feature table of every market."""
    return feature_rows(spark, data_dir, NewsWindow(as_of, hours)).select(*FEATURE_TABLE_COLUMNS)


UNSCALED_FEATURES_WITH = (
    sp.JOINED_EVENTS_WITH
    + ", hourly AS ("
    + HOURLY_ROLLUP_SELECT.format(src="joined")
    + "),"
    + sp.MARKET_PAIRS_CTE
    + ","
    + sp.CLEAN_BARS_CTE
    + """,
fj AS (
  SELECT h.*, p.symbol, b.bar_time, b.Open, b.High, b.Low, b.Close, b.Volume
  FROM hourly h JOIN pairs p ON h.country = p.country JOIN bars b ON b.symbol = p.symbol AND b.hour = h.hour
),
ff AS (
  SELECT *, last_value(Close IGNORE NULLS) OVER (PARTITION BY country, symbol ORDER BY bar_time
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM fj
),
fr AS (
  SELECT * EXCLUDE (prev_c), CASE WHEN prev_c = 0 THEN NULL ELSE c / prev_c - 1 END AS Return
  FROM (SELECT *, lag(c) OVER (PARTITION BY country, symbol ORDER BY bar_time) AS prev_c FROM ff)
),
fk AS (SELECT *, CAST(Return > 0 AS INTEGER) AS Target FROM fr WHERE Return IS NOT NULL)"""
    + _sql_indicators(
        "fk",
        "country, symbol",
        "bar_time",
        ", CAST(isodow(hour) - 1 AS INTEGER) AS day_of_week, CAST(month(hour) AS INTEGER) AS month, "
        "CAST(hour(hour) AS INTEGER) AS hour_of_day",
    )
)


def _sql_scaled(f: str, over: str) -> str:
    sd = f"sqrt(var_pop({f}) OVER {over} * count({f}) OVER {over} / count(*) OVER {over})"
    mean = f"avg({f}) OVER {over}"
    return f"CASE WHEN {sd} = 0 THEN 0.0 ELSE (coalesce({f}, {mean}) - {mean}) / {sd} END"


PREPARE_FEATURE_TABLE_SQL = (
    UNSCALED_FEATURES_WITH
    + """
SELECT country, symbol, hour, bar_time, Return, Target, """
    + ", ".join(
        f"{_sql_scaled(f, 'm')} AS {f}" for f in ("volume_adi", "momentum_rsi", "trend_macd", "avg_tone", "avg_goldstein", "event_count", "total_mentions", "total_sources", "total_articles")
    )
    + """, day_of_week, month, hour_of_day
FROM ind WINDOW m AS (PARTITION BY country, symbol)"""
)


def calendar_features(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Long one-hot calendar columns (observed values only) for each market hour row."""
    rows = with_calendar_parts(market_hour_rows(spark, data_dir, NewsWindow(as_of, hours)), "hour")
    vocab = fit_calendar_vocabulary(rows)
    return long_one_hot(rows, vocab, ["country", "symbol", "bar_time"])


CALENDAR_FEATURES_SQL = (
    MARKET_HOURS_WITH
    + """,
cal AS (SELECT country, symbol, bar_time, isodow(hour) - 1 AS dow, month(hour) AS mon, hour(hour) AS hod FROM mhd),
vocab AS (
  SELECT DISTINCT 'day_of_week' AS part, dow AS val FROM cal
  UNION SELECT DISTINCT 'month', mon FROM cal
  UNION SELECT DISTINCT 'hour', hod FROM cal
)
SELECT cal.country, cal.symbol, cal.bar_time, vocab.part || '_' || CAST(vocab.val AS VARCHAR) AS calendar_column,
  CASE WHEN (vocab.part = 'day_of_week' AND cal.dow = vocab.val) OR (vocab.part = 'month' AND cal.mon = vocab.val)
            OR (vocab.part = 'hour' AND cal.hod = vocab.val) THEN 1.0 ELSE 0.0 END AS value
FROM cal CROSS JOIN vocab"""
)


def impute_and_scale(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Nine numeric features filled with pooled means and z-scored with the pooled population deviation.

    A feature with no value in any row is left out.
    """
    rows = cut_lineage(unscaled_feature_rows(spark, data_dir, NewsWindow(as_of, hours)))
    stats = fit_scaling(rows, NUMERIC_FEATURES)
    return apply_scaling(rows, stats).select("country", "symbol", "bar_time", *[f for f in NUMERIC_FEATURES if f in stats])


IMPUTE_AND_SCALE_SQL = (
    UNSCALED_FEATURES_WITH
    + """
SELECT country, symbol, bar_time, """
    + ", ".join(f"{_sql_scaled(f, 'a')} AS {f}" for f in NUMERIC_FEATURES)
    + """
FROM ind WINDOW a AS ()"""
)


def split_feature_rows(spark: SparkSession, data_dir: str, window: NewsWindow, test_share: float = 0.2) -> DataFrame:
    """Unscaled feature rows with the per-market chronological split."""
    return split_by_time(unscaled_feature_rows(spark, data_dir, window), MARKET_KEYS, "bar_time", test_share, by_time=True)


def train_fitted_scaling(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Mean filling and scaling fitted on training rows only, applied to every row."""
    rows = cut_lineage(split_feature_rows(spark, data_dir, NewsWindow(as_of, hours)))
    stats = fit_scaling(rows, NUMERIC_FEATURES, where=F.col("split") == "train", filled=False)
    kept = [f for f in NUMERIC_FEATURES if f in stats]
    return apply_scaling(rows, stats).select("country", "symbol", "bar_time", "split", *kept)


def _sql_train_scaled(f: str) -> str:
    t = f"(CASE WHEN split = 'train' THEN {f} END)"
    sd = f"sqrt(var_pop({t}) OVER ())"
    mean = f"avg({t}) OVER ()"
    return f"CASE WHEN {sd} = 0 OR {sd} IS NULL THEN 0.0 ELSE (coalesce({f}, {mean}) - {mean}) / {sd} END"


TRAIN_FITTED_SCALING_SQL = (
    UNSCALED_FEATURES_WITH
    + """,
times AS (
  SELECT *, dense_rank() OVER (PARTITION BY country, symbol ORDER BY bar_time) AS pos FROM ind
),
sp AS (
  SELECT *, CASE WHEN pos > max(pos) OVER (PARTITION BY country, symbol) - ceil(0.2 * max(pos) OVER (PARTITION BY country, symbol))
                 THEN 'test' ELSE 'train' END AS split
  FROM times
)
SELECT country, symbol, bar_time, split, """
    + ", ".join(f"{_sql_train_scaled(f)} AS {f}" for f in NUMERIC_FEATURES)
    + """
FROM sp"""
)


def assemble(df: DataFrame, features, vocab, label_col: str = "Target") -> DataFrame:
    """Adds ``features`` (numeric features, then one-hot calendar values) and ``label`` (double)."""
    # A feature with no value in a market stays NULL after scaling; it enters the vector as 0, the mean.
    cols = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features] + one_hot(vocab)
    return df.withColumns({"features": F.array(*cols), "label": F.col(label_col).cast("double")})


def named_feature_vectors(spark: SparkSession, data_dir: str, window: NewsWindow) -> tuple[DataFrame, list[str]]:
    """Scaled feature rows with assembled vectors and labels, and the vector's element names."""
    rows = cut_lineage(feature_rows(spark, data_dir, window))
    vocab = fit_calendar_vocabulary(rows)
    return assemble(rows, NUMERIC_FEATURES, vocab), list(NUMERIC_FEATURES) + [name for _, name, _ in vocab]


def feature_vectors(spark: SparkSession, data_dir: str, window: NewsWindow) -> DataFrame:
    """Scaled feature rows with assembled vectors and labels."""
    return named_feature_vectors(spark, data_dir, window)[0]


def assemble_feature_vectors(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Ordered feature vector and label per feature row."""
    return feature_vectors(spark, data_dir, NewsWindow(as_of, hours)).select(
        "country", "symbol", "bar_time", "features", "label"
    )


def model_rows(spark: SparkSession, data_dir: str, window: NewsWindow, test_share: float = 0.2) -> DataFrame:
    """Feature vectors with the per-market chronological split: the input of the direction models."""
    return named_model_rows(spark, data_dir, window, test_share)[0]


def named_model_rows(spark: SparkSession, data_dir: str, window: NewsWindow, test_share: float = 0.2):
    """:func:`model_rows` and the names of the vector's elements."""
    rows, names = named_feature_vectors(spark, data_dir, window)
    return split_by_time(rows, MARKET_KEYS, "bar_time", test_share, by_time=True), names


def next_hour_model_rows(
    spark: SparkSession, data_dir: str, window: NewsWindow, test_share: float = 0.2
) -> tuple[DataFrame, list[str]]:
    """Vectors labelled with the direction of the market's next row, and the names of their elements.

    The split is chronological per market on these rows, and the scaling
    statistics come from its training rows only.
    """
    rows = unscaled_feature_rows(spark, data_dir, window)
    w = Window.partitionBy(*MARKET_KEYS).orderBy("bar_time")
    rows = rows.withColumn("_next_return", F.lead("Return", 1).over(w)).where(F.col("_next_return").isNotNull())
    rows = rows.withColumn("label_next", (F.col("_next_return") > 0).cast("int"))
    rows = cut_lineage(split_by_time(rows, MARKET_KEYS, "bar_time", test_share, by_time=True))
    train = F.col("split") == "train"
    stats = fit_scaling(rows, NUMERIC_FEATURES, where=train, filled=False)
    vocab = fit_calendar_vocabulary(rows)
    feats = [f for f in NUMERIC_FEATURES if f in stats]
    names = feats + [name for _, name, _ in vocab]
    return assemble(apply_scaling(rows, stats), feats, vocab, "label_next"), names


def multi_market_model_data(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    test_share: float = 0.2,
    out_dir: str | None = None,
) -> DataFrame:
    """Pooled next-hour model table of all markets, written partitioned by split.

    Label: direction of the next joined hour's return in the same market.
    Split: chronological per market on these rows.  Scaling statistics come
    from training rows only.
    """
    rows, _ = next_hour_model_rows(spark, data_dir, NewsWindow(as_of, hours), test_share)
    out = rows.select("country", "symbol", "bar_time", "features", "label", "split")
    path = out_dir or run_dir(spark, "model_data")
    balanced(out, "split").write.mode("errorifexists").partitionBy("split").parquet(path)
    return spark.read.parquet(path).select("country", "symbol", "bar_time", "features", "label", "split")
