"""Forecasts of each market's next bar while bars stream in, by a model that was saved before.

One process fits the model and stores it with its filling and scaling values.
Another loads these and scores bars as they arrive; the state of the stream
holds, for each market, what its returns and indicators need from earlier bars.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from newspulse.functions.timecodes import ntz_literal
from newspulse.ml.walkforward import MODEL_COLUMNS, as_table, fit_growing, predict_growing
from newspulse.operators.bars import BAR_COLUMNS, with_utc_hour
from newspulse.operators.features import NUMERIC_FEATURES
from newspulse.operators.indicators import MACD_FAST_ALPHA, MACD_SLOW_ALPHA, RSI_ALPHA
from newspulse.plans.backtest import next_bar_rows
from newspulse.schemas import PRICE_BARS
from newspulse.streaming.news import run_available

NEWS_FEATURES = NUMERIC_FEATURES[:6]
# The close so far; then, over rows that have a return: last close, volume index, and moving averages.
STATE = "close double, last double, adi double, up double, down double, fast double, slow double"
SCORED = "country string, symbol string, bar_time timestamp_ntz, features array<double>"


def save_direction_model(spark: SparkSession, data_dir: str, cutoff: datetime, model_dir: str) -> None:
    """Fit on all markets' rows whose next row precedes ``cutoff``, and store the model."""
    rows = next_bar_rows(spark, data_dir).where(F.col("next_time") < ntz_literal(cutoff))
    rows = rows.select("features", (F.col("next_return") > 0).cast("int").alias("label"), F.lit(0).alias("first_model")).checkpoint()
    labels = sorted(r[0] for r in rows.select("label").distinct().collect())
    if labels != [0, 1]:
        raise ValueError(f"rows before {cutoff} have the labels {labels}; a model needs rises and falls")
    as_table(spark, fit_growing(rows, 1, len(NUMERIC_FEATURES))).write.parquet(model_dir)


def _next_average(before: float | None, value: float, alpha: float) -> float:
    return value if before is None else alpha * value + (1 - alpha) * before


def _market_features(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Features of a market's new bars, which continue its series."""
    close, last, adi, up, down, fast, slow = state.get if state.exists else (None,) * 7
    bars = pd.concat(list(frames)).drop_duplicates()
    bars = bars[~bars["bar_time"].duplicated(keep=False)].sort_values("bar_time")
    times, features = [], []
    for bar in bars.itertuples(index=False):
        before, close = close, close if pd.isna(bar.Close) else float(bar.Close)
        if not before or close is None:
            continue
        move = 0.0 if last is None else close - last
        spread = bar.High - bar.Low
        share = ((close - bar.Low) - (bar.High - close)) / spread if spread else 0.0
        adi = (adi or 0.0) + (0.0 if pd.isna(bar.Volume) else bar.Volume) * share
        up, down = _next_average(up, max(move, 0.0), RSI_ALPHA), _next_average(down, max(-move, 0.0), RSI_ALPHA)
        fast, slow = _next_average(fast, close, MACD_FAST_ALPHA), _next_average(slow, close, MACD_SLOW_ALPHA)
        last = close
        times.append(bar.bar_time)
        rsi = 100.0 - 100.0 / (1.0 + up / down) if down else 100.0
        features.append([None if pd.isna(v) else float(v) for v in (getattr(bar, f) for f in NEWS_FEATURES)] + [adi, rsi, fast - slow])
    state.update((close, last, adi, up, down, fast, slow))
    if times:
        yield pd.DataFrame({"country": key[0], "symbol": key[1], "bar_time": times, "features": features})


def run_bar_scoring(
    spark: SparkSession,
    bars_dir: str,
    news: DataFrame,
    markets: DataFrame,
    model_dir: str,
    cutoff: datetime,
    target_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 16,
) -> DataFrame:
    """Score every bar from ``cutoff`` on that has news in its hour; earlier bars are history.

    ``bars_dir`` receives files of bars in the order of their times; all bars of
    one time arrive in one file.  ``news`` is the hourly news as it was known
    then, ``markets`` the pairs of country and symbol.  The file sink commits
    each micro-batch once, so a restart neither loses nor repeats rows.
    """
    models = spark.read.schema(MODEL_COLUMNS).parquet(model_dir)
    bars = with_utc_hour(spark.readStream.schema(PRICE_BARS).option("maxFilesPerTrigger", files_per_batch).parquet(bars_dir).select(*BAR_COLUMNS))
    joined = bars.join(news.join(markets, "country"), ["symbol", "hour"])
    rows = joined.select("country", "symbol", "bar_time", "High", "Low", "Close", "Volume", *NEWS_FEATURES)
    features = rows.groupBy("country", "symbol").applyInPandasWithState(_market_features, SCORED, STATE, "append", GroupStateTimeout.NoTimeout)
    scored = predict_growing(features.where(F.col("bar_time") >= ntz_literal(cutoff)).withColumn("model", F.lit(0)), models)
    out = scored.select(
        "country", "symbol", "bar_time", "training_rows", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction")
    )
    run_available(out.writeStream.format("parquet").option("path", target_dir).outputMode("append"), checkpoint_dir)
    return spark.read.schema(out.schema).parquet(target_dir)
