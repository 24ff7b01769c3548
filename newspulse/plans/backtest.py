"""Walk-forward backtest: what trading on the direction forecasts would have returned."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newspulse.functions.timecodes import compact_hour
from newspulse.ml.walkforward import as_table, fit_growing, predict_growing
from newspulse.operators.events import EVENT_KEY_COLUMNS, hourly_rollup, latest_per_key, market_countries, match_countries
from newspulse.operators.features import NUMERIC_FEATURES
from newspulse.plans.features import features_of_news
from newspulse.plans.markets import MARKET_KEYS
from newspulse.plans.news import ROLLUP_COLUMNS
from newspulse.session import cut_lineage
from newspulse.sources import tables

WARM_UP_DAYS = 28


def known_news_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly news as it was known in that hour.

    Events loaded on a later day than they were added are left out, and of one
    URL the newest event of each hour counts, so that later events change no
    earlier hour.
    """
    events = tables.news_events(spark, data_dir).select(*dict.fromkeys([*EVENT_KEY_COLUMNS, *ROLLUP_COLUMNS]))
    hour = compact_hour(F.col("DATEADDED"))
    known = events.where(F.col("ingest_date") <= F.to_date(hour)).withColumn("_hour", hour)
    matched = match_countries(known, market_countries(tables.market_map(spark, data_dir)))
    return hourly_rollup(latest_per_key(matched, ["country", "SOURCEURL", "_hour"]))


def next_bar_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's rows with ``features``, and time and return of its next row (NULL for the last)."""
    rows = features_of_news(spark, data_dir, known_news_hours(spark, data_dir))
    following = Window.partitionBy(*MARKET_KEYS).orderBy("bar_time")
    return rows.select(
        *MARKET_KEYS,
        "bar_time",
        F.array(*(F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")) for f in NUMERIC_FEATURES)).alias("features"),
        F.lead("Return").over(following).alias("next_return"),
        F.lead("bar_time").over(following).alias("next_time"),
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str, warm_up_days: int = WARM_UP_DAYS) -> DataFrame:
    """Forecast each market's next bar by a model refitted every Monday on what was known by then.

    The weeks predicted start at least ``warm_up_days`` after the first bar.  A
    row teaches the models of all weeks that start after its next bar.
    ``strategy_return`` is the return of holding the index for the next bar if
    it is forecast to rise, and ``equity`` the product of these so far.
    """
    rows = cut_lineage(next_bar_rows(spark, data_dir).where("next_time IS NOT NULL"))
    first, last = rows.agg(F.min("bar_time"), F.max("bar_time")).first()
    ready = first + timedelta(days=warm_up_days) if first else None
    # The first Monday at 00:00 from then on.
    start = (ready - timedelta(microseconds=1)).date() if first else None
    start = start + timedelta(days=7 - start.weekday()) if first else None
    n_weeks = max(0, (last.date() - start).days // 7 + 1) if first else 0
    monday = lambda time: F.to_date(F.date_trunc("week", time))
    number = lambda day: F.floor(F.date_diff(day, F.lit(start)) / 7).cast("int")
    label = (F.col("next_return") > 0).cast("int")
    rows = rows.withColumns({"week": monday(F.col("bar_time")), "label": label})
    rows = rows.withColumns({"model": number(F.col("week")), "first_model": F.greatest(number(monday(F.col("next_time"))) + 1, F.lit(0))})
    predicted = rows.where((F.col("model") >= 0) & (F.col("model") < n_weeks))
    models = fit_growing(rows, n_weeks, len(NUMERIC_FEATURES))
    so_far = Window.partitionBy(*MARKET_KEYS).orderBy("bar_time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        predict_growing(predicted, as_table(spark, models))
        .where("training_rows > 0")
        .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
        .withColumn("strategy_return", F.when(F.col("prediction") == 1, F.col("next_return")).otherwise(0.0))
        .withColumn("equity", F.product(1 + F.col("strategy_return")).over(so_far))
        .select(*MARKET_KEYS, "bar_time", "week", "training_rows", "probability", "prediction", "next_return", "strategy_return", "equity")
    )
