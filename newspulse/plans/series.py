"""Market series as training sequences, and how far each week's features drift from the past."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newspulse.operators.features import NUMERIC_FEATURES, apply_scaling, fit_scaling
from newspulse.params import DEFAULT_AS_OF, DEFAULT_HOURS, NewsWindow
from newspulse.plans.features import split_feature_rows, unscaled_feature_rows
from newspulse.plans.markets import MARKET_KEYS
from newspulse.session import balanced, cut_lineage, run_dir

SEQUENCE_LENGTH = 30
# Two samples of one distribution differ by more than this, over the root of their sizes, once in twenty times.
DRIFT_LIMIT = 1.36


def sequence_training_data(
    spark: SparkSession,
    data_dir: str,
    length: int = SEQUENCE_LENGTH,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    out_dir: str | None = None,
) -> DataFrame:
    """Overlapping sequences of ``length`` feature rows with the next return as target.

    One for each row of a market that has enough rows before it and one after
    it.  Features are scaled by the training rows' statistics, and a missing one
    is 0, their mean.  ``split`` is that of the row with the target.  The table
    is written partitioned by split and returned.
    """
    rows = cut_lineage(split_feature_rows(spark, data_dir, NewsWindow(as_of, hours)))
    stats = fit_scaling(rows, NUMERIC_FEATURES, where=F.col("split") == "train", filled=False)
    features = F.array(*(F.coalesce(F.col(f), F.lit(0.0)) if f in stats else F.lit(0.0) for f in NUMERIC_FEATURES))
    in_order = Window.partitionBy(*MARKET_KEYS).orderBy("bar_time")
    sequences = (
        apply_scaling(rows, stats)
        .select(
            *MARKET_KEYS,
            "bar_time",
            F.collect_list(features).over(in_order.rowsBetween(1 - length, 0)).alias("sequence"),
            F.lead("Return").over(in_order).alias("next_return"),
            F.lead("split").over(in_order).alias("split"),
        )
        .where((F.size("sequence") == length) & F.col("next_return").isNotNull())
        .withColumn("label", (F.col("next_return") > 0).cast("int"))
    )
    path = out_dir or run_dir(spark, "sequences")
    balanced(sequences, "split").write.mode("errorifexists").partitionBy("split").parquet(path)
    written = spark.read.schema(sequences.schema).parquet(path)
    return written.select(*MARKET_KEYS, "bar_time", "sequence", "next_return", "label", "split")


def largest_distance(a: np.ndarray, b: np.ndarray) -> float:
    """The largest difference between the shares of two sorted samples at or below any number."""
    at = np.concatenate([a, b])
    return float(np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max())


def _weeks_against_the_past(rows: pd.DataFrame) -> pd.DataFrame:
    """One market's values of one feature: each week beside all weeks before it."""
    past, out = np.empty(0), []
    for week, values in rows.groupby("week", sort=True)["value"]:
        now = np.sort(values.to_numpy())
        if len(past):
            out.append((week, len(now), len(past), largest_distance(now, past)))
        past = np.sort(np.concatenate([past, now]))
    found = pd.DataFrame(out, columns=["week", "n_week", "n_before", "distance"])
    for key in ("country", "symbol", "feature"):
        found[key] = rows[key].iloc[0]
    return found


def weekly_feature_drift(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Per market, week and feature: the distance between the week's values and all earlier ones.

    ``drifted`` tells that two samples of one distribution would rarely be so
    far apart.  A group holds one feature of one market's hourly bars, so the
    time span bounds it.
    """
    rows = unscaled_feature_rows(spark, data_dir, NewsWindow(as_of, hours))
    values = F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in NUMERIC_FEATURES))
    long = (
        rows.select(*MARKET_KEYS, F.to_date(F.date_trunc("week", "bar_time")).alias("week"), F.inline(values))
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )
    schema = "country string, symbol string, week date, feature string, n_week long, n_before long, distance double"
    drift = long.groupBy(*MARKET_KEYS, "feature").applyInPandas(_weeks_against_the_past, schema)
    sizes = (F.col("n_week") + F.col("n_before")) / (F.col("n_week") * F.col("n_before"))
    return drift.withColumn("drifted", F.col("distance") > DRIFT_LIMIT * F.sqrt(sizes))
