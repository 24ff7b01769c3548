"""Models that one process saves and another uses, on stored rows and on streamed bars."""

import os
import subprocess
import sys
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from newspulse.ml.walkforward import MODEL_COLUMNS, predict_growing
from newspulse.operators.events import market_pairs
from newspulse.plans.backtest import known_news_hours, next_bar_rows
from newspulse.plans.models import KEYS
from newspulse.sources import tables
from newspulse.streaming.scoring import run_bar_scoring, save_direction_model

OTHER_PROCESS = """
import sys
from pyspark.sql import SparkSession
from newspulse.plans.models import scored_again
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
rows = scored_again(spark, *sys.argv[1:]).collect()
assert len(rows) == 80 and all(r["same"] for r in rows), rows[:3]
"""


def test_streamed_bars_get_the_forecasts_of_a_batch(spark, sf01, tmp_path):
    cutoff = datetime(2024, 3, 1)
    save_direction_model(spark, sf01, cutoff, f"{tmp_path}/model")
    news = known_news_hours(spark, sf01).checkpoint()
    pairs = market_pairs(tables.market_map(spark, sf01))
    bars = tables.price_bars(spark, sf01)
    for before, after in (("2023-01-01", "2024-02-10"), ("2024-02-10", "2024-03-12"), ("2024-03-12", "2025-01-01"), ("2025-01-01", "2025-01-02")):
        part = bars.where((F.col("Datetime") >= before) & (F.col("Datetime") < after))
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/bars")
        got = run_bar_scoring(spark, f"{tmp_path}/bars", news, pairs, f"{tmp_path}/model", cutoff, f"{tmp_path}/table", f"{tmp_path}/ckpt")
    batch = next_bar_rows(spark, sf01).where(F.col("bar_time") >= F.lit("2024-03-01").cast("timestamp_ntz")).withColumn("model", F.lit(0))
    want = predict_growing(batch, spark.read.schema(MODEL_COLUMNS).parquet(f"{tmp_path}/model")).select(*KEYS, F.col("probability").alias("p"))
    both = got.join(want, KEYS, "full")
    assert got.count() == want.count() > 100
    assert both.where("p IS NULL OR probability IS NULL OR abs(p - probability) > 1e-9").count() == 0


def test_a_model_needs_rises_and_falls(spark, sf01, tmp_path):
    with pytest.raises(ValueError, match="labels"):
        save_direction_model(spark, sf01, datetime(2020, 1, 1), f"{tmp_path}/model")
