"""Growing logistic fits against single ones, and the backtest's independence of later rows."""

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from newspulse.ml.walkforward import as_table, fit_growing, predict_growing
from newspulse.plans.backtest import walk_forward_backtest
from newspulse.sources import tables


def test_one_label_is_predicted_where_nothing_else_was_seen(spark):
    df = spark.createDataFrame([([float(i)], 1, 0) for i in range(5)] + [([9.0], 0, 1)], "features array<double>, label int, first_model int")
    models = fit_growing(df, 2, 1)
    got = predict_growing(df.withColumn("model", F.lit(0)), as_table(spark, models)).select("probability").distinct().collect()
    assert [r[0] for r in got] == [1.0] and 0 < 1 / (1 + np.exp(-models.intercepts[1])) < 1


def test_later_rows_change_no_earlier_forecast(spark, sf01, tmp_path):
    whole = {(r["country"], r["symbol"], r["bar_time"]): r for r in walk_forward_backtest(spark, sf01).collect()}
    cut = datetime(2024, 3, 11)
    short = str(tmp_path)
    tables.news_events(spark, sf01).where(F.col("ingest_date") < cut).write.parquet(f"{short}/news_events.parquet")
    tables.price_bars(spark, sf01).where(F.col("Datetime") < F.lit("2024-03-11 00:00:00Z").cast("timestamp")).write.parquet(f"{short}/price_bars.parquet")
    tables.market_map(spark, sf01).write.parquet(f"{short}/market_map.parquet")
    earlier = walk_forward_backtest(spark, short).collect()
    assert len(earlier) > 100
    for r in earlier:
        same = whole[r["country"], r["symbol"], r["bar_time"]]
        assert r["training_rows"] == same["training_rows"] and r["probability"] == pytest.approx(same["probability"], abs=1e-9)

    by_market = {}
    for key in sorted(whole):
        r = whole[key]
        assert r["week"].weekday() == 0 and 0 <= (r["bar_time"].date() - r["week"]).days < 7
        assert r["strategy_return"] == (r["next_return"] if r["probability"] > 0.5 else 0.0)
        by_market[key[:2]] = by_market.get(key[:2], 1.0) * (1 + r["strategy_return"])
        assert r["equity"] == pytest.approx(by_market[key[:2]])
