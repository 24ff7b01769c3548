"""Repeated and conflicting bars, and mentions with their offsets."""

import datetime

from pyspark.sql import functions as F

from newspulse.functions.entities import long_mentions
from newspulse.operators.bars import BAR_COLUMNS, clean_bars
from newspulse.plans import features

AT = [datetime.datetime(2024, 1, 2, h) for h in range(4)]


def test_exact_repeats_count_once_and_conflicting_bars_not_at_all(spark):
    rows = [
        ("A", AT[0], 1.0, 2.0, 0.5, 1.5, 10),
        ("A", AT[0], 1.0, 2.0, 0.5, 1.5, 10),
        ("A", AT[1], 1.0, 2.0, 0.5, 1.5, 10),
        ("A", AT[1], 1.0, 2.0, 0.5, 1.6, 10),
        ("A", AT[2], 1.0, 2.0, 0.5, None, None),
        ("A", AT[2], 1.0, 2.0, 0.5, None, None),
        ("A", AT[3], 1.0, 2.0, 0.5, 1.5, None),
        ("A", AT[3], 1.0, 2.0, 0.5, 1.5, 7),
        ("B", AT[1], 1.0, 2.0, 0.5, 1.5, 10),
    ]
    bars = spark.createDataFrame(rows, "symbol string, Datetime timestamp, Open double, High double, Low double, Close double, Volume long")
    got = clean_bars(bars)
    assert tuple(got.columns) == BAR_COLUMNS
    assert sorted((r["symbol"], r["Datetime"], r["Close"]) for r in got.collect()) == [("A", AT[0], 1.5), ("A", AT[2], None), ("B", AT[1], 1.5)]


def test_feature_rows_have_one_row_for_each_market_and_bar(spark, odd):
    rows = features.prepare_feature_table(spark, odd)
    assert {"total_mentions", "total_sources", "total_articles", "bar_time"} <= set(rows.columns)
    counts = rows.groupBy("country", "symbol", "bar_time").count()
    assert counts.agg(F.max("count")).first()[0] == 1


def test_locations_have_the_offset_of_their_ninth_field(spark):
    packed = "1#France#FR#FR##46#2#FR#120;bad#x;4#Paris, France#FR#FRA8##48.8#2.3#-1456928#x;3#Nice#FR"
    row = spark.range(1).select(F.inline(long_mentions("location", F.lit(packed)))).collect()
    assert [(r["position"], r["name"], r["offset"], r["country"]) for r in row] == [
        (1, "France", 120, "FR"), (2, "Paris, France", None, "FR"), (3, "Nice", None, "FR")
    ]
