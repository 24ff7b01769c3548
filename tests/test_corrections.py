"""Hand-worked cases of splits, scaling, time codes, audits and attributions."""

import datetime

import pytest
from pyspark.sql import functions as F

from newspulse.functions.labels import summary_sentence
from newspulse.functions.timecodes import try_compact_datetime
from newspulse.operators.features import fit_scaling
from newspulse.operators.splits import chronological_split


def test_scaling_uses_the_deviation_of_values_that_are_there(spark):
    rows = spark.createDataFrame([(1.0,), (3.0,), (None,), (None,)], "x double")
    assert fit_scaling(rows, ["x"], filled=False)["x"] == (2.0, 1.0)
    assert fit_scaling(rows, ["x"])["x"] == pytest.approx((2.0, 0.5**0.5))


def test_repeated_rows_do_not_move_the_split(spark):
    times = [1, 1, 1, 2, 3, 4, 5, 5]
    rows = chronological_split(spark.createDataFrame([("A", t) for t in times], "k string, t int"), ["k"], "t", 0.2, by_time=True)
    assert {r["t"]: r["split"] for r in rows.collect()} == {1: "train", 2: "train", 3: "train", 4: "train", 5: "test"}


def test_second_sixty_is_no_time(spark):
    codes = spark.createDataFrame([(20240101101560,), (20240101101559,)], "c long")
    got = [r[0] for r in codes.select(try_compact_datetime(F.col("c"))).collect()]
    assert got == [None, datetime.datetime(2024, 1, 1, 10, 15, 59)]


def test_summary_time_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        none = F.lit(None).cast("string")
        text = spark.range(1).select(summary_sentence(F.lit(20240310023000), none, none, none, none)).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert text.startswith("On 2024-03-10 02:30:00, an event")
