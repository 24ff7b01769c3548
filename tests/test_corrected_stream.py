"""The stream of corrected copies: any order of arrival, stops and repeats give the batch result."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from newspulse.operators.events import market_countries
from newspulse.schemas import NEWS_EVENTS
from newspulse.sources import tables
from newspulse.streaming.corrections import CORRECTED_HOURS_SQL, run_corrected_rollup
from newspulse.streaming.news import run_hourly_rollup
from tests.oracle import assert_same


def test_any_order_of_arrival_gives_the_batch_totals(spark, odd, tmp_path):
    copies = tables.news_events(spark, odd).unionByName(tables.event_updates(spark, odd))
    copies = copies.withColumn("part", F.pmod(F.xxhash64("DATEADDED", "GlobalEventID", "NumMentions"), F.lit(6))).cache()
    countries = market_countries(tables.market_map(spark, odd))
    landing, target, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    order = list(range(6))
    random.Random(4).shuffle(order)
    for stop in (order[:2], order[2:], order[:1], []):  # one part arrives a second time, and a run finds nothing new
        for part in stop:
            copies.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(landing)
        got = run_corrected_rollup(spark, landing, countries, target, ckpt, files_per_batch=1)
    both = "FROM (SELECT * FROM news_events UNION ALL BY NAME SELECT * FROM event_updates) e"
    assert assert_same(got, CORRECTED_HOURS_SQL.replace("FROM copies e", both), odd) > 100


def test_an_event_leaves_its_hour(spark, tmp_path):
    landing, target, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    countries = spark.createDataFrame([("FR",)], "country string")

    def arrive(*copies):
        rows = [{"GlobalEventID": i, "DATEADDED": t, "ingest_date": date(2024, 1, 3), "NumMentions": n, "AvgTone": tone, "ActionGeo_CountryCode": "FR"} for i, t, n, tone in copies]
        spark.createDataFrame(rows, NEWS_EVENTS).coalesce(1).write.mode("append").parquet(landing)
        rows = run_corrected_rollup(spark, landing, countries, target, ckpt).orderBy("hour").collect()
        return [(r["hour"].day, r["hour"].hour, *tuple(r)[2:]) for r in rows]

    assert arrive((1, 20240101101500, 5, 1.0), (2, 20240101103000, None, float("nan"))) == [(1, 10, 2, 5, 1.0, 0)]
    assert arrive((1, 20240102001500, 7, 2.0)) == [(1, 10, 1, 0, None, 0), (2, 0, 1, 7, 2.0, 1)]
    # The last event of the day leaves it, and an older copy of the other changes no total.
    assert arrive((2, 20240102234500, 1, 4.0), (1, 20240101104500, 9, 9.0)) == [(2, 0, 1, 7, 2.0, 1), (2, 23, 1, 1, 4.0, 1)]


@pytest.mark.parametrize("run", [run_corrected_rollup, run_hourly_rollup])
def test_many_small_files_are_one_batch(spark, tmp_path, run):
    landing, target, ckpt = (str(tmp_path / x) for x in ("landing", "table", "ckpt"))
    countries = spark.createDataFrame([("FR",)], "country string")
    rows = [{"GlobalEventID": i, "DATEADDED": 20240101101500, "ingest_date": date(2024, 1, 3), "ActionGeo_CountryCode": "FR"} for i in range(40)]
    spark.createDataFrame(rows, NEWS_EVENTS).repartitionByRange(40, "GlobalEventID").write.parquet(landing)
    assert len(list(Path(landing).glob("*.parquet"))) > 32
    assert [r["event_count"] for r in run(spark, landing, countries, target, ckpt).collect()] == [40]
    assert [p.name for p in (Path(ckpt) / "commits").glob("[0-9]*")] == ["0"]
