"""Hourly news totals over a stream that sends events again with changed times.

A later copy of an event may carry another time, country or count.  The state
of the stream holds, for each country and event, the copy that counts; when a
better one arrives, the event leaves its old hour and enters the new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newspulse.functions.timecodes import compact_hour
from newspulse.operators.events import match_countries, nan_to_null
from newspulse.streaming.news import event_stream, run_available
from newspulse.streaming.tables import read_table, upsert_partitions

# The totals that the stream keeps, stated over all copies that have arrived in ``copies``.
CORRECTED_HOURS_SQL = """
WITH countries AS (SELECT DISTINCT country FROM market_map WHERE country IS NOT NULL AND country <> ''),
matched AS (
  SELECT c.country, GlobalEventID, DATEADDED, ingest_date, NumMentions,
         CASE WHEN isnan(AvgTone) THEN NULL ELSE AvgTone END AS AvgTone,
         make_timestamp(DATEADDED // 10000000000, DATEADDED // 100000000 % 100, DATEADDED // 1000000 % 100,
                        DATEADDED // 10000 % 100, 0, 0.0) AS hour
  FROM copies e JOIN countries c
    ON c.country IN (e.Actor1Geo_CountryCode, e.Actor2Geo_CountryCode, e.ActionGeo_CountryCode)),
ranked AS (
  SELECT *, min(hour) OVER (PARTITION BY country, GlobalEventID) <> max(hour) OVER (PARTITION BY country, GlobalEventID) AS moved,
    row_number() OVER (PARTITION BY country, GlobalEventID ORDER BY DATEADDED DESC, ingest_date DESC,
                       NumMentions DESC NULLS LAST, AvgTone DESC NULLS LAST) AS place
  FROM matched)
SELECT country, hour, count(*) AS event_count, CAST(coalesce(sum(NumMentions), 0) AS BIGINT) AS total_mentions,
  avg(AvgTone) AS avg_tone, count(*) FILTER (WHERE moved) AS moved_events
FROM ranked WHERE place = 1 GROUP BY country, hour
"""

KEPT = (
    StructType()
    .add("country", "string")
    .add("GlobalEventID", "long")
    .add("hour", "timestamp_ntz")
    .add("mentions", "long")
    .add("tone", "double")
    .add("moved", "boolean")
    .add("gone", "boolean")
    .add("day", "date")
)
HOURS = (
    StructType()
    .add("country", "string")
    .add("hour", "timestamp_ntz")
    .add("event_count", "long")
    .add("total_mentions", "long")
    .add("avg_tone", "double")
    .add("moved_events", "long")
    .add("day", "date")
)


def best_copies(events: DataFrame, countries: DataFrame) -> DataFrame:
    """The copy that counts of every event that a micro-batch brings, from a stream of event copies.

    Of the copies that match a country, the one added last counts; ties go to the
    latest load, then to more mentions, then to the higher tone, and NULL ranks
    lowest.  All of this is a maximum, so the order of arrival does not matter and
    repeats change nothing.  ``days`` are all days that the event has been in.
    """
    hour = compact_hour(F.col("DATEADDED"))
    rank = F.struct(F.col("DATEADDED").alias("added"), "ingest_date", "NumMentions", nan_to_null(F.col("AvgTone")).alias("tone"))
    return match_countries(events, countries).groupBy("country", "GlobalEventID").agg(
        F.max(rank).alias("best"), F.min(hour).alias("first_hour"), F.collect_set(F.to_date(hour)).alias("days")
    )


def _replace_events(stored: DataFrame, change: DataFrame) -> DataFrame:
    key = ["day", "country", "GlobalEventID"]
    return stored.join(change.select(*key), key, "left_anti").unionByName(change)


def run_corrected_rollup(
    spark: SparkSession, source_dir: str, countries: DataFrame, target_dir: str, checkpoint_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Keep ``target_dir`` equal to the hourly totals of the copies that count so far.

    ``target_dir/events`` holds the copies that count, ``target_dir/hours`` the
    totals, both by day.  A micro-batch rewrites the days that its
    events leave or enter, and nothing else; it removes and adds events by id,
    so a batch that is run again after a failure changes nothing.  An event that
    leaves a day stays there as a mark that it is gone, so that a day which
    becomes empty is written too.
    """
    events_dir, hours_dir = f"{target_dir}/events", f"{target_dir}/hours"

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("hour", compact_hour(F.col("best.added"))).withColumn("day", F.to_date("hour")).checkpoint()
        if not batch.take(1):
            return
        key = ["country", "GlobalEventID"]
        entered = batch.select(
            *key,
            "hour",
            F.col("best.NumMentions").alias("mentions"),
            F.col("best.tone").alias("tone"),
            (F.col("first_hour") != F.col("hour")).alias("moved"),
            F.lit(False).alias("gone"),
            "day",
        )
        left = batch.select(*key, F.explode(F.array_remove("days", F.col("day"))).alias("day"))
        gone = left.withColumns({"hour": F.col("day").cast("timestamp_ntz"), "gone": F.lit(True)})
        upsert_partitions(spark, events_dir, KEPT, entered.unionByName(gone, allowMissingColumns=True), ["day"], _replace_events)
        days = [r["day"] for r in batch.select(F.explode("days").alias("day")).distinct().collect()]
        kept = read_table(spark, events_dir, KEPT).where(F.col("day").isin(days))
        here = ~F.col("gone")
        hours = kept.groupBy("country", "day", "hour").agg(
            F.count(F.when(here, 1)).alias("event_count"),
            F.coalesce(F.sum(F.when(here, F.col("mentions"))), F.lit(0).cast("long")).alias("total_mentions"),
            F.avg(F.when(here, F.col("tone"))).alias("avg_tone"),
            F.count(F.when(here & F.col("moved"), 1)).alias("moved_events"),
        )
        upsert_partitions(spark, hours_dir, HOURS, hours, ["day"], lambda stored, now: now)

    stream = best_copies(event_stream(spark, source_dir, files_per_batch), countries)
    run_available(stream.writeStream.outputMode("update").foreachBatch(merge), checkpoint_dir)
    return read_table(spark, hours_dir, HOURS).where("event_count > 0").drop("day")
