"""What was known about each event on each day: a table of event versions.

A source sends events again with new counts, tones or times.  Models trained on
today's values would know more than a run of that day could; this table gives
the values that were current on any day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from newspulse.operators.events import nan_to_null
from newspulse.schemas import NEWS_EVENTS
from newspulse.session import balanced, run_dir
from newspulse.sources import tables
from newspulse.streaming.tables import read_table, upsert_partitions

# The values that a version holds; of equally new copies, the largest in this order is current.
VALUES = (
    "DATEADDED",
    "NumMentions",
    "AvgTone",
    "NumSources",
    "NumArticles",
    "GoldsteinScale",
    "Actor1Geo_CountryCode",
    "Actor2Geo_CountryCode",
    "ActionGeo_CountryCode",
    "SOURCEURL",
)
VERSIONS = StructType(
    [
        NEWS_EVENTS["GlobalEventID"],
        StructField("version", IntegerType()),
        StructField("valid_from", DateType()),
        StructField("valid_to", DateType()),
        *(NEWS_EVENTS[c] for c in VALUES),
    ]
)


def day_copies(copies: DataFrame) -> DataFrame:
    """For each event and load day, the values of that day's newest copy as ``copy``."""
    values = [nan_to_null(F.col(c)).alias(c) if c in ("AvgTone", "GoldsteinScale") else F.col(c) for c in VALUES]
    return copies.groupBy("GlobalEventID", "ingest_date").agg(F.max(F.struct(*values)).alias("copy"))


def event_versions(copies: DataFrame) -> DataFrame:
    """Every version of each event, from all its copies.

    Copies are reduced to one for each event and load day before the shuffle by
    event, so an event sent any number of times costs its days at most.
    """
    by_day = Window.partitionBy("GlobalEventID").orderBy("ingest_date")
    newest = F.max(F.struct("copy.DATEADDED", "ingest_date", "copy")).over(by_day)
    current = day_copies(copies).select("GlobalEventID", "ingest_date", newest["copy"].alias("copy"))
    changes = current.withColumn("before", F.lag("copy").over(by_day)).where(~F.col("copy").eqNullSafe(F.col("before")))
    return changes.select(
        "GlobalEventID",
        F.row_number().over(by_day).alias("version"),
        F.col("ingest_date").alias("valid_from"),
        F.lead("ingest_date").over(by_day).alias("valid_to"),
        "copy.*",
    )


def write_versions(copies: DataFrame, path: str) -> None:
    """Write the version table of ``copies`` to the new folder ``path``, by first day."""
    balanced(event_versions(copies), "valid_from").write.partitionBy("valid_from").parquet(path)


def add_load_day(spark: SparkSession, path: str, copies: DataFrame, day: date) -> None:
    """Add the ``copies`` loaded on ``day`` to the version table at ``path``.

    Only the first days of versions that end are rewritten.  Days must be added
    in order; adding the last one again, as after a failed run, gives the same table.
    """
    stored = read_table(spark, path, VERSIONS)
    if not stored.where((F.col("valid_from") > F.lit(day)) | (F.col("valid_to") > F.lit(day))).isEmpty():
        raise ValueError(f"the version table already holds days after {day}")
    known = stored.where((F.col("valid_from") < F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") == F.lit(day))))
    known = known.select("GlobalEventID", "version", "valid_from", F.struct(*VALUES).alias("known"))
    loaded = day_copies(copies.where(F.col("ingest_date") == F.lit(day))).join(known, "GlobalEventID", "left")
    newer = F.coalesce(F.col("copy.DATEADDED") >= F.col("known.DATEADDED"), F.col("known.DATEADDED").isNull())
    changed = loaded.where(F.col("version").isNull() | (newer & ~F.col("copy").eqNullSafe(F.col("known")))).checkpoint()
    begun = F.struct(
        (F.coalesce("version", F.lit(0)) + 1).alias("version"), F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.col("copy").alias("values")
    )
    ended = F.struct("version", "valid_from", F.lit(day).alias("valid_to"), F.col("known").alias("values"))
    change = changed.select("GlobalEventID", F.explode(F.array(begun, ended)).alias("row")).where("row.version IS NOT NULL")
    change = change.select("GlobalEventID", "row.version", "row.valid_from", "row.valid_to", "row.values.*")

    def combine(rows: DataFrame, change: DataFrame) -> DataFrame:
        return rows.join(change, ["GlobalEventID", "version"], "left_anti").unionByName(change)

    if not changed.isEmpty():
        upsert_partitions(spark, path, VERSIONS, change, ["valid_from"], combine)


def event_version_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each event with the days on which it was current.

    Writes the versions of all load days but the last, then adds the last one as
    a daily run does.
    """
    path = f"{out_dir or run_dir(spark, 'event_versions')}/versions"
    copies = tables.news_events(spark, data_dir).unionByName(tables.event_updates(spark, data_dir))
    last = copies.agg(F.max("ingest_date")).first()[0]
    write_versions(copies.where(F.col("ingest_date") < F.lit(last)), path)
    if last is not None:
        add_load_day(spark, path, copies, last)
    return read_table(spark, path, VERSIONS).select(*VERSIONS.fieldNames())


EVENT_VERSION_HISTORY_SQL = """
WITH copies AS (
  SELECT GlobalEventID, ingest_date, DATEADDED, NumMentions, CASE WHEN isnan(AvgTone) THEN NULL ELSE AvgTone END AS AvgTone,
    NumSources, NumArticles, CASE WHEN isnan(GoldsteinScale) THEN NULL ELSE GoldsteinScale END AS GoldsteinScale,
    Actor1Geo_CountryCode, Actor2Geo_CountryCode, ActionGeo_CountryCode, SOURCEURL
  FROM (SELECT * FROM news_events UNION ALL SELECT * FROM event_updates)
),
days AS (SELECT DISTINCT GlobalEventID, ingest_date AS day FROM copies),
known AS (
  SELECT d.day, c.* EXCLUDE (ingest_date), row_number() OVER (PARTITION BY c.GlobalEventID, d.day ORDER BY
    DATEADDED DESC NULLS LAST, ingest_date DESC, NumMentions DESC NULLS LAST, AvgTone DESC NULLS LAST, NumSources DESC NULLS LAST,
    NumArticles DESC NULLS LAST, GoldsteinScale DESC NULLS LAST, Actor1Geo_CountryCode DESC NULLS LAST,
    Actor2Geo_CountryCode DESC NULLS LAST, ActionGeo_CountryCode DESC NULLS LAST, SOURCEURL DESC NULLS LAST) AS place
  FROM days d JOIN copies c ON c.GlobalEventID = d.GlobalEventID AND c.ingest_date <= d.day
),
current AS (
  SELECT *, row(DATEADDED, NumMentions, AvgTone, NumSources, NumArticles, GoldsteinScale, Actor1Geo_CountryCode,
                Actor2Geo_CountryCode, ActionGeo_CountryCode, SOURCEURL)::VARCHAR AS content
  FROM known WHERE place = 1
),
changes AS (
  SELECT * FROM (SELECT *, lag(content) OVER (PARTITION BY GlobalEventID ORDER BY day) AS before FROM current)
  WHERE content IS DISTINCT FROM before
)
SELECT GlobalEventID, CAST(row_number() OVER w AS INTEGER) AS version, day AS valid_from, lead(day) OVER w AS valid_to,
  DATEADDED, NumMentions, AvgTone, NumSources, NumArticles, GoldsteinScale, Actor1Geo_CountryCode, Actor2Geo_CountryCode,
  ActionGeo_CountryCode, SOURCEURL
FROM changes WINDOW w AS (PARTITION BY GlobalEventID ORDER BY day)"""
