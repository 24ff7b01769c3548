"""News-side jobs: newest event per URL, hourly rollups, article joins."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newspulse.operators.events import (
    hourly_rollup,
    join_articles,
    latest_market_events,
    window_articles,
)
from newspulse.params import DEFAULT_AS_OF, DEFAULT_HOURS, NewsWindow
from newspulse.plans import sqlparts as sp
from newspulse.sources import tables


ROLLUP_COLUMNS = ("NumMentions", "NumSources", "NumArticles", "AvgTone", "GoldsteinScale")
URL_COLUMNS = ("NumMentions", "AvgTone")


def latest_events(spark: SparkSession, data_dir: str, window: NewsWindow, columns=None) -> DataFrame:
    """The newest window event per (country, SOURCEURL), with ``columns`` (all when None)."""
    return latest_market_events(
        tables.news_events(spark, data_dir), tables.market_map(spark, data_dir), window, columns
    )


def latest_event_per_url(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Per market country, the newest window event of each source URL."""
    return latest_events(spark, data_dir, NewsWindow(as_of, hours), URL_COLUMNS).select(
        "country", "SOURCEURL", "GlobalEventID", "DATEADDED", "AvgTone", "NumMentions"
    )


LATEST_EVENT_PER_URL_SQL = (
    sp.latest_events_with(URL_COLUMNS)
    + """
SELECT country, SOURCEURL, GlobalEventID, DATEADDED, AvgTone, NumMentions FROM latest"""
)


def news_hours(spark: SparkSession, data_dir: str, window: NewsWindow) -> DataFrame:
    """Hourly news series per country from the newest event per URL."""
    return hourly_rollup(latest_events(spark, data_dir, window, ROLLUP_COLUMNS))


def hourly_news_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """One row per (country, hour) with news: mean tone and impact, summed counts."""
    return news_hours(spark, data_dir, NewsWindow(as_of, hours)).select(
        "country",
        "hour",
        "avg_goldstein",
        "avg_tone",
        "total_mentions",
        "total_sources",
        "total_articles",
        "event_count",
    )


HOURLY_ROLLUP_SELECT = (
    """
SELECT country, """
    + sp.DATEADDED_HOUR
    + """ AS hour,
  avg("""
    + sp.NULLIF_NAN.format(c="GoldsteinScale")
    + """) AS avg_goldstein,
  avg("""
    + sp.NULLIF_NAN.format(c="AvgTone")
    + """) AS avg_tone,
  CAST(coalesce(sum(NumMentions), 0) AS BIGINT) AS total_mentions,
  CAST(coalesce(sum(NumSources), 0) AS BIGINT) AS total_sources,
  CAST(coalesce(sum(NumArticles), 0) AS BIGINT) AS total_articles,
  count(*) AS event_count
FROM {src} GROUP BY 1, 2"""
)

HOURLY_NEWS_ROLLUP_SQL = sp.latest_events_with(ROLLUP_COLUMNS) + HOURLY_ROLLUP_SELECT.format(src="latest")


ARTICLE_JOIN_COLUMNS = (
    "GKGRECORDID",
    "DATE",
    "SourceCommonName",
    "DocumentIdentifier",
    "V2Themes",
    "V2Persons",
    "V2Organizations",
    "V2Locations",
)


def joined_market_news(
    spark: SparkSession, data_dir: str, window: NewsWindow, event_columns=None, article_columns=ARTICLE_JOIN_COLUMNS
) -> DataFrame:
    """Newest event per (country, URL) left-joined to its window article records.

    ``event_columns`` names the event columns needed besides ids, time, URL
    and geo codes (None: all), so that the scan and the shuffles carry no more.
    """
    arts = window_articles(tables.article_knowledge(spark, data_dir), window)
    return join_articles(latest_events(spark, data_dir, window, event_columns), arts, article_columns)


def join_article_knowledge(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Deduplicated market events left-joined to their article records by URL."""
    return joined_market_news(spark, data_dir, NewsWindow(as_of, hours), event_columns=()).select(
        "country", "GlobalEventID", "SOURCEURL", "GKGRECORDID", "GKG_DATE", "SourceCommonName"
    )


JOIN_ARTICLE_KNOWLEDGE_SQL = (
    sp.JOINED_EVENTS_WITH
    + """
SELECT country, GlobalEventID, SOURCEURL, GKGRECORDID, GKG_DATE, SourceCommonName FROM joined"""
)


def article_fanout_by_url(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Per (country, URL) with two or more article records: how many and their time span."""
    j = joined_market_news(spark, data_dir, NewsWindow(as_of, hours), event_columns=())
    return (
        j.where(F.col("GKGRECORDID").isNotNull())
        .groupBy("country", "SOURCEURL")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("GKG_DATE").alias("first_record"),
            F.max("GKG_DATE").alias("last_record"),
        )
        .where(F.col("records") >= 2)
    )


ARTICLE_FANOUT_BY_URL_SQL = (
    sp.JOINED_EVENTS_WITH
    + """
SELECT country, SOURCEURL, count(*) AS records, min(GKG_DATE) AS first_record, max(GKG_DATE) AS last_record
FROM joined WHERE GKGRECORDID IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""
)


FETCH_COLUMNS = (
    "country",
    "GlobalEventID",
    "DATEADDED",
    "SOURCEURL",
    "AvgTone",
    "GoldsteinScale",
    "NumMentions",
    "GKGRECORDID",
    "GKG_DATE",
    "V2Themes",
    "V2Persons",
    "V2Locations",
)


def fetch_market_news(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    out_root: str | None = None,
) -> DataFrame:
    """Joined market news (newest event per URL plus article records), written per market and run.

    The table goes to ``<root>/market_news/<run parameters>/run=<id>/country=..``,
    a fresh folder per run, so earlier runs' tables stay readable.  Returns
    the written table.
    """
    from newspulse.session import balanced, shared_dir

    window = NewsWindow(as_of, hours)
    root = out_root or f"{shared_dir(spark)}/newspulse"
    path = f"{root}/market_news/{window.key()}/run={uuid.uuid4().hex}"
    balanced(joined_market_news(spark, data_dir, window), "country").write.mode("errorifexists").partitionBy(
        "country"
    ).parquet(path)
    return spark.read.parquet(path).select(*FETCH_COLUMNS)


FETCH_MARKET_NEWS_SQL = (
    sp.JOINED_EVENTS_WITH
    + """
SELECT country, GlobalEventID, DATEADDED, SOURCEURL, AvgTone, GoldsteinScale, NumMentions, GKGRECORDID, GKG_DATE,
       V2Themes, V2Persons, V2Locations
FROM joined"""
)
