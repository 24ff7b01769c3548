"""Text jobs: entity lists, summary sentences, labels, entity mentions and top themes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newspulse.functions.entities import clean_names, long_mentions, summary_lists
from newspulse.functions.labels import impact_label, long_details, quad_label, summary_sentence, tone_label
from newspulse.functions.timecodes import compact_day
from newspulse.operators.events import latest_per_key
from newspulse.params import DEFAULT_AS_OF, DEFAULT_HOURS, NewsWindow
from newspulse.plans import sqlparts as sp
from newspulse.plans.news import joined_market_news
from newspulse.schemas import REQUIRED_SUMMARY_COLUMNS
from newspulse.sources import tables

JOINED_KEY = ["country", "GlobalEventID", "GKGRECORDID"]


def require_columns(df: DataFrame, required=REQUIRED_SUMMARY_COLUMNS) -> DataFrame:
    """Fail, naming the first missing column, before any work is planned."""
    present = {c.lower() for c in df.columns}
    for c in required:
        if c.lower() not in present:
            raise ValueError(f"Missing required column: {c}")
    return df


def with_summary(joined: DataFrame) -> DataFrame:
    """Adds the four entity lists and the summary sentence ``combined``."""
    require_columns(joined)
    lists = summary_lists()
    out = joined.withColumns(lists)
    return out.withColumn(
        "combined",
        summary_sentence(
            F.col("DATEADDED"),
            F.col("processed_persons"),
            F.col("processed_organizations"),
            F.col("processed_locations"),
            F.col("processed_themes"),
        ),
    )


def summarised_market_news(spark: SparkSession, data_dir: str, window: NewsWindow) -> DataFrame:
    return with_summary(joined_market_news(spark, data_dir, window))


def event_entity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article record, short ordered lists of persons, organizations, locations and themes."""
    return tables.article_knowledge(spark, data_dir).select("GKGRECORDID", *[v.alias(k) for k, v in summary_lists().items()])


def _sql_names(col: str, limit: int, underscores: bool = True) -> str:
    head = "split_part(m, ',', 1)"
    name = f"replace({head}, ' ', '_')" if underscores else head
    lst = f"list_transform(string_split(coalesce({col}, ''), ';'), lambda m: {name})"
    return f"array_to_string(list_slice(list_filter({lst}, lambda x, i: list_position({lst}, x) = i), 1, {limit}), ', ')"


def _sql_locations(col: str, limit: int) -> str:
    lst = f"list_filter(list_transform(string_split(coalesce({col}, ''), ';'), lambda m: string_split(m, '#')[3]), lambda x: x IS NOT NULL)"
    return f"array_to_string(list_slice(list_filter({lst}, lambda x, i: list_position({lst}, x) = i), 1, {limit}), ', ')"


SQL_SUMMARY_LISTS = (
    _sql_names("V2Persons", 10)
    + " AS processed_persons, "
    + _sql_names("V2Organizations", 10)
    + " AS processed_organizations, "
    + _sql_locations("V2Locations", 10)
    + " AS processed_locations, "
    + _sql_names("V2Themes", 4)
    + " AS processed_themes"
)

EVENT_ENTITY_LISTS_SQL = "SELECT GKGRECORDID, " + SQL_SUMMARY_LISTS + " FROM article_knowledge"

SQL_ADDED_TEXT = (
    "strftime(make_timestamp(DATEADDED // 10000000000, DATEADDED // 100000000 % 100, DATEADDED // 1000000 % 100, "
    "DATEADDED // 10000 % 100, DATEADDED // 100 % 100, DATEADDED % 100), '%Y-%m-%d %H:%M:%S')"
)


def _sql_or(c: str, default: str) -> str:
    return f"coalesce(nullif({c}, ''), '{default}')"


SUMMARISED_CTE = (
    """,
lists AS (SELECT *, """
    + SQL_SUMMARY_LISTS
    + """ FROM joined),
summ AS (
  SELECT *, 'On ' || coalesce("""
    + SQL_ADDED_TEXT
    + """, 'an unknown date') || ', an event occurred with the following details. Involved persons: '
    || """
    + _sql_or("processed_persons", "None mentioned")
    + """ || '. Involved organizations: ' || """
    + _sql_or("processed_organizations", "None mentioned")
    + """
    || '. Locations: ' || """
    + _sql_or("processed_locations", "None mentioned")
    + """ || '. Themes associated: ' || """
    + _sql_or("processed_themes", "None mentioned")
    + """ || '.' AS combined
  FROM lists
)"""
)

SUMMARISED_WITH = sp.JOINED_EVENTS_WITH + SUMMARISED_CTE


def event_summary_text(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """The fixed one-sentence summary of each joined market event."""
    return summarised_market_news(spark, data_dir, NewsWindow(as_of, hours)).select(*JOINED_KEY, "combined")


EVENT_SUMMARY_TEXT_SQL = SUMMARISED_WITH + "\nSELECT country, GlobalEventID, GKGRECORDID, combined FROM summ"


def event_label_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tone, impact and quad-class phrases per distinct event id (one copy per id)."""
    ev = latest_per_key(tables.news_events(spark, data_dir), ["GlobalEventID"])
    return ev.select(
        "GlobalEventID",
        tone_label(F.col("AvgTone")).alias("tone_label"),
        impact_label(F.col("GoldsteinScale")).alias("impact_label"),
        quad_label(F.col("QuadClass")).alias("quad_label"),
    )


def _sql_tone(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 'an unknown tone' WHEN {c} > 5 THEN 'a very positive tone' "
        f"WHEN {c} > 0 THEN 'a somewhat positive tone' WHEN {c} = 0 THEN 'a neutral tone' "
        f"WHEN {c} > -5 THEN 'a somewhat negative tone' ELSE 'a very negative tone' END"
    )


def _sql_impact(c: str) -> str:
    return (
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 'an event with unknown impact' WHEN {c} > 7 THEN 'a highly cooperative event' "
        f"WHEN {c} > 3 THEN 'a moderately cooperative event' WHEN {c} > -3 THEN 'a neutral to slightly impactful event' "
        f"WHEN {c} > -7 THEN 'a moderately conflictual event' ELSE 'a highly conflictual event' END"
    )


def _sql_quad(c: str) -> str:
    return (
        f"CASE {c} WHEN 1 THEN 'Verbal Cooperation' WHEN 2 THEN 'Material Cooperation' "
        f"WHEN 3 THEN 'Verbal Conflict' WHEN 4 THEN 'Material Conflict' ELSE 'Unknown classification' END"
    )


EVENT_LABEL_COLUMNS_SQL = (
    """
WITH one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY GlobalEventID
      ORDER BY DATEADDED DESC, ingest_date ASC NULLS LAST,
               NumMentions DESC NULLS LAST, NumSources DESC NULLS LAST, NumArticles DESC NULLS LAST,
               AvgTone DESC NULLS LAST, GoldsteinScale DESC NULLS LAST, SQLDATE DESC NULLS LAST,
               """ + sp.COPY_TIE_BREAK_REST + """) AS rn
    FROM news_events)
  WHERE rn = 1
)
SELECT GlobalEventID, """
    + _sql_tone("AvgTone")
    + " AS tone_label, "
    + _sql_impact("GoldsteinScale")
    + " AS impact_label, "
    + _sql_quad("QuadClass")
    + " AS quad_label FROM one"
)


def event_summary_long(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """The summary sentence followed by event code, labels, actors and counts."""
    s = summarised_market_news(spark, data_dir, NewsWindow(as_of, hours))
    details = long_details(
        F.col("EventCode"),
        F.col("AvgTone"),
        F.col("GoldsteinScale"),
        F.col("QuadClass"),
        F.col("Actor1Name"),
        F.col("Actor2Name"),
        F.col("NumMentions"),
        F.col("NumSources"),
        F.col("NumArticles"),
    )
    return s.select(*JOINED_KEY, F.concat(F.col("combined"), details).alias("long_summary"))


def _sql_count(c: str) -> str:
    return f"coalesce(CAST({c} AS VARCHAR), 'unknown')"


EVENT_SUMMARY_LONG_SQL = (
    SUMMARISED_WITH
    + """
SELECT country, GlobalEventID, GKGRECORDID, combined || ' Event code: ' || """
    + _sql_or("EventCode", "Unknown")
    + " || '. Tone: ' || "
    + _sql_tone("AvgTone")
    + " || '. Impact: ' || "
    + _sql_impact("GoldsteinScale")
    + " || '. Classification: ' || "
    + _sql_quad("QuadClass")
    + " || '. Actors: ' || "
    + _sql_or("Actor1Name", "Unknown")
    + " || ' and ' || "
    + _sql_or("Actor2Name", "Unknown")
    + " || '. Mentions: ' || "
    + _sql_count("NumMentions")
    + " || ', sources: ' || "
    + _sql_count("NumSources")
    + " || ', articles: ' || "
    + _sql_count("NumArticles")
    + """ || '.' AS long_summary
FROM summ"""
)


def event_entities_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person, organization, theme and location mention as one row each."""
    arts = tables.article_knowledge(spark, data_dir)
    all_mentions = F.concat(
        long_mentions("person", F.col("V2Persons")),
        long_mentions("organization", F.col("V2Organizations")),
        long_mentions("theme", F.col("V2Themes")),
        long_mentions("location", F.col("V2Locations")),
    )
    return arts.select("GKGRECORDID", F.explode(all_mentions).alias("m")).select(
        "GKGRECORDID", "m.kind", "m.position", "m.name", "m.offset", "m.country"
    )


def _sql_kept(col: str) -> str:
    return f"list_filter(string_split(coalesce({col}, ''), ';'), lambda x: x <> '')"


EVENT_ENTITIES_LONG_SQL = (
    """
WITH lists AS (
  SELECT GKGRECORDID, 'person' AS kind, """
    + _sql_kept("V2Persons")
    + """ AS l FROM article_knowledge
  UNION ALL SELECT GKGRECORDID, 'organization', """
    + _sql_kept("V2Organizations")
    + """ FROM article_knowledge
  UNION ALL SELECT GKGRECORDID, 'theme', """
    + _sql_kept("V2Themes")
    + """ FROM article_knowledge
  UNION ALL SELECT GKGRECORDID, 'location', list_filter("""
    + _sql_kept("V2Locations")
    + """, lambda x: len(string_split(x, '#')) >= 3) FROM article_knowledge
),
items AS (SELECT GKGRECORDID, kind, unnest(l) AS m, unnest(generate_series(1, len(l))) AS position FROM lists)
SELECT GKGRECORDID, kind, CAST(position AS INTEGER) AS position,
  CASE WHEN kind = 'location' THEN string_split(m, '#')[2] ELSE split_part(m, ',', 1) END AS name,
  TRY_CAST(CASE WHEN kind = 'location' THEN string_split(m, '#')[9] ELSE string_split(m, ',')[2] END AS BIGINT) AS "offset",
  CASE WHEN kind = 'location' THEN string_split(m, '#')[3] ELSE NULL END AS country
FROM items"""
)

TOP_THEME_LIMIT = 10


def top_themes_by_country_day(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    limit: int = TOP_THEME_LIMIT,
) -> DataFrame:
    """The most frequent article themes per market country and day.

    Themes are counted once per joined row, aggregated partially before the
    shuffle, and the per-group limit is applied with a ranked window.
    """
    j = joined_market_news(spark, data_dir, NewsWindow(as_of, hours), event_columns=()).where(F.col("GKGRECORDID").isNotNull())
    themed = j.select(
        "country",
        compact_day(F.col("DATEADDED")).alias("day"),
        F.explode(F.array_distinct(clean_names(F.col("V2Themes")))).alias("theme"),
    )
    counts = themed.groupBy("country", "day", "theme").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("country", "day").orderBy(F.col("count").desc(), F.col("theme").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= limit)
        .select("country", "day", "rank", "theme", "count")
    )


TOP_THEMES_BY_COUNTRY_DAY_SQL = (
    sp.JOINED_EVENTS_WITH
    + """,
t AS (
  SELECT country, make_date(CAST(DATEADDED // 10000000000 AS INTEGER), CAST(DATEADDED // 100000000 % 100 AS INTEGER),
                            CAST(DATEADDED // 1000000 % 100 AS INTEGER)) AS day,
         list_distinct(list_filter(list_transform(string_split(coalesce(V2Themes, ''), ';'), lambda m: split_part(m, ',', 1)),
                                   lambda x: x <> '')) AS th
  FROM joined WHERE GKGRECORDID IS NOT NULL
),
c AS (SELECT country, day, theme, count(*) AS count FROM (SELECT country, day, unnest(th) AS theme FROM t) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY country, day ORDER BY count DESC, theme ASC) AS rank FROM c)
SELECT country, day, CAST(rank AS INTEGER) AS rank, theme, count FROM r WHERE rank <= 10"""
)
