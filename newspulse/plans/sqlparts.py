"""Shared fragments of the reference SQL (DuckDB dialect, default run window).

Default window: as_of 2024-04-01 00:00:00 and 2160 hours, so the compact-time
bound is 20240102000000 and the load partition bound 2024-01-01.
"""

# Ordering of event copies beyond the numeric columns (see COPY_TIE_BREAK).
COPY_TIE_BREAK_REST = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (
        "QuadClass", "IsRootEvent", "EventCode", "EventBaseCode", "EventRootCode", "Actor1Name", "Actor2Name",
        "Actor1Geo_CountryCode", "Actor2Geo_CountryCode", "ActionGeo_CountryCode",
    )
)

MARKET_COUNTRIES_CTE = """
countries AS (
  SELECT DISTINCT country FROM market_map WHERE country IS NOT NULL AND country <> ''
)"""

MATCHED_WINDOW_EVENTS_CTE = """
matched AS (
  SELECT c.country, e.*
  FROM news_events e
  JOIN countries c
    ON c.country IN (e.Actor1Geo_CountryCode, e.Actor2Geo_CountryCode, e.ActionGeo_CountryCode)
  WHERE e.DATEADDED >= 20240102000000 AND e.ingest_date >= DATE '2024-01-01'
)"""

LATEST_PER_URL_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY country, SOURCEURL
      ORDER BY DATEADDED DESC, GlobalEventID DESC, ingest_date ASC NULLS LAST,
               NumMentions DESC NULLS LAST, NumSources DESC NULLS LAST, NumArticles DESC NULLS LAST,
               AvgTone DESC NULLS LAST, GoldsteinScale DESC NULLS LAST, SQLDATE DESC NULLS LAST,
               """ + COPY_TIE_BREAK_REST + """) AS rn
    FROM matched)
  WHERE rn = 1
)"""

LATEST_EVENTS_WITH = "WITH " + ",".join([MARKET_COUNTRIES_CTE, MATCHED_WINDOW_EVENTS_CTE, LATEST_PER_URL_CTE])

# Compact time code floored to the hour, as a naive timestamp.
DATEADDED_HOUR = (
    "make_timestamp(DATEADDED // 10000000000, DATEADDED // 100000000 % 100, "
    "DATEADDED // 1000000 % 100, DATEADDED // 10000 % 100, 0, 0.0)"
)

WINDOW_ARTICLES_CTE = """
arts AS (
  SELECT * FROM article_knowledge
  WHERE DATE >= 20240102000000 AND ingest_date >= DATE '2024-01-01'
    AND DocumentIdentifier IS NOT NULL
)"""

JOINED_CTE = """
joined AS (
  SELECT l.*, a.GKGRECORDID, a.DATE AS GKG_DATE, a.SourceCommonName,
         a.V2Themes, a.V2Persons, a.V2Organizations, a.V2Locations
  FROM latest l LEFT JOIN arts a ON l.SOURCEURL = a.DocumentIdentifier
)"""

JOINED_EVENTS_WITH = LATEST_EVENTS_WITH + "," + WINDOW_ARTICLES_CTE + "," + JOINED_CTE

MARKET_PAIRS_CTE = """
pairs AS (
  SELECT DISTINCT country, symbol FROM market_map WHERE country IS NOT NULL AND symbol IS NOT NULL
)"""

# Bars with their UTC hour and UTC wall time, exact repeats removed.
DISTINCT_BARS_CTE = """
bars AS (
  SELECT DISTINCT symbol, Datetime, Open, High, Low, Close, Volume,
         date_trunc('hour', Datetime AT TIME ZONE 'UTC') AS hour,
         Datetime AT TIME ZONE 'UTC' AS bar_time
  FROM price_bars
)"""

# The same without times at which a symbol has bars that differ.
CLEAN_BARS_CTE = DISTINCT_BARS_CTE.replace("bars AS (", "all_bars AS (") + """,
bars AS (
  SELECT * FROM all_bars QUALIFY count(*) OVER (PARTITION BY symbol, Datetime) = 1
)"""

NULLIF_NAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


# Copy columns in tie-break order (see COPY_TIE_BREAK in the event operators).
COPY_ORDER = (
    "NumMentions", "NumSources", "NumArticles", "AvgTone", "GoldsteinScale", "SQLDATE", "QuadClass", "IsRootEvent",
    "EventCode", "EventBaseCode", "EventRootCode", "Actor1Name", "Actor2Name", "Actor1Geo_CountryCode",
    "Actor2Geo_CountryCode", "ActionGeo_CountryCode",
)


def latest_events_with(columns) -> str:
    """WITH clause up to ``latest`` when only ``columns`` of the copies break ties."""
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in COPY_ORDER if c in columns)
    latest = f"""
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY country, SOURCEURL
      ORDER BY DATEADDED DESC, GlobalEventID DESC, ingest_date ASC NULLS LAST{", " + ties if ties else ""}) AS rn
    FROM matched)
  WHERE rn = 1
)"""
    return "WITH " + ",".join([MARKET_COUNTRIES_CTE, MATCHED_WINDOW_EVENTS_CTE, latest])
