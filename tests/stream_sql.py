"""Batch statement of the streamed hourly rollup, over the whole event table."""

STREAM_HOURLY_SQL = """
WITH countries AS (SELECT DISTINCT country FROM market_map WHERE country IS NOT NULL AND country <> ''),
matched AS (
  SELECT c.country, e.* FROM news_events e JOIN countries c
    ON c.country IN (e.Actor1Geo_CountryCode, e.Actor2Geo_CountryCode, e.ActionGeo_CountryCode)
),
m AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY country, GlobalEventID ORDER BY ingest_date) AS rn FROM matched) WHERE rn = 1
)
SELECT country, make_timestamp(DATEADDED // 10000000000, DATEADDED // 100000000 % 100, DATEADDED // 1000000 % 100,
                               DATEADDED // 10000 % 100, 0, 0.0) AS hour,
  count(*) AS event_count, CAST(coalesce(sum(NumMentions), 0) AS BIGINT) AS total_mentions,
  avg(CASE WHEN isnan(AvgTone) THEN NULL ELSE AvgTone END) AS avg_tone
FROM m GROUP BY 1, 2"""
