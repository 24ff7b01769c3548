"""News-event operators: window, country match, newest per URL, article join.

At scale the event table is the big one.  The order of work is chosen so
that it is read once, pruned at the scan (``ingest_date`` partition bound and
the compact-time bound are both pushed filters), matched to markets through a
broadcast of the bounded country list, and only then shuffled -- once -- on
``(country, SOURCEURL)`` for deduplication.  The ``row_number() == 1`` filter
lets Spark insert a partial per-partition group limit before that shuffle, so
a hot URL (live coverage pages carry a large share of all rows) sends at most
one row per map task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newspulse.functions.timecodes import compact_hour
from newspulse.operators.joins import bounded_broadcast
from newspulse.params import NewsWindow
from newspulse.schemas import GEO_COLUMNS


# Value columns that order copies of one event that differ (re-loads with edits).
COPY_TIE_BREAK = (
    "NumMentions",
    "NumSources",
    "NumArticles",
    "AvgTone",
    "GoldsteinScale",
    "SQLDATE",
    "QuadClass",
    "IsRootEvent",
    "EventCode",
    "EventBaseCode",
    "EventRootCode",
    "Actor1Name",
    "Actor2Name",
    "Actor1Geo_CountryCode",
    "Actor2Geo_CountryCode",
    "ActionGeo_CountryCode",
)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so means and comparisons skip it."""
    return F.nanvl(c, F.lit(None).cast("double"))


def in_window(time_col: str, window: NewsWindow, partition_col: str = "ingest_date") -> Column:
    """Exact bound on the compact time code plus the coarse partition bound."""
    return (F.col(time_col) >= F.lit(window.cutoff_code)) & (
        F.col(partition_col) >= F.lit(window.partition_floor)
    )


def market_countries(market_map: DataFrame) -> DataFrame:
    """Distinct non-empty countries of the market map."""
    return (
        market_map.select("country")
        .where(F.col("country").isNotNull() & (F.col("country") != ""))
        .distinct()
    )


def market_pairs(market_map: DataFrame) -> DataFrame:
    """Distinct (country, symbol) markets; repeated map rows count once."""
    return market_map.select("country", "symbol").dropna().distinct()


def match_countries(
    events: DataFrame, countries: DataFrame, geo_columns: Sequence[str] = GEO_COLUMNS
) -> DataFrame:
    """One row per (event row, market country it mentions).

    An event matches a country when any geo code equals it exactly; NULL and
    "" never match.  The codes are exploded (at most three per row, a narrow
    operation) and equi-joined to the broadcast country list, so the big side
    is never shuffled here.
    """
    codes = F.array_distinct(
        F.filter(F.array(*[F.col(c) for c in geo_columns]), lambda c: c.isNotNull() & (c != ""))
    )
    exploded = events.withColumn("country", F.explode(codes))
    return exploded.join(bounded_broadcast(countries), "country", "inner")


def latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Newest event per key: largest DATEADDED, then largest GlobalEventID.

    Remaining ties are copies of one event.  The earliest load wins, then
    the larger values of the copy columns present, so reruns always pick the
    same copy.  Only columns present take part: callers prune first, so the
    scan reads just what the job outputs.  NULL keys form one group.
    """
    present = set(df.columns)
    w = Window.partitionBy(*keys).orderBy(
        F.col("DATEADDED").desc(),
        F.col("GlobalEventID").desc(),
        F.col("ingest_date").asc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in COPY_TIE_BREAK if c in present],
    )
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


EVENT_KEY_COLUMNS = ("GlobalEventID", "DATEADDED", "SOURCEURL", "ingest_date", *GEO_COLUMNS)


def market_events(
    events: DataFrame, market_map: DataFrame, window: NewsWindow, columns: Sequence[str] | None = None
) -> DataFrame:
    """Window events that mention each market country (before deduplication).

    ``columns`` limits the event columns carried (keys are always kept).
    """
    if columns is not None:
        events = events.select(*dict.fromkeys([*EVENT_KEY_COLUMNS, *columns]))
    return match_countries(events.where(in_window("DATEADDED", window)), market_countries(market_map))


def latest_market_events(
    events: DataFrame, market_map: DataFrame, window: NewsWindow, columns: Sequence[str] | None = None
) -> DataFrame:
    """Newest window event per (country, SOURCEURL); the country filter comes first."""
    return latest_per_key(market_events(events, market_map, window, columns), ["country", "SOURCEURL"])


def window_articles(articles: DataFrame, window: NewsWindow) -> DataFrame:
    """Article records inside the window, by their own DATE and load partition."""
    return articles.where(in_window("DATE", window) & F.col("DocumentIdentifier").isNotNull())


# A URL with more article records than this is a hot key: its records are
# spread over ``HOT_URL_SALTS`` buckets (63 at most) instead of landing in one task.
HOT_URL_RECORDS = 50_000
HOT_URL_SALTS = 32


def join_articles(
    events: DataFrame,
    articles: DataFrame,
    article_columns: Sequence[str],
    hot_records: int = HOT_URL_RECORDS,
    salts: int = HOT_URL_SALTS,
) -> DataFrame:
    """Left join on URL: unmatched events keep one row, k records give k rows.

    ``DATE`` is renamed ``GKG_DATE`` so it cannot collide with other time
    columns (Spark resolves names case-blind).  A live-coverage URL can carry
    a large share of all records, and in a left join adaptive execution can
    only split the event side.  So the records of hot URLs (more than
    ``hot_records``, found by a partial aggregation) are spread over ``salts``
    buckets, and their few event rows are copied to each bucket that has
    records.  All other rows keep bucket 0, so both tables are joined once.  The
    list of hot URLs is bounded by records / ``hot_records`` and is broadcast.
    """
    right = articles.select(
        F.col("DocumentIdentifier").alias("_doc"),
        *[
            F.col(c).alias("GKG_DATE") if c == "DATE" else F.col(c)
            for c in article_columns
            if c != "DocumentIdentifier"
        ],
    )
    salt = F.pmod(F.xxhash64("GKGRECORDID"), F.lit(salts)).cast("int")
    bit = lambda of: F.call_function("shiftleft", F.lit(1).cast("long"), of)
    hot = (
        right.groupBy("_doc")
        .agg(F.count(F.lit(1)).alias("_records"), F.bit_or(bit(salt)).alias("_used"))
        .where(F.col("_records") > F.lit(hot_records))
        .select(F.col("_doc").alias("_hot"), "_used")
    )
    hot = bounded_broadcast(hot)
    used = F.filter(F.sequence(F.lit(0), F.lit(salts - 1)), lambda b: F.col("_used").bitwiseAND(bit(b)) != 0)
    left = (
        events.join(hot, events["SOURCEURL"] == hot["_hot"], "left")
        .withColumn("_bucket", F.explode(F.when(F.col("_hot").isNull(), F.array(F.lit(0))).otherwise(used)))
        .drop("_hot", "_used")
    )
    right = (
        right.join(hot, right["_doc"] == hot["_hot"], "left")
        .withColumn("_salt", F.when(F.col("_hot").isNull(), 0).otherwise(salt))
        .drop("_hot", "_used")
    )
    same = (left["SOURCEURL"] == right["_doc"]) & (left["_bucket"] == right["_salt"])
    return left.join(right, same, "left").drop("_doc", "_bucket", "_salt")


def hourly_rollup(df: DataFrame, keys: Sequence[str] = ("country",), time_col: str = "DATEADDED") -> DataFrame:
    """One row per key and hour with news; means skip NULL and NaN, empty sums are 0.

    The aggregation is partial on each map task, so hot hours are combined
    before the shuffle.
    """
    zero = F.lit(0).cast("long")
    return df.groupBy(*keys, compact_hour(F.col(time_col)).alias("hour")).agg(
        F.avg(nan_to_null(F.col("GoldsteinScale"))).alias("avg_goldstein"),
        F.avg(nan_to_null(F.col("AvgTone"))).alias("avg_tone"),
        F.coalesce(F.sum("NumMentions"), zero).alias("total_mentions"),
        F.coalesce(F.sum("NumSources"), zero).alias("total_sources"),
        F.coalesce(F.sum("NumArticles"), zero).alias("total_articles"),
        F.count(F.lit(1)).alias("event_count"),
    )
