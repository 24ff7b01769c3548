"""Refresh of the cached joined and enriched market news."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampNTZType

from newspulse.operators.events import market_countries
from newspulse.params import DEFAULT_AS_OF, DEFAULT_HOURS, NewsWindow
from newspulse.plans.embeddings import by_country, default_store, enrich_packed, summarised
from newspulse.plans.news import joined_market_news
from newspulse.session import stable_dir
from newspulse.sources import tables
from newspulse.sources.cache import StageCache

STATUS_SCHEMA = StructType(
    [
        StructField("stage", StringType(), False),
        StructField("country", StringType(), False),
        StructField("reused", BooleanType(), False),
        StructField("action", StringType(), False),
        StructField("written_at", TimestampNTZType(), True),
    ]
)


def refresh_news_caches(
    spark: SparkSession,
    data_dir: str,
    now: datetime | None = None,
    use_cache: bool = True,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    cache_root: str | None = None,
) -> DataFrame:
    """Reuse fresh stored stages per country; recompute and store the rest.

    The enriched stage is checked first: when it is fresh, the joined stage
    is not consulted ('skipped').  Otherwise a fresh joined stage feeds the
    enrichment, or both are recomputed.  Stale countries are recomputed
    together in one job per stage.  With ``use_cache`` off nothing is read.
    Returns one status row per (stage, country).
    """
    now = now or datetime.now(timezone.utc).replace(tzinfo=None)
    window = NewsWindow(as_of, hours)
    cache = StageCache(spark, cache_root or f"{stable_dir(spark)}/cache")
    countries = sorted(r["country"] for r in market_countries(tables.market_map(spark, data_dir)).collect())
    key = f"{data_dir.rstrip('/')}|{window.key()}"
    enriched_hit = cache.fresh("enriched", key, countries, now) if use_cache else {}
    need_enrich = [c for c in countries if c not in enriched_hit]
    joined_hit = cache.fresh("joined", key, need_enrich, now) if use_cache else {}
    need_join = [c for c in need_enrich if c not in joined_hit]

    status = []
    for c in countries:
        if c in enriched_hit:
            status += [("enriched", c, True, "reused", enriched_hit[c][0]), ("joined", c, False, "skipped", None)]
    joined_parts = []
    if need_join:
        fresh_join = joined_market_news(spark, data_dir, window).where(F.col("country").isin(need_join))
        path = cache.write("joined", key, fresh_join, need_join, now)
        joined_parts.append(cache.read(path, need_join))
        status += [("joined", c, False, "recomputed", now) for c in need_join]
    for path in sorted({p for _, p in joined_hit.values()}):
        cs = [c for c, (_, p) in joined_hit.items() if p == path]
        joined_parts.append(cache.read(path, cs))
        status += [("joined", c, True, "reused", joined_hit[c][0]) for c in cs]
    if need_enrich:
        joined = joined_parts[0]
        for part in joined_parts[1:]:
            joined = joined.unionByName(part, allowMissingColumns=True)
        enriched = by_country(enrich_packed(summarised(joined), default_store(spark)))
        cache.write("enriched", key, enriched, need_enrich, now)
        status += [("enriched", c, False, "recomputed", now) for c in need_enrich]
    return spark.createDataFrame(status, STATUS_SCHEMA)
