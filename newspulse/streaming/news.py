"""Streaming news jobs: hourly rollup, newest event per URL, enrichment.

Sources are folders of event files (``news_events`` rows, partitioned by
``ingest_date``).  Each job keeps its progress and state in a checkpoint
folder, so a stopped job restarts where it stopped; every sink write is an
idempotent partition replacement, so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from newspulse.functions.timecodes import compact_hour
from newspulse.operators.events import COPY_TIE_BREAK, in_window, match_countries, nan_to_null
from newspulse.params import NewsWindow
from newspulse.schemas import GEO_COLUMNS, NEWS_EVENTS
from newspulse.session import written
from newspulse.streaming.tables import read_table, upsert_partitions

HOURLY_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("hour", TimestampNTZType()),
        StructField("event_count", LongType()),
        StructField("total_mentions", LongType()),
        StructField("avg_tone", DoubleType()),
        StructField("day", DateType()),
    ]
)

LATEST_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("SOURCEURL", StringType()),
        StructField("GlobalEventID", LongType()),
        StructField("DATEADDED", LongType()),
        StructField("ingest_date", DateType()),
        StructField("url_bucket", LongType()),
    ]
)

# Buckets of the newest-per-URL table: an upsert rewrites only the buckets it touches.
URL_BUCKETS = 64


# A micro-batch takes about this much of the files that wait, or this share of all
# that has landed if that is more.  Every batch rewrites stored partitions, which
# grow with the stream, so batches have to grow too.
BATCH_BYTES = 256 * 1024 * 1024
BATCH_SHARE = 4

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_bytes(spark: SparkSession, source_dir: str) -> int:
    """The size of a micro-batch for a landing folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    landed = sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(path) or [])
    return max(BATCH_BYTES, landed // BATCH_SHARE)


def event_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """News event files as a stream, oldest files first; ``files_per_batch`` bounds a batch by files, not by size."""
    stream = spark.readStream.schema(NEWS_EVENTS)
    if files_per_batch:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    else:
        stream = stream.option("maxBytesPerTrigger", batch_bytes(spark, source_dir))
    return stream.parquet(source_dir)


def run_available(writer, checkpoint_dir: str) -> None:
    """Process all data that has arrived, from where the last run stopped.

    State grows with the events ever seen, so a new stream keeps it in RocksDB, not on
    the executors' heap, unless the session names another provider.  A stream
    that goes on keeps the provider that it began with.
    """
    conf = SparkSession.active().conf
    chosen = STATE_PROVIDER in conf.getAll
    if not chosen:
        conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        q = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    finally:
        if not chosen:
            conf.unset(STATE_PROVIDER)
    q.awaitTermination()


def hourly_counts(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Per country and hour: distinct events, summed mentions, mean tone (stream or batch).

    Repeated event ids count once in each country they match: the stream keeps
    the first matching copy it sees (a state store keyed by country and event
    id), and the aggregation state per (country, hour) lets late rows update
    their own hour.
    """
    return _hour_sums(match_countries(events, countries).dropDuplicates(["country", "GlobalEventID"]))


def _hour_sums(matched: DataFrame) -> DataFrame:
    return matched.groupBy("country", compact_hour(F.col("DATEADDED")).alias("hour")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.coalesce(F.sum("NumMentions"), F.lit(0).cast("long")).alias("total_mentions"),
        F.avg(nan_to_null(F.col("AvgTone"))).alias("avg_tone"),
    )


def _replace_hours(stored: DataFrame, change: DataFrame) -> DataFrame:
    keep = stored.join(change.select("country", "hour"), ["country", "hour"], "left_anti")
    return keep.unionByName(change)


def _hours_with_events(spark: SparkSession, target_dir: str) -> DataFrame:
    """The stored rollup; hours that have lost all their events are kept with a count of 0."""
    return read_table(spark, target_dir, HOURLY_SCHEMA).where("event_count > 0")


def run_hourly_rollup(
    spark: SparkSession, source_dir: str, countries: DataFrame, target_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Keep ``target_dir`` (partitioned by day) equal to the rollup of all landed events."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        change = batch.withColumn("day", F.to_date("hour"))
        upsert_partitions(spark, target_dir, HOURLY_SCHEMA, change, ["day"], _replace_hours)

    stream = hourly_counts(event_stream(spark, source_dir), countries)
    run_available(stream.writeStream.outputMode("update").foreachBatch(merge), checkpoint_dir)
    return _hours_with_events(spark, target_dir)


def _newest_first():
    return [
        F.col("DATEADDED").desc(),
        F.col("GlobalEventID").desc(),
        F.col("ingest_date").asc_nulls_last(),
    ]


def _keep_newest(stored: DataFrame, change: DataFrame) -> DataFrame:
    both = stored.unionByName(change)
    w = Window.partitionBy("country", "SOURCEURL").orderBy(*_newest_first())
    return both.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def run_latest_per_url(
    spark: SparkSession, source_dir: str, countries: DataFrame, target_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Upsert the newest event per (country, SOURCEURL) from each micro-batch into ``target_dir``.

    An older event arriving later never replaces a newer one; replays and
    repeated rows change nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        m = match_countries(batch, countries)
        w = Window.partitionBy("country", "SOURCEURL").orderBy(
            *_newest_first(), *[F.col(c).desc_nulls_last() for c in COPY_TIE_BREAK]
        )
        best = (
            m.withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") == 1)
            .select("country", "SOURCEURL", "GlobalEventID", "DATEADDED", "ingest_date")
            .withColumn("url_bucket", F.pmod(F.xxhash64("SOURCEURL"), F.lit(URL_BUCKETS)))
        )
        upsert_partitions(spark, target_dir, LATEST_SCHEMA, best, ["country", "url_bucket"], _keep_newest)

    run_available(event_stream(spark, source_dir).writeStream.foreachBatch(merge), checkpoint_dir)
    return read_table(spark, target_dir, LATEST_SCHEMA)


def backfill_hours(
    spark: SparkSession,
    events: DataFrame,
    countries: DataFrame,
    target_dir: str,
    first_day,
    last_day,
) -> DataFrame:
    """Recompute the hours touched by rows loaded in ``[first_day, last_day]`` from all rows.

    Only those hours are replaced, and an hour without events goes; running it
    twice gives the same table.  Only events with a copy in an affected hour
    are sorted to find their first copy.
    """
    used = ["GlobalEventID", "DATEADDED", "ingest_date", *GEO_COLUMNS, *COPY_TIE_BREAK]
    matched = match_countries(events.select(*dict.fromkeys(used)), countries).withColumn("hour", compact_hour(F.col("DATEADDED")))
    loaded = matched.where(F.col("ingest_date").between(F.lit(first_day), F.lit(last_day)))
    affected = loaded.select("country", "hour").distinct().checkpoint()
    ids = matched.join(affected, ["country", "hour"], "left_semi").select("country", "GlobalEventID").distinct()
    w = Window.partitionBy("country", "GlobalEventID").orderBy(
        F.col("ingest_date").asc_nulls_last(), *[F.col(c).desc_nulls_last() for c in COPY_TIE_BREAK]
    )
    copies = matched.join(ids, ["country", "GlobalEventID"], "left_semi").drop("hour")
    first_copy = copies.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    change = (
        affected.join(_hour_sums(first_copy), ["country", "hour"], "left")
        .fillna(0, ["event_count", "total_mentions"])
        .withColumn("day", F.to_date("hour"))
    )
    upsert_partitions(spark, target_dir, HOURLY_SCHEMA, change, ["day"], _replace_hours)
    return _hours_with_events(spark, target_dir)


def merge_hours(spark: SparkSession, target_dir: str, source: DataFrame, schema: StructType) -> DataFrame:
    """Update stored hours that ``source`` has and insert new ones, in one write job."""
    change = source.withColumn("day", F.to_date("hour"))
    upsert_partitions(spark, target_dir, schema, change, ["day"], _replace_hours)
    return read_table(spark, target_dir, schema)


def run_enrich_stream(
    spark: SparkSession,
    source_dir: str,
    market_map: DataFrame,
    articles: DataFrame,
    store,
    target_dir: str,
    checkpoint_dir: str,
    window: NewsWindow | None = None,
) -> DataFrame:
    """Enrich and embed market news per micro-batch; each new text is embedded once.

    Of a batch's events with one country and URL only the newest is enriched.
    Rows are written per batch into ``target_dir`` partitioned by country and
    batch, so a replayed batch overwrites its own output.
    """
    from newspulse.operators.events import join_articles, latest_per_key, market_countries, window_articles
    from newspulse.plans.embeddings import by_country, enrich_packed, summarised
    from newspulse.plans.news import ARTICLE_JOIN_COLUMNS

    win = window or NewsWindow()
    arts = window_articles(articles, win)
    countries = market_countries(market_map)

    def process(batch: DataFrame, batch_id: int) -> None:
        m = latest_per_key(match_countries(batch.where(in_window("DATEADDED", win)), countries), ["country", "SOURCEURL"])
        rows = written(summarised(join_articles(m, arts, ARTICLE_JOIN_COLUMNS)), "summaries")
        (
            by_country(enrich_packed(rows, store))
            .withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch", "country")
            .parquet(target_dir)
        )

    run_available(event_stream(spark, source_dir).writeStream.foreachBatch(process), checkpoint_dir)
    return spark.read.parquet(target_dir)
