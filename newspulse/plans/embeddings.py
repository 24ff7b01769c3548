"""Embedding jobs: embed summary texts once, store them, attach them, enrich market news."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newspulse.operators.embeddings import (
    DEFAULT_MODEL,
    EMBED_SCHEMA,
    PACKED_SCHEMA,
    Embedder,
    HashingEmbedder,
    RequestBudget,
    RetryPolicy,
    embed_packed,
    text_hash,
    unpacked,
)
from newspulse.params import DEFAULT_AS_OF, DEFAULT_HOURS, NewsWindow
from newspulse.plans.text import JOINED_KEY, summarised_market_news, with_summary
from newspulse.session import run_dir, stable_dir, written
from newspulse.sources.embedding_store import EmbeddingStore


def default_store(spark: SparkSession) -> EmbeddingStore:
    """The session's persistent store, so a later run resumes where an earlier one stopped."""
    return EmbeddingStore(spark, f"{stable_dir(spark)}/embedding_store")


# Vectors are stored after about this many texts, but in no more commits than this:
# each commit is compared with all that the store holds.
TEXTS_PER_COMMIT = 50_000
COMMITS = 16


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def pending_texts(texts: DataFrame, store_keys: DataFrame, model: str, text_col: str = "combined") -> DataFrame:
    """Distinct non-empty texts whose hash is not stored under ``model``."""
    t = (
        texts.select(text_col)
        .where(F.col(text_col).isNotNull() & (F.col(text_col) != ""))
        .distinct()
        .withColumn("text_hash", text_hash(F.col(text_col)))
    )
    have = store_keys.where(F.col("model") == F.lit(model)).select("text_hash")
    return t.join(have, "text_hash", "left_anti").select("text_hash", text_col)


def embed_pending(
    texts: DataFrame,
    store: EmbeddingStore,
    embedder: Embedder | None = None,
    policy: RetryPolicy | None = None,
    now: datetime | None = None,
    texts_per_commit: int = TEXTS_PER_COMMIT,
    budget: RequestBudget | None = None,
) -> DataFrame:
    """Embed the texts not yet stored and commit the successful vectors.

    Texts are dealt by hash into parts of about ``texts_per_commit``, ``COMMITS``
    parts at most, and each part's vectors are stored before the next part starts,
    so a run that is stopped loses one part at most.  Texts are written in
    ``COMMITS`` folders first, and each part reads its own ones only.  Returns this run's results (text_hash,
    model, status, attempts, embedding), which are written before the commit:
    a second use of them never repeats provider calls.
    """
    emb = embedder or HashingEmbedder()
    path = run_dir(store.spark, "embedding_results")
    pend = pending_texts(texts, store.keys(emb.model), emb.model).withColumn("bucket", F.pmod(F.xxhash64("text_hash"), F.lit(COMMITS)).cast("int"))
    pend.write.partitionBy("bucket").parquet(f"{path}/pending")
    pend = store.spark.read.schema("text_hash string, combined string, bucket int").parquet(f"{path}/pending")
    parts = min(pend.count() // texts_per_commit + 1, COMMITS)
    read = store.spark.read.schema(PACKED_SCHEMA)
    for part in range(parts):
        # Texts are small and their work is not: each core gets a share, whatever the size of the files.
        some = pend.where(F.col("bucket") % parts == part).repartition(store.spark.sparkContext.defaultParallelism, "text_hash")
        embed_packed(some, emb, policy, budget=budget).write.parquet(f"{path}/{part}")
        store.append(read.parquet(f"{path}/{part}").where(F.col("status") == "ok"), now or _now())
    return unpacked(read.parquet(*(f"{path}/{part}" for part in range(parts)))).select(*EMBED_SCHEMA.fieldNames())


def summary_texts(spark: SparkSession, data_dir: str, window: NewsWindow) -> DataFrame:
    return summarised_market_news(spark, data_dir, window)


def embed_summaries(
    spark: SparkSession,
    data_dir: str,
    model: str = DEFAULT_MODEL,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    store: EmbeddingStore | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Every distinct summary text embedded once per model, with a status.

    Texts already stored report 'ok' with their stored vector; the rest are
    embedded now.  An empty text reports 'empty' with no vector.
    """
    store = store or default_store(spark)
    emb = embedder or HashingEmbedder(model=model)
    texts = summary_texts(spark, data_dir, NewsWindow(as_of, hours))
    fresh = embed_pending(texts, store, emb)
    hashes = texts.select(text_hash(F.col("combined")).alias("text_hash")).distinct()
    stored = (
        store.read(emb.model)
        .join(hashes, "text_hash", "left_semi")
        .join(fresh.select("text_hash"), "text_hash", "left_anti")
        .select("text_hash", "model", F.lit("ok").alias("status"), "embedding")
    )
    empty = (
        texts.where(F.col("combined").isNull() | (F.col("combined") == ""))
        .select(text_hash(F.coalesce(F.col("combined"), F.lit(""))).alias("text_hash"))
        .distinct()
        .select("text_hash", F.lit(emb.model).alias("model"), F.lit("empty").alias("status"), F.lit(None).cast("array<float>").alias("embedding"))
    )
    return fresh.select("text_hash", "model", "status", "embedding").unionByName(stored).unionByName(empty)


def attach_vectors(rows: DataFrame, store: EmbeddingStore, model: str, text_col: str = "combined") -> DataFrame:
    """Left-join stored vectors by the hash of each row's text; missing ones stay NULL."""
    return unpacked(attach_packed(rows, store, model, text_col))


def attach_packed(rows: DataFrame, store: EmbeddingStore, model: str, text_col: str = "combined") -> DataFrame:
    """:func:`attach_vectors` before the vectors are made whole, for rows that are moved again."""
    vecs = store.read_packed(model).select("text_hash", "embedding", "sparse")
    return rows.withColumn("text_hash", text_hash(F.col(text_col))).join(vecs, "text_hash", "left")


def attach_embeddings(
    spark: SparkSession,
    data_dir: str,
    model: str = DEFAULT_MODEL,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    store: EmbeddingStore | None = None,
) -> DataFrame:
    """Stored vectors attached to each summarised market event (after embedding pending texts)."""
    store = store or default_store(spark)
    rows = written(summary_texts(spark, data_dir, NewsWindow(as_of, hours)).select(*JOINED_KEY, "combined"), "summaries")
    embed_pending(rows, store, HashingEmbedder(model=model))
    return attach_vectors(rows, store, model).select(*JOINED_KEY, "text_hash", "embedding")


ENRICHED_COLUMNS = (
    "country",
    "GlobalEventID",
    "GKGRECORDID",
    "processed_persons",
    "processed_organizations",
    "processed_locations",
    "processed_themes",
    "combined",
    "embedding",
)


def enrich(
    joined: DataFrame,
    store: EmbeddingStore,
    embedder: Embedder | None = None,
    policy: RetryPolicy | None = None,
) -> DataFrame:
    """Entity lists, summary and embedding for joined market news rows (resumable)."""
    return unpacked(enrich_packed(written(summarised(joined), "summaries"), store, embedder, policy)).select(*ENRICHED_COLUMNS)


def summarised(joined: DataFrame) -> DataFrame:
    """The enriched columns of joined market news, but for the vector."""
    return with_summary(joined).select(*(c for c in ENRICHED_COLUMNS if c != "embedding"))


def by_country(enriched: DataFrame) -> DataFrame:
    """Rows of :func:`enrich_packed` in order for a write by country, without another shuffle.

    Vectors are made whole last, so that the rows that are sorted are small.
    """
    # A column that may be NULL would be sorted again by the writer, with whole vectors.
    rows = enriched.withColumn("country", F.coalesce("country", F.lit("")))
    return unpacked(rows.sortWithinPartitions("country")).select(*ENRICHED_COLUMNS)


def enrich_packed(
    rows: DataFrame,
    store: EmbeddingStore,
    embedder: Embedder | None = None,
    policy: RetryPolicy | None = None,
) -> DataFrame:
    """:func:`summarised` rows, which are read twice, with their vectors before these are made whole."""
    emb = embedder or HashingEmbedder()
    embed_pending(rows, store, emb, policy)
    return attach_packed(rows, store, emb.model)


def enrich_market_news(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    store: EmbeddingStore | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Enriched market news written per run; a rerun embeds only texts not yet stored."""
    from newspulse.plans.news import joined_market_news

    window = NewsWindow(as_of, hours)
    store = store or default_store(spark)
    out = enrich(joined_market_news(spark, data_dir, window), store)
    path = out_dir or run_dir(spark, "enriched")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
