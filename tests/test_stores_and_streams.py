"""Embedding store, stage cache, retry policy, ingest quarantine and streaming restart."""

import hashlib
import os
import shutil
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from newspulse.operators.embeddings import HashingEmbedder, RateLimitError, RetryPolicy, embed_one, embed_texts
from newspulse.sources.cache import StageCache
from newspulse.sources.embedding_store import EmbeddingStore


class Flaky(HashingEmbedder):
    """Provider that is rate limited a fixed number of times (made up for the test)."""

    def __init__(self, failures):
        super().__init__()
        self.failures = failures
        self.calls = 0

    def embed(self, text):
        self.calls += 1
        if self.calls <= self.failures:
            raise RateLimitError("slow down")
        return super().embed(text)


def test_retry_policy():
    waits = []
    policy = RetryPolicy(sleep=waits.append)
    status, attempts, vec = embed_one(Flaky(4), "some text", policy)
    assert (status, attempts) == ("ok", 5) and vec is not None
    assert waits == [2.0, 4.0, 8.0, 16.0]
    status, attempts, vec = embed_one(Flaky(5), "some text", RetryPolicy(sleep=lambda s: None))
    assert (status, attempts, vec) == ("skipped", 5, None)
    assert embed_one(Flaky(0), "", policy)[0] == "empty"


def test_other_errors_fall_back_to_zeros():
    class Broken(HashingEmbedder):
        def embed(self, text):
            raise ValueError("bad request")

    status, _, vec = embed_one(Broken(dim=4), "x", RetryPolicy(sleep=lambda s: None))
    assert status == "fallback" and vec.tolist() == [0.0] * 4


def test_newlines_are_flattened_for_the_default_provider():
    e = HashingEmbedder(dim=16)
    assert embed_one(e, "a\nb", RetryPolicy())[2].tolist() == e.embed("a b").tolist()


def test_store_append_is_idempotent(spark, tmp_path):
    texts = spark.createDataFrame([("alpha",), ("beta",), ("alpha",)], "combined string").distinct()
    batch = embed_texts(texts, HashingEmbedder(dim=8))
    store = EmbeddingStore(spark, str(tmp_path / "store"))
    assert store.append(batch, datetime(2024, 1, 1)) == 2
    assert store.append(batch, datetime(2024, 1, 2)) == 0
    rows = store.read().collect()
    assert len(rows) == 2 and {r["written_at"] for r in rows} == {datetime(2024, 1, 1)}


def test_store_moves_no_vectors_to_compare_keys(spark, tmp_path):
    batch = lambda *keys: spark.createDataFrame([(k, "m", [1.0, v]) for k, v in keys], "text_hash string, model string, embedding array<float>")
    store = EmbeddingStore(spark, str(tmp_path / "store"))
    assert store.append(batch(("a", 1.0), ("b", 2.0), ("b", 2.0)), datetime(2024, 1, 1)) == 2
    assert store.append(batch(("b", 9.0), ("c", 3.0)), datetime(2024, 1, 2)) == 1
    assert "Exchange" not in store.read()._jdf.queryExecution().toString()
    # A commit that raced: its copy of "a" is later and does not count.
    raced = EmbeddingStore(spark, str(tmp_path / "other"))
    raced.append(batch(("a", 7.0), ("d", 4.0)), datetime(2024, 1, 3))
    [commit] = (tmp_path / "other").glob("commit=*")
    shutil.copytree(commit, tmp_path / "store" / commit.name)
    assert {r["text_hash"]: r["embedding"][1] for r in store.read().collect()} == {"a": 1.0, "b": 2.0, "c": 3.0, "d": 4.0}
    assert store.read().count() == store.keys().count() == 4


def test_stage_cache_expiry(spark, tmp_path):
    cache = StageCache(spark, str(tmp_path / "cache"))
    t0 = datetime(2024, 4, 1)
    df = spark.createDataFrame([("TH", 1)], "country string, x int")
    cache.write("joined", "k", df, ["TH"], t0)
    assert "TH" in cache.fresh("joined", "k", ["TH"], t0 + timedelta(days=5))
    assert "TH" not in cache.fresh("joined", "k", ["TH"], t0 + timedelta(days=5, seconds=1))
    assert "TH" not in cache.fresh("joined", "other key", ["TH"], t0)


def test_stream_restart_counts_every_row_once(spark, sf001, tmp_path):
    from newspulse.operators.events import market_countries
    from newspulse.sources import tables
    from newspulse.streaming.news import run_hourly_rollup
    from tests.oracle import assert_same

    from_sql = __import__("tests.stream_sql", fromlist=["X"]).STREAM_HOURLY_SQL
    events = tables.news_events(spark, sf001)
    landing = str(tmp_path / "landing")
    cut = date(2024, 2, 15)
    events.where(F.col("ingest_date") < F.lit(cut)).write.partitionBy("ingest_date").parquet(landing)
    countries = market_countries(tables.market_map(spark, sf001))
    target, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    run_hourly_rollup(spark, landing, countries, target, ckpt)
    events.where(F.col("ingest_date") >= F.lit(cut)).write.mode("append").partitionBy("ingest_date").parquet(landing)
    out = run_hourly_rollup(spark, landing, countries, target, ckpt)
    # A third run with nothing new changes nothing.
    out = run_hourly_rollup(spark, landing, countries, target, ckpt)
    assert_same(out.select("country", "hour", "event_count", "total_mentions", "avg_tone"), from_sql, sf001)


def test_cache_refresh_checks_enriched_first(spark, sf001, tmp_path):
    from newspulse.plans.caches import refresh_news_caches

    root = str(tmp_path / "cache")
    t0 = datetime(2024, 4, 1)
    first = {(r["stage"], r["country"]): r["action"] for r in refresh_news_caches(spark, sf001, now=t0, cache_root=root).collect()}
    assert set(first.values()) == {"recomputed"}
    later = refresh_news_caches(spark, sf001, now=t0 + timedelta(days=6), cache_root=root).collect()
    acts = {(r["stage"], r["country"]): (r["reused"], r["action"]) for r in later}
    countries = {c for _, c in first}
    for c in countries:
        assert acts[("enriched", c)] == (True, "reused")
        assert acts[("joined", c)] == (False, "skipped")
    off = refresh_news_caches(spark, sf001, now=t0 + timedelta(days=6), use_cache=False, cache_root=root).collect()
    assert all(r["action"] == "recomputed" for r in off)


def news_rows(spark, rows):
    """Event rows made up for the test: id, time, country, load day."""
    from newspulse.schemas import NEWS_EVENTS

    base = {f: None for f in NEWS_EVENTS.fieldNames()}
    full = [dict(base, GlobalEventID=i, DATEADDED=t, ActionGeo_CountryCode=c, NumMentions=1, ingest_date=d) for i, t, c, d in rows]
    return spark.createDataFrame([tuple(r.values()) for r in full], NEWS_EVENTS)


def test_copies_match_countries_on_their_own_and_backfill_empties_hours(spark, tmp_path):
    from newspulse.streaming.news import backfill_hours, run_hourly_rollup

    early, late = date(2024, 1, 5), date(2024, 1, 6)
    events = [(1, 20240105101500, "XX", early), (1, 20240105101500, "TH", early), (2, 20240105111500, "TH", late), (2, 20240105111500, "TH", late)]
    landing, target = str(tmp_path / "landing"), str(tmp_path / "table")
    news_rows(spark, events).write.partitionBy("ingest_date").parquet(landing)
    countries = spark.createDataFrame([("TH",)], "country string")
    hours = lambda table: {r["hour"].hour: r["event_count"] for r in table.collect()}
    assert hours(run_hourly_rollup(spark, landing, countries, target, str(tmp_path / "progress"))) == {10: 1, 11: 1}
    # An earlier load of event 2, found later, puts it at noon.
    corrected = news_rows(spark, [*events, (2, 20240105121500, "TH", early)])
    for _ in range(2):
        assert hours(backfill_hours(spark, corrected, countries, target, early, late)) == {10: 1, 12: 1}


def test_stopped_embedding_run_resumes_with_the_rest(spark, tmp_path, monkeypatch):
    from newspulse.plans.embeddings import embed_pending

    texts = spark.createDataFrame([(f"text {i}",) for i in range(40)], "combined string")
    store, append = EmbeddingStore(spark, str(tmp_path / "store")), EmbeddingStore.append
    commits = []

    def stop_at_third(self, batch, now):
        if len(commits) == 2:
            raise RuntimeError("stopped")
        commits.append(append(self, batch, now))

    monkeypatch.setattr(EmbeddingStore, "append", stop_at_third)
    try:
        embed_pending(texts, store, HashingEmbedder(dim=4), texts_per_commit=10)
    except RuntimeError:
        pass
    monkeypatch.undo()
    assert 0 < sum(commits) < 40
    again = embed_pending(texts, EmbeddingStore(spark, str(tmp_path / "store")), HashingEmbedder(dim=4), texts_per_commit=10)
    assert again.count() == 40 - sum(commits) and store.read().count() == 40


def test_many_texts_take_few_commits_and_little_space(spark, tmp_path):
    from newspulse.plans.embeddings import COMMITS, embed_pending

    texts = spark.createDataFrame([(f"text {i}",) for i in range(60)], "combined string")
    store, embedder = EmbeddingStore(spark, str(tmp_path / "store")), HashingEmbedder(dim=64)
    assert embed_pending(texts, store, embedder, texts_per_commit=1).where("status = 'ok'").count() == 60
    assert len(list((tmp_path / "store").glob("commit=*"))) <= COMMITS
    assert store.read_packed().where("embedding IS NULL").count() == 60
    have = {r["text_hash"]: r["embedding"] for r in store.read().collect()}
    assert have == {hashlib.sha256(t.encode()).hexdigest(): embedder.embed(t).tolist() for t in (f"text {i}" for i in range(60))}


def test_cached_stages_are_written_without_another_shuffle(spark, tmp_path):
    from newspulse.plans.embeddings import by_country, enrich_packed

    base = {"GlobalEventID": 1, "GKGRECORDID": "r", "processed_persons": "", "processed_organizations": "", "processed_locations": "", "processed_themes": ""}
    # Market news made up for the test.
    rows = spark.createDataFrame([dict(base, country=c, combined=f"news of {c}") for c in ("TH", "US", "TH")])
    enriched = by_country(enrich_packed(rows, EmbeddingStore(spark, str(tmp_path / "store"))))
    plan = enriched._jdf.queryExecution().optimizedPlan().toString()
    assert "Rebalance" not in plan and plan.index("vectorToArray" if "vectorToArray" in plan else "UDF(") < plan.index("Sort [country")
    StageCache(spark, str(tmp_path / "cache")).write("enriched", "k", enriched.repartition(3), ["TH", "US"], datetime(2024, 4, 1))
    [written] = (tmp_path / "cache" / "enriched").iterdir()
    got = spark.read.parquet(str(written)).collect()
    assert sorted(r["country"] for r in got) == ["TH", "TH", "US"] and {len(r["embedding"]) for r in got} == {1536}


def test_streamed_news_equals_that_of_a_batch_job(spark, sf001, tmp_path, monkeypatch):
    from newspulse.plans import embeddings
    from newspulse.sources import tables
    from newspulse.streaming import news

    summaries = []
    monkeypatch.setattr(news, "written", lambda df, job: summaries.append(job) or embeddings.written(df, job))
    landing, store = str(tmp_path / "landing"), EmbeddingStore(spark, str(tmp_path / "store"))
    tables.news_events(spark, sf001).write.partitionBy("ingest_date").parquet(landing)
    got = news.run_enrich_stream(
        spark, landing, tables.market_map(spark, sf001), tables.article_knowledge(spark, sf001), store, str(tmp_path / "table"), str(tmp_path / "progress")
    )
    want = embeddings.enrich_market_news(spark, sf001, store=store)
    columns = ["country", "GlobalEventID", "GKGRECORDID", "combined", "embedding"]
    assert got.select(columns).exceptAll(want.select(columns)).count() == 0 and got.count() == want.count() > 0
    # A batch's joins and summaries run once, though its texts are read twice.
    assert summaries == ["summaries"]


def test_batches_grow_with_what_has_landed(spark, tmp_path, monkeypatch):
    from newspulse.streaming import news

    landing = str(tmp_path / "landing")
    spark.range(4000).repartition(8).write.parquet(landing)
    assert news.batch_bytes(spark, landing) == news.BATCH_BYTES
    monkeypatch.setattr(news, "BATCH_BYTES", 1)
    size = sum(f.stat().st_size for f in (tmp_path / "landing").glob("*.parquet"))
    assert size // news.BATCH_SHARE <= news.batch_bytes(spark, landing) <= size


def test_stream_state_is_kept_off_the_heap(spark, tmp_path):
    from newspulse.streaming.news import ROCKSDB, STATE_PROVIDER, run_hourly_rollup

    landing, progress = str(tmp_path / "landing"), tmp_path / "progress"
    news_rows(spark, [(1, 20240105101500, "TH", date(2024, 1, 5))]).write.partitionBy("ingest_date").parquet(landing)
    countries = spark.createDataFrame([("TH",)], "country string")
    assert run_hourly_rollup(spark, landing, countries, str(tmp_path / "table"), str(progress)).count() == 1
    assert ROCKSDB in (progress / "offsets" / "0").read_text() and STATE_PROVIDER not in spark.conf.getAll
