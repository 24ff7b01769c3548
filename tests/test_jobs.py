"""Values of jobs that no reference SQL states: scans, sketches, splits, searches, budgets and reports."""

import time
from datetime import datetime, timezone

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from newspulse.operators.embeddings import Embedder, HashingEmbedder, RateLimitError, RequestBudget, RetryPolicy, embed_batch, embed_texts, text_hash
from newspulse.operators.features import NUMERIC_FEATURES
from newspulse.plans import embeddings, features, markets, models
from newspulse.plans.text import event_summary_text
from newspulse.sources.embedding_store import EmbeddingStore
from tests.oracle import run_sql


def test_scan_keeps_repeats_and_its_bounds(spark, odd):
    start, end = datetime(2024, 1, 10, 5, tzinfo=timezone.utc), datetime(2024, 2, 1, 5, tzinfo=timezone.utc)
    symbol = run_sql("SELECT symbol FROM price_bars GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1", odd)["symbol"][0]
    got = markets.scan_hourly_bars(spark, odd, symbol, start, end)
    want = run_sql(f"SELECT count(*) AS n, sum(Volume) AS v FROM price_bars WHERE symbol = '{symbol}' AND Datetime >= '{start}' AND Datetime < '{end}'", odd)
    assert got.columns[:2] == ["symbol", "Date"]
    assert tuple(got.agg(F.count("*"), F.sum("Volume")).first()) == (want["n"][0], want["v"][0]) and want["n"][0] > 0


MATCHED = """
SELECT DISTINCT m.country, e.* FROM news_events e JOIN (SELECT DISTINCT country FROM market_map) m
ON m.country IN (e.Actor1Geo_CountryCode, e.Actor2Geo_CountryCode, e.ActionGeo_CountryCode)"""


def test_vectors_hold_features_in_order_and_labels_look_ahead(spark, sf01):
    table = {(r["country"], r["symbol"], r["bar_time"]): r for r in features.prepare_feature_table(spark, sf01).collect()}
    rows = features.assemble_feature_vectors(spark, sf01).collect()
    assert len(rows) == len(table) and len({len(r["features"]) for r in rows}) == 1
    for r in rows:
        row = table[r["country"], r["symbol"], r["bar_time"]]
        assert r["features"][:9] == pytest.approx([row[f] or 0.0 for f in NUMERIC_FEATURES]) and r["label"] == row["Target"]
        assert sum(r["features"][9:]) == 3.0

    data = {(r["country"], r["symbol"], r["bar_time"]): r for r in features.multi_market_model_data(spark, sf01).collect()}
    keys = sorted(table)
    following = {a: b for a, b in zip(keys, keys[1:]) if a[:2] == b[:2]}
    assert set(data) == set(following)
    assert all(data[a]["label"] == table[b]["Target"] for a, b in following.items())
    assert all(data[b]["split"] == "test" for a, b in following.items() if b in data and data[a]["split"] == "test")


def test_labels_at_a_horizon_look_as_many_rows_ahead(spark, sf01):
    now = markets.direction_labels(spark, sf01).orderBy("country", "symbol", "bar_time").collect()
    later = {tuple(r)[:3]: r["label"] for r in markets.direction_labels(spark, sf01, horizon=2).collect()}
    want = {tuple(a)[:3]: b["label"] for a, b in zip(now, now[2:]) if a["symbol"] == b["symbol"] and a["country"] == b["country"]}
    assert later == want and len(want) > 100


def test_stored_vectors_are_attached_by_text(spark, sf001, tmp_path):
    texts = event_summary_text(spark, sf001)
    some = texts.select("combined").distinct().where(F.pmod(F.xxhash64("combined"), F.lit(2)) == 0)
    store = EmbeddingStore(spark, str(tmp_path / "store"))
    store.append(embed_texts(some), datetime(2024, 1, 1))
    have = {r[0] for r in some.select(text_hash(F.col("combined"))).collect()}
    got = embeddings.attach_vectors(texts, store, HashingEmbedder().model).select("text_hash", F.col("embedding").isNotNull()).collect()
    assert len(got) == texts.count() and have and all(has == (key in have) for key, has in got)
    # The job embeds what is missing first.
    assert embeddings.attach_embeddings(spark, sf001, store=store).where("embedding IS NULL").count() == 0


class LoggingProvider(Embedder):
    """A made-up provider that notes when it is called; 'limited' and 'bad' texts fail."""

    model, dim, batch = "test", 2, 4

    def __init__(self, path):
        self.path = path

    def embed(self, text):
        return self.embed_many([text])[0]

    def embed_many(self, texts):
        with open(self.path, "a") as f:
            f.write(f"{time.time()} {len(texts)}\n")
        if "limited" in texts:
            raise RateLimitError
        if "bad" in texts:
            raise ValueError
        return [np.ones(2)] * len(texts)


def test_callers_share_a_budget(spark, tmp_path):
    path = str(tmp_path / "calls")
    texts = spark.range(160).select(F.concat(F.lit("text "), "id").alias("combined"))
    got = embed_texts(texts, LoggingProvider(path), budget=RequestBudget(per_second=16, callers=4))
    assert {(r["status"], r["attempts"]) for r in got.collect()} == {("ok", 1)}
    calls = sorted(tuple(map(float, line.split())) for line in open(path))
    times = [t for t, _ in calls]
    assert sum(n for _, n in calls) == 160 and len(calls) < 50
    # Every caller may be just before its next turn when a second begins.
    assert max(sum(t <= u < t + 1 for u in times) for t in times) <= 16 + 4


def test_one_bad_text_spoils_no_other(tmp_path):
    provider, policy = LoggingProvider(str(tmp_path / "calls")), RetryPolicy(attempts=3, sleep=lambda s: None)
    states = lambda texts: [r[:2] for r in embed_batch(provider, texts, policy)]
    assert states(["a", None, "bad", ""]) == [("ok", 1), ("empty", 0), ("fallback", 1), ("empty", 0)]
    assert states(["a", "limited"]) == [("skipped", 3), ("skipped", 3)]


def test_search_reports_every_trial_and_the_best(spark, sf001, monkeypatch):
    monkeypatch.setattr(models, "TUNE_CHECKPOINTS", (1, 2))
    rows = models.tune_network(spark, sf001, trials=5).collect()
    assert [r["trial"] for r in rows] == list(range(5))
    done = [r for r in rows if not r["pruned"]]
    assert all(r["epochs"] == (1 if r["pruned"] else 2) for r in rows)
    assert [r["trial"] for r in rows if r["is_best"]] == [max(done, key=lambda r: (r["val_accuracy"], -r["trial"]))["trial"]]


def test_report_of_the_whole_job_agrees_with_its_predictions(spark, sf01, tmp_path):
    out = str(tmp_path / "report")
    report = models.train_evaluate_explain(spark, sf01, "logistic_regression", out_dir=out).collect()
    pooled = {r["name"]: r["value"] for r in report if r["section"] == "metric" and r["country"] is None}
    con = duckdb.connect()
    n, right = con.execute(f"SELECT count(*), avg(CAST(prediction = label AS INT)) FROM '{out}/predictions/*.parquet'").fetchone()
    assert pooled["n"] == n and pooled["accuracy"] == pytest.approx(right)
    by_name = models.fit_model_by_name(spark, sf01, "logistic_regression").first()
    assert by_name["accuracy"] == pytest.approx(right) and by_name["roc_auc"] == pytest.approx(pooled["roc_auc"])
    compared = models.metrics_by_model(spark, sf01, names=("logistic_regression",)).first()
    assert compared["recall"] == pytest.approx(pooled["recall"])
    largest = dict(con.execute(f"SELECT feature, avg(abs(attribution)) FROM '{out}/attributions/*.parquet' GROUP BY 1").fetchall())
    assert {r["name"]: r["value"] for r in report if r["section"] == "attribution"} == pytest.approx(largest)
    with pytest.raises(ValueError, match="Unknown model"):
        models.fit_model_by_name(spark, sf01, "oracle")


def test_summaries_for_enriching_are_made_once(spark, sf001, tmp_path, monkeypatch):
    made, write = [], embeddings.written
    monkeypatch.setattr(embeddings, "written", lambda df, job: made.append(job) or write(df, job))
    got = embeddings.enrich_market_news(spark, sf001, store=EmbeddingStore(spark, str(tmp_path / "store")))
    assert made == ["summaries"] and got.count() > 0 == got.where("embedding IS NULL").count()
