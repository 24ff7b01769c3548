"""Text operators against brute force on small rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newspulse.llm import lines, mixing, quality, shards, urls

LONG = " ".join(f"w{i % 977}x{i}" for i in range(30_000))
TEXTS = [None, "", " \t\n", "one", "a b c d e f a b c d e", "same line\nsame line\n  \n  \nother", "# $ é Ünï\x0bx", LONG, LONG,
         "the of and to in is that it for as with was on are be this by at from or " * 4]
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, position int"


def documents(spark, texts=TEXTS, source=lambda i: None if i % 4 == 0 else f"s{i % 3}"):
    rows = [(i, t, "en" if i % 2 else None, source(i), None, "own", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def brute_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
    full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(covered)


def test_quality_counts_match_brute_force(spark):
    measured = quality.measure(documents(spark))
    got = quality.judge(measured, quality.fit_references(measured)).orderBy("doc_id").collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert [tuple(r[n] for n in names) for r in got] == [brute_counts(t) for t in TEXTS]
    assert not any(r["kept"] for r in got if r["base_failed"])


def test_distance_is_jensen_shannon(spark):
    p, q = [0.5, 0.3, 0.2, 0.0], [0.25, 0.25, 0.0, 0.5]
    half = [(a + b) / 2 for a, b in zip(p, q)]
    kl = lambda x: sum(a * math.log2(a / m) for a, m in zip(x, half) if a)
    shares = F.array(*(F.struct(F.lit(i).alias("bin"), F.lit(x).alias("p")) for i, x in enumerate(p) if x))
    got = spark.range(1).select(quality.js_distance(shares, q)).first()[0]
    assert got == pytest.approx(math.sqrt((kl(p) + kl(q)) / 2))


def test_quality_rejects_junk_and_keeps_prose(spark):
    random.seed(1)
    common, rare = quality.COMMON_WORDS["en"], [f"{a}{b}ing" for a in "bcdfgm" for b in "aeiou"]
    prose = [" ".join(random.choice(common if random.random() < 0.5 else rare) for _ in range(120)) + "." for _ in range(20)]
    junk = " ".join("".join(random.choice("#@{}[]=0123456789~") for _ in range(7)) for _ in range(120))
    kept = quality.keep_good(documents(spark, [*prose, junk], lambda i: None))
    assert kept.columns == documents(spark).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(20))


def test_quality_rejects_menus_without_common_words(spark):
    random.seed(3)
    rare = [f"{a}{b}{c}ing" for a in "bcdfgm" for b in "aeiou" for c in "lnrst"]
    text = lambda n, share: " ".join(random.choice(quality.COMMON_WORDS["en"] if random.random() < share else rare) for _ in range(n))
    prose = [text(n, 0.25) + "." for n in (60, 100, 200, 400, 800) for _ in range(20)]
    menus = [text(n, 0).replace(" ", " | ") if n > 60 else text(n, 0) for n in (60, 200, 800)] + [text(800, 0.03)]
    docs = documents(spark, [*prose, *menus]).withColumn("lang", F.lit("en"))
    assert sorted(r["doc_id"] for r in quality.keep_good(docs).collect()) == list(range(100))


def test_shared_lines_go_and_others_stay_in_place(spark):
    texts = [f"own {i}\n  Shared LINE\t\n\nlast {i}" for i in range(4)] + ["shared line", None, "", "É shared\né shared", "shared line\nshared line"]
    got = {r["doc_id"]: r for r in lines.drop_shared_lines(documents(spark, texts), min_documents=5).collect()}
    assert got[1]["text"] == "own 1\n\nlast 1" and (got[1]["n_lines"], got[1]["n_dropped"]) == (4, 1)
    assert got[4]["text"] == "" and got[5]["text"] is None and got[5]["n_lines"] == 1
    assert got[7]["text"] == "É shared\né shared"
    assert got[8]["n_dropped"] == 2


def test_shards_are_stable_and_gapless(spark):
    docs = documents(spark, [f"text {i}" for i in range(3000)] + [None, "é"])
    rows = shards.place(docs, shards.even_tree(24)).collect()
    assert len(rows) == 3002 and {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {24}
    slots = {}
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(slots) == 24 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r["doc_id"]: r["size"] for r in rows}[3000] == 8 and {r["doc_id"]: r["size"] for r in rows}[3001] == 10


def test_every_further_shard_takes_rows_only_into_itself(spark):
    counts = range(24, 28)
    rows = spark.range(5000).select(*(shards.shard_of(F.col("id"), shards.even_tree(n)).alias(str(n)) for n in counts)).collect()
    for n in counts[1:]:
        assert {r[str(n)] for r in rows if r[str(n)] != r[str(n - 1)]} == {n - 1}


def test_checksums_are_those_of_the_texts(spark):
    texts = ["", "a", "é\n", None]
    rows = shards.place(documents(spark, texts), shards.even_tree(24)).collect()
    assert {r["doc_id"]: r["text_crc32"] for r in rows} == {i: zlib.crc32((t or "").encode()) for i, t in enumerate(texts)}


def test_nothing_is_dropped_outside_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        rows = lines.drop_shared_lines(documents(spark, ["one\ntwo", "three"])).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    assert [r["n_dropped"] for r in rows] == [0, 0]


def test_shards_follow_weights(spark):
    tree = {"a": {"r": {0: 1.0, 1: 3.0}}, "b": {"r": {2: 4.0}}}
    share = {r["s"]: r["count"] / 20000 for r in spark.range(20000).select(shards.shard_of(F.col("id"), tree).alias("s")).groupBy("s").count().collect()}
    assert share == pytest.approx({0: 0.125, 1: 0.375, 2: 0.5}, abs=0.02)


def brute_targets(sizes, most=3):
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free, left = {}, set(names), sum(sizes.values())
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > most * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("sizes", [{"a": 5, "b": 100, None: 1000}, {"a": 1, "b": 1, "c": 1, "d": 500, "e": 3}, {"a": 7}, {"a": 0, "b": 9}])
def test_targets_match_resharing_by_hand(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(brute_targets(sizes))


def test_mix_comes_near_its_targets_and_repeats(spark):
    random.seed(2)
    docs = documents(spark, ["word " * random.randint(0, 60) for _ in range(900)] + [None], lambda i: "hot" if i % 3 else f"s{i % 5}")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r["doc_id"] for r in mixed.select("doc_id").collect())
    assert copies == Counter(r["doc_id"] for r in mixing.mix(docs.repartition(7)).select("doc_id").collect()) and max(copies.values()) <= 3
    sized = docs.select("doc_id", "source", mixing.n_words(F.col("text")).alias("size"))
    for r in mixing.copies(sized).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("target").alias("target")).collect():
        assert abs(r["taken"] - r["target"]) <= 60


def test_url_rules_and_list(spark):
    rows = [None, "no scheme.com/en/", "http://A.Example.com/en/x?q", "https://www.example.com/en/", "http://example.com", "ftp://x.net/es/1#t",
            "http://notnet/es/", "http://Listed.org/a/#part", "http://listed.org/a", "http://listed.org/b", "x://y://z.com/"]
    pages = spark.createDataFrame([(i, u, "html") for i, u in enumerate(rows)], "page_id long, url string, host string")
    listed = spark.createDataFrame([("https://LISTED.org/a",), ("https://listed.org/a/",), (None,), ("junk",)], "url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.judge_urls(pages, listed).collect()}
    assert got[0] == got[1] == ("", "", None, "allow")
    assert got[2] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert got[3][2:] == ("www.example.com/en/", "allow") and got[4] == ("example.com", "", None, "allow")
    assert got[5][2:] == ("net/es/", "block") and got[6][2:] == (None, "allow")
    assert [got[i][3] for i in (7, 8, 9)] == ["block", "block", "allow"]
    assert got[10][0] == "y:"


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(urls, "BROADCAST_BYTES", 0)
    listed = spark.range(3000).select(F.concat(F.lit("http://h/"), "id").alias("url"))
    pages = spark.range(6000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h/"), "id").alias("url"))
    assert urls.listed_rows(pages, listed).groupBy("listed").count().orderBy("listed").collect() == [(False, 3000), (True, 3000)]


def test_empty_tables(spark):
    none = documents(spark, [])
    measured = quality.measure(none)
    assert quality.judge(measured, quality.fit_references(measured)).count() == 0
    assert lines.drop_shared_lines(none).count() == 0 and mixing.mix(none).count() == 0
    assert shards.place(none, shards.even_tree(3)).count() == 0


def test_shared_lines_match_reference_sql(spark, sf001):
    import duckdb

    from newspulse.llm.queries import shared_line_removal

    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    want = sorted(db.execute(lines.SHARED_LINES_SQL).fetchall())
    assert sorted(tuple(r) for r in shared_line_removal(spark, sf001).collect()) == want
    assert any(r[3] == hashlib.sha256(b"").hexdigest() or r[2] for r in want)
