"""Word runs, spelling variants and languages against brute force and held-out texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from newspulse.llm import languages, periodic, queries, spelling
from newspulse.llm.pieces import PieceTable


def runs_by_comparing(words, min_words, min_times):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start >= period:
                found.setdefault((start, at + period - start), period)
            at += 1
    runs = [(s, n, p) for (s, n), p in found.items() if n >= max(min_words, min_times * p)]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_found_by_comparing_all_distances():
    r = random.Random(1)
    for _ in range(600):
        n = r.randint(1, 70)
        words = [r.randint(0, r.choice([1, 2, 3])) for _ in range(n)]
        if r.random() < 0.5:
            at, period = r.randrange(n), r.randint(1, 9)
            words = [words[i] if i < at else words[min(n - 1, at + (i - at) % period)] for i in range(n)]
        for limits in ((2, 2), (5, 3), (24, 3)):
            assert periodic.periodic_runs(np.array(words), *limits) == runs_by_comparing(words, *limits)


def test_repeats_are_dropped_and_other_texts_kept(spark):
    chorus = "la li lu " * 10
    texts = ["one two\nthree", f"start {chorus} end", "x " * 30_000, "", None, "a b c d " * 5 + "a b c"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r["doc_id"]: r for r in periodic.find_runs(docs.unionAll(docs.limit(1))).collect()}
    assert [got[i]["kept_text"] for i in range(6)] == ["one two three", "start la li lu end", "x", "", None, "a b c d " * 5 + "a b c"]
    assert [tuple(r) for r in got[1]["runs"]] == [(1, 30, 3)] and [tuple(r) for r in got[2]["runs"]] == [(0, 30_000, 1)]
    digest = {r["doc_id"]: r for r in queries.repeated_stretches(docs).collect()}
    assert digest[1]["exponent_milli"] == 10_000 and digest[4]["start"] is None and digest[4]["collapsed_sha256"] == digest[3]["collapsed_sha256"]
    assert periodic.find_runs(docs.limit(0)).count() == 0


def test_the_most_repetitive_run_comes_first(spark):
    text = " ".join(["a b"] * 12 + ["end"] + ["c d"] * 13 + ["stop"] + ["e f"] * 13)
    row = queries.repeated_stretches(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"]) == (3, 25, 26, 2)
    lines = spark.range(1).select(F.sha2(F.lit("0,24,2\n25,26,2\n52,26,2\n"), 256)).first()[0]
    assert row["runs_sha256"] == lines


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_neighbours_equal_all_pairs_compared(spark):
    r = random.Random(2)
    words = {"".join(r.choice("abé") for _ in range(r.randint(1, 6))) for _ in range(300)}
    long = "".join(r.choice("abc") for _ in range(60))
    words |= {long, long[:30] + "z" + long[30:], long[:-1] + "z", long[1:], long[:47], long[:48], long[:46], "y" * 20_000, "y" * 19_999, "\U0001f600bcdef", "bcdef"}
    got = spelling.neighbours(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert {tuple(p) for p in got} == {(a, b) for a in words for b in words if a != b and one_edit_apart(a, b)} and len(got) == len(set(got))


def test_forms_lead_to_the_most_frequent_spelling(spark):
    counts = {"letter": 40, "leter": 20, "letér": 7, "lettre": 9, "better": 40, "Bette": 3, "word": 50, "rarely": 2}
    rows = [(w if i % 2 else w.upper().replace("É", "é"),) for w, n in counts.items() for i in range(n)] + [(None,)]
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(spark.createDataFrame(rows, "word string")).collect()}
    assert got == {
        "letter": (None, "letter", 40, 2, None),
        "leter": ("letter", "letter", 20, 2, 40),
        "letér": ("leter", "letter", 7, 1, 20),
        "lettre": (None, "lettre", 9, 0, None),
        "better": (None, "better", 40, 2, None),
        "bette": ("better", "better", 3, 1, 40),
    }
    docs = spark.createDataFrame([(1, "Été, l'œuvre\nABC-abc 12", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, word int")
    assert [r["word"] for r in spelling.document_words(docs).collect()] == ["Été", "l", "uvre", "ABC", "abc"]
    assert spelling.group_variants(spelling.document_words(docs.limit(0))).count() == 0


@pytest.fixture(scope="module")
def small_table():
    pieces = ["<unk>"] + [f"<{i}>" for i in range(256)] + ["▁", "a", "b", "ab", "▁a", "ba", "▁ab"]
    return PieceTable(pieces, [0.0] * len(pieces), 1, "unigram")


def all_cuts(word, probability):
    if not word:
        yield [], 1.0
    for n in range(1, len(word) + 1):
        if word[:n] in probability:
            for rest, p in all_cuts(word[n:], probability):
                yield [word[:n], *rest], p * probability[word[:n]]


def test_scores_and_expected_pieces_sum_over_all_cuts(small_table):
    pieces = ["▁", "a", "b", "ab", "▁a", "ba", "▁ab"]
    p = np.zeros((len(small_table.bytes) + 1, 2))
    p[257:264] = np.random.default_rng(3).dirichlet(np.ones(7), 2).T
    model = languages.LanguageModel(["x", "y"], small_table, p)
    words = ["abba", "b", "abab"]
    scores, counts = languages.word_scores(model, words), np.array([[1.0, 2.0], [3.0, 0.0], [1.0, 1.0]])
    expected = languages.expected_pieces(model, words, counts)
    for k in range(2):
        own = dict(zip(pieces, p[257:264, k]))
        total = Counter()
        for w, word in enumerate(words):
            cuts = list(all_cuts("▁" + word, own))
            whole = sum(q for _, q in cuts)
            assert np.exp(scores[w, k]) == pytest.approx(whole)
            for cut, q in cuts:
                for piece in cut:
                    total[piece] += counts[w, k] * q / whole
        assert expected[257:264, k] == pytest.approx([total[x] for x in pieces])


def test_held_out_texts_get_their_language(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = queries.language_predictions(spark, path).where("held_out")
    lang = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang")
    right = got.join(lang, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right >= 0.95


def test_odd_texts_are_undetermined(spark):
    rows = [(1, "x", "the cat sat on the mat", 5), (2, "y", "le chat est sur la table", 5), (3, "x", None, 5), (4, None, "ignored", 5), (5, "y", "12 ² -", 5), (6, "x", "", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, score int")
    model = languages.fit_languages(docs)
    more = spark.createDataFrame([(7, None, "chat" * 50_000, 5), (None, None, "Привет", 5)], docs.schema)
    got = {r["doc_id"]: r for r in languages.predict_languages(docs.unionAll(more), model).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 5, 6, 7)] == ["x", "y", "und", "und", "und", "y"]
    assert all(0 <= r["score"] <= 1 for r in got.values()) and got[None]["lang_pred"] in ("x", "y")
    none = languages.fit_languages(docs.limit(0))
    assert {r["lang_pred"] for r in languages.predict_languages(docs, none).collect()} == {"und"}
