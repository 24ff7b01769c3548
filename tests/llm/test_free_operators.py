"""Near-duplicates, encodings, archives and search against brute force and round trips."""

import gzip
import hashlib
import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newspulse.llm import idcoder, neardup, pieces, queries, tokenfiles, topk, warc
from newspulse.operators.graph import components
from newspulse.llm.shingles import pairs_in_reach, signatures, similarity, weighted_shingles

DOCS = "doc_id long, text string, words string, id int"


def prose(seed, n=150):
    r = random.Random(seed)
    return [f"{r.choice('bcdfg')}{r.choice('aeiou')}{r.randint(0, 999)}" for _ in range(n)]


def test_signatures_estimate_the_exact_similarity():
    base = prose(1)
    texts = [" ".join(base), " ".join(base[:100] + prose(2, 50)), " ".join(base * 2), "", "one two"]
    text, shingle, count, digests = weighted_shingles(texts)
    signature = signatures(text, shingle, count, len(texts), 4096)
    side = lambda i: (shingle[text == i], count[text == i])
    for i in (1, 2):
        assert (signature[0] == signature[i]).mean() == pytest.approx(similarity(*side(0), *side(i)), abs=0.03)
    assert digests[3] is None
    a, b = ({tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (texts[0].split(), texts[1].split()))
    assert similarity(*side(0), *side(1)) == pytest.approx(len(a & b) / len(a | b))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(200, 200)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_near_duplicates_are_found_and_others_left(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 16)
    base = prose(3)
    copies = [base[:i] + ["changed"] + base[i + 1 :] for i in range(5, 65)]
    texts = [" ".join(base), " ".join(base).upper() + " !", *map(" ".join, copies), *(" ".join(prose(s)) for s in range(10, 30)), None, "", None, "ab", "ab", "x " * 50_000]
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(docs).collect()}
    assert {got[i] for i in range(62)} == {0}
    assert all(got[i] == i for i in range(62, 86)) and got[86] == 85
    assert len(got) == len(texts)
    kept = neardup.keep_one_of_each(docs.unionAll(docs.limit(1)))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(set(got.values()))


def test_texts_without_words_are_copies_if_equal(spark):
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(["", "", "---", "--", "---", None, None])], DOCS)
    got = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 3, 4: 2, 5: 5, 6: 6}


def test_varied_copies_are_classed_as_all_pairs_would(spark):
    r, texts = random.Random(5), []
    for group in range(6):
        base = prose(100 + group, 300)
        for _ in range(300):
            copy = list(base)
            for at in r.sample(range(300), r.randint(1, 6)):
                copy[at] = f"new{r.randint(0, 10**9)}"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r["class_id"] for r in neardup.near_duplicates(docs).collect()}

    text, shingle, _, _ = weighted_shingles(texts)
    for first in range(0, len(texts), 300):
        inside = (text >= first) & (text < first + 300)
        names, column = np.unique(shingle[inside], return_inverse=True)
        has = np.zeros((300, len(names)), np.float32)
        has[text[inside] - first, column] = 1
        shared = has @ has.T
        near = shared / (has.sum(1)[:, None] + has.sum(1) - shared) >= 0.8
        want = np.arange(300)
        while (want != (least := np.where(near, want, 300).min(1))).any():
            want = least
        assert [got[first + i] for i in range(300)] == (want + first).tolist()


@pytest.fixture(scope="module")
def table():
    return pieces.PieceTable.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_equal_the_library(spark, table):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [None, "", " ", "  two  spaces ", "line\n\nbreak\t", "x" * 3000, "日本語のテキスト" * 40, "🙂 naïve ﬁ ①", "The quick, brown fox isn't 1,234.5 years old."]
    texts += [" ".join(prose(s)) for s in range(5)]
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], DOCS)
    for r in pieces.encode_documents(docs).collect():
        assert r["ids"] == model.encode(texts[r["doc_id"]] or "") and r["n_tokens"] == len(r["ids"]) and r["round_trip"]


def test_best_path_of_a_unigram_model():
    vocabulary = {"a": -3.0, "b": -3.0, "ab": -4.0, "ba": -2.5, "aba": -7.0, "bab": -4.5}
    names = [f"<0x{b:02X}>" for b in range(256)] + list(vocabulary)
    model = pieces.PieceTable(names, [0.0] * 256 + list(vocabulary.values()), 0, "unigram")

    def best(word):
        return max((vocabulary[word[:n]] + best(word[n:]) for n in range(1, len(word) + 1) if word[:n] in vocabulary), default=0.0)

    words = ["a", "ab", "ababab", "bbaab", "babab"]
    lengths, ids = pieces.encode_words(model, words)
    for word, part in zip(words, np.split(ids, np.cumsum(lengths)[:-1])):
        assert "".join(names[i] for i in part) == word
        assert sum(vocabulary[names[i]] for i in part) == pytest.approx(best(word))


@pytest.mark.parametrize("top", [1, 3, 50_000, 1 << 27])
def test_coded_blocks_come_back_each_alone(top):
    ids = np.random.default_rng(top).integers(0, top, (5, 700))
    ids[2] = ids[1]
    words = idcoder.encode_blocks(ids)
    assert (idcoder.decode_blocks(words, 700) == ids).all()
    assert (idcoder.decode_blocks(words[3:4], 700)[0] == ids[3]).all()


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["Hello  world\n\n it's", None, "", "é\u00a0 x\t\n y", *(" ".join(prose(s, 400)) for s in range(40))]
    docs = spark.createDataFrame([(len(texts) - i, t, "own", 1) for i, t in enumerate(texts)], DOCS).repartition(5)
    tokenfiles.write_token_files(docs, str(tmp_path / "ids"))
    start = 0
    for r in tokenfiles.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        want = model.encode(texts[len(texts) - r["doc_id"]] or "", add_special_tokens=False).ids + [0]
        assert r["ids"] == want and (r["start"], r["n_tokens"]) == (start, len(want))
        assert r["ids_crc32"] == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)


def test_words_have_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts of parts that meet in every order.
    parts = [*" \t\n\r\x1c\x85\xa0\u2003\u3000\u200b.,?!|\x00", "  ", "a", "the", "é", "×", "Ü", "'s", "12", "日本。", "က", "😀", "<|endoftext|>"]
    r = random.Random(4)
    texts = ["", *("".join(r.choices(parts, k=r.randint(0, 12))) for _ in range(5000)), ""]
    encoder, file = tokenfiles.TextEncoder(model), io.BytesIO()
    writer = tokenfiles.TokenWriter(file)
    for at in (0, 1, 3000):
        part = pa.array(texts).slice(at, {0: 1, 1: 2999}.get(at))
        writer.write(np.arange(at, at + len(part)), *encoder.encode(part))
    writer.close()
    got = [x.tolist() for _, n, ids in tokenfiles.read_tokens(file, len(file.getvalue())) for x in np.split(ids, np.cumsum(n)[:-1])]
    assert got == [e.ids + [0] for e in model.encode_batch(texts, add_special_tokens=False)]


def test_repeated_words_are_coded_as_one_number_each(monkeypatch):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = []
    monkeypatch.setattr(tokenfiles, "encode_blocks", lambda ids: coded.append(ids.size) or idcoder.encode_blocks(ids))
    writer = tokenfiles.TokenWriter(io.BytesIO())
    texts = pa.array([" ".join(random.Random(i).choices(prose(0), k=400)) for i in range(100)])
    writer.write(np.arange(100), *tokenfiles.TextEncoder(model).encode(texts))
    writer.close()
    assert sum(coded) < writer.n_tokens / 2


def test_nearest_matches_brute_force(spark):
    r = np.random.default_rng(0)
    vectors = r.normal(size=(300, 16)).round(2).tolist()
    vectors[7] = vectors[8] = vectors[9]
    vectors[20], vectors[21][3], vectors[22][0] = None, None, float("nan")
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    whole = table.select("vec_id", topk.whole_numbers(F.col("embedding")).alias("vector"))
    got = sorted(tuple(x) for x in topk.nearest(whole, F.col("vec_id") % 10 == 0).collect())
    good = {i: np.floor(256 * np.array(v, "f4").astype("f8")) for i, v in enumerate(vectors) if i not in (20, 21, 22)}
    want = []
    for q in range(0, 300, 10):
        if q in good:
            scores = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:5]
            want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    assert got == sorted(want)
    assert topk.nearest(whole.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert topk.nearest(whole.limit(0), F.col("vec_id") == 0).count() == 0


def test_archives_round_trip_with_revisits(spark, tmp_path):
    same = "<p>é</p>" * 30
    pages = [(5, "http://a/ x\r\n", same), (3, None, same), (9, "http://b", same), (1, "u", None), (2, "u", "short"), (4, "u", "short")]
    pages.append((6, "http://c/" + "\u6f22" * 9000, "long address"))
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(table, str(tmp_path / "w"))
    got = {int(r["record_id"].rpartition(":")[2]): r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert {i: r["record_type"] for i, r in got.items()} == {5: "revisit", 3: "response", 9: "revisit", 1: "response", 2: "response", 4: "response", 6: "response"}
    assert got[5]["refers_to"] == "urn:page:3" and got[5]["payload_bytes"] == len(same.encode()) and got[5]["payload_digest"] == got[3]["payload_digest"]
    assert bytes(got[3]["payload"]).decode() == same and got[1]["payload_bytes"] == 0


@pytest.mark.parametrize("packed", [True, False])
def test_pages_with_very_long_urls_come_back(packed):
    members = [warc._record(i, url, b"page", "0", None, "2024-01-01T00:00:00Z") for i, url in enumerate(["http://a/" + "\u6f22" * 9000, "data:," + "x" * 200_000, "http://b"])]
    found = list(warc.salvage(b"".join(members if packed else map(gzip.decompress, members))))
    assert [f and len(f["warc-target-uri"]) for _, _, f, _ in found] == [9 + 9 * 9000, 200_006, 8]


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_recovers_records_after_damage(packed):
    """The damage is made up for the test."""
    members = [warc._record(i, "http://a", f"page {i} ".encode() * 50, "0", None, "2024-01-01T00:00:00Z") for i in range(6)]
    members = members if packed else [gzip.decompress(m) for m in members]
    starts = np.cumsum([0, *map(len, members)]).tolist()
    data = bytearray(b"".join(members))
    data[starts[1] + len(members[1]) // 2] ^= 255
    data[starts[3] : starts[3] + 3] = b"???"
    data = bytes(data[: starts[5] + 40])
    found = list(warc.salvage(data))
    assert [f["warc-record-id"] for _, _, f, _ in found if f] == ["<urn:page:0>", "<urn:page:2>", "<urn:page:4>"]
    assert [(a, n) for a, n, f, _ in found if not f] == [(starts[1], len(members[1])), (starts[3], len(members[3])), (starts[5], 40)]
    assert list(warc.salvage(b"")) == []


def test_archived_pages_match_their_table(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet").collect()
    want, first = {}, {}
    for r in sorted(pages, key=lambda r: r["page_id"]):
        payload = (r["html"] or "").encode()
        digest = hashlib.sha256(payload).hexdigest()
        before = first.setdefault(digest, r["page_id"]) if len(payload) >= 100 else r["page_id"]
        revisit = before != r["page_id"]
        want[r["page_id"]] = (len(payload), digest, "revisit" if revisit else "response", before if revisit else None)
    assert {r["page_id"]: tuple(r)[1:] for r in queries.archived_pages(spark, sf001).collect()} == want


def _shingles_of(texts):
    text, shingle, count, _ = weighted_shingles(texts)
    ends = np.searchsorted(text, np.arange(1, len(texts)))
    return np.split(shingle, ends), np.split(count, ends)


def test_rare_shingles_lose_no_similar_pair():
    draw = np.random.default_rng(3)
    for vocabulary in (4, 40, 4000) * 4:
        page = [f"w{i}" for i in draw.integers(0, vocabulary, draw.integers(1, 150))]
        texts = []
        for _ in range(30):
            words = list(page)
            for at in draw.integers(0, len(words), draw.integers(0, 6)):
                words[at:at + 1] = [[f"x{at}"], words[at:at + 8] * 2, []][at % 3]
            texts.append(" ".join(words) or "empty")
        shingles, counts = _shingles_of(texts)
        reach = pairs_in_reach(shingles, counts, 0.8)
        alike = [(a, b) for a in range(30) for b in range(a) if similarity(shingles[a], counts[a], shingles[b], counts[b]) >= 0.8]
        assert all(reach[a, b] and reach[b, a] for a, b in alike)


def test_pages_of_one_template_do_not_meet():
    template = " ".join(f"t{i}" for i in range(420))
    shingles, counts = _shingles_of([f"{template} " + " ".join(f"page{k}word{i}" for i in range(78)) for k in range(50)])
    assert similarity(shingles[0], counts[0], shingles[1], counts[1]) > 0.7
    assert not (pairs_in_reach(shingles, counts, 0.8) & ~np.eye(50, dtype=bool)).any()
