"""Language identification by piece probabilities, summed over all segmentations.

A word can be cut into pieces of a fixed vocabulary in many ways.  Each language
has its own probability for every piece; the probability of a word is the sum,
over all ways to cut it, of the product of its pieces' probabilities.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from newspulse.llm.pieces import SPACE, PieceTable, lattice

UNDETERMINED = "und"
# Words are scored in parts of this many characters, so that no product underflows.
PART = 32
MAX_WORDS = 400_000
CHARS_AT_ONCE = 4_000_000
UNKNOWN, SMOOTHING = 1e-7, 0.05
_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """``probabilities[piece, language]``, with a last row of zeros for what is no piece."""

    languages: list[str]
    table: PieceTable
    probabilities: np.ndarray


def _parts(words: list[str]) -> tuple[list[str], np.ndarray]:
    """Words with the mark of a word's beginning, cut into parts, and the word of each part."""
    marked = [SPACE + w for w in words]
    parts = [[m] if len(m) <= PART else [m[i : i + PART] for i in range(0, len(m), PART)] for m in marked]
    return list(chain.from_iterable(parts)), np.repeat(np.arange(len(words)), [len(p) for p in parts])


def _by_length(table: PieceTable, parts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers and lattices (word, begin, length -> piece) of parts of one length at a time."""
    sizes = np.array([len(p) for p in parts])
    for n in np.unique(sizes):
        those = np.flatnonzero(sizes == n)
        for at in range(0, len(those), 20_000):
            some = those[at : at + 20_000]
            chars = np.frombuffer("".join(parts[i] for i in some).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
            left = np.tile(np.arange(n, 0, -1), len(some))
            yield some, lattice(table, chars, left).reshape(len(some), n, -1)


def _edge(probabilities: np.ndarray, edges: np.ndarray, begin: int, length: int) -> np.ndarray:
    """Probability, in each language, of the piece that covers these characters."""
    piece = edges[:, begin, length]
    p = probabilities[piece]
    return np.where(piece[:, None] < 0, UNKNOWN, p) if length == 1 else p


def _forward(probabilities: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Summed probability of all ways to cut the first 0, 1, 2 and more characters."""
    words, n, longest = edges.shape
    total = np.zeros((n + 1, words, probabilities.shape[1]))
    total[0] = 1
    for end in range(1, n + 1):
        for length in range(1, min(end, longest - 1) + 1):
            total[end] += total[end - length] * _edge(probabilities, edges, end - length, length)
    return total


def word_scores(model: LanguageModel, words: list[str]) -> np.ndarray:
    """Log probability of each word in each language."""
    parts, word = _parts(words)
    scores = np.zeros((len(parts), len(model.languages)))
    for some, edges in _by_length(model.table, parts):
        scores[some] = np.log(_forward(model.probabilities, edges)[-1])
    out = np.zeros((len(words), len(model.languages)))
    np.add.at(out, word, scores)
    return out


def expected_pieces(model: LanguageModel, words: list[str], counts: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``words``, which each language has ``counts`` times.

    Every way to cut a word counts with its share of the word's probability:
    the sum over the ways to cut what is before a piece, times the piece, times
    the sum over the ways to cut what follows it.
    """
    parts, word = _parts(words)
    out = np.zeros_like(model.probabilities)
    for some, edges in _by_length(model.table, parts):
        _, n, longest = edges.shape
        before = _forward(model.probabilities, edges)
        after = np.zeros_like(before)
        after[n] = counts[word[some]] / before[n]
        for end in range(n, 0, -1):
            for length in range(1, min(end, longest - 1) + 1):
                through = _edge(model.probabilities, edges, end - length, length) * after[end]
                after[end - length] += through
                piece = edges[:, end - length, length]
                known = piece >= 0
                share = through * before[end - length]
                for k in range(out.shape[1]):
                    out[:, k] += np.bincount(piece[known], share[known, k], len(out))
    return out


def _smoothed(expected: np.ndarray) -> np.ndarray:
    expected = expected + SMOOTHING
    expected[-1] = 0
    return expected / expected.sum(0)


def fit_languages(
    docs: DataFrame, model_file: str | None = None, sample: int = 4000, rounds: int = 3
) -> LanguageModel:
    """Learn piece probabilities from ``text`` and ``lang`` of ``docs``.

    Of each language, ``sample`` documents on average are used, or all if there
    are fewer, whole ones, drawn by a hash of ``doc_id``; rows without text or
    language teach nothing.  Their distinct words are counted by language, and each of ``rounds`` rounds
    expects the pieces of all words from the probabilities so far and makes
    these the new ones.  The driver receives one number for each piece and
    language.  The vocabulary is ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names, unless ``model_file`` is given.
    """
    table = PieceTable.read(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL")
    size = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(size)
    of = F.element_at(F.create_map(*chain.from_iterable((F.lit(k), F.lit(n)) for k, n in size.items())), F.col("lang")) if size else F.lit(1)
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), of) < sample)
    words = drawn.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit("\\p{L}+"), 0)).alias("word"))
    counted = words.groupBy("word").pivot("lang", languages or [""]).count().toDF("word", *map(str, range(len(languages) or 1))).checkpoint()
    model = LanguageModel(languages, table, _smoothed(np.ones((len(table.bytes) + 1, len(languages)))))

    def expect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(model.probabilities)
        for frame in frames:
            total += expected_pieces(model, frame["word"].tolist(), frame.drop(columns="word").fillna(0).to_numpy(float))
        piece, language = np.nonzero(total)
        yield pd.DataFrame({"piece": piece, "language": language, "expected": total[piece, language]})

    for _ in range(rounds if languages else 0):
        sums = counted.mapInPandas(expect, "piece int, language int, expected double").groupBy("piece", "language").agg(F.sum("expected").alias("expected")).toPandas()
        expected = np.zeros_like(model.probabilities)
        expected[sums["piece"], sums["language"]] = sums["expected"]
        model = LanguageModel(languages, table, _smoothed(expected))
    return model


class _Scorer:
    """Scores of texts; each distinct word is scored once until the cache is full."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._clear()

    def _clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)))

    def __call__(self, texts: list[str]) -> np.ndarray:
        if len(self.numbers) > MAX_WORDS:
            self._clear()
        numbers, known = self.numbers, len(self.numbers)
        found = [[numbers.setdefault(w, len(numbers)) for w in _WORD.findall(t.lower())] for t in texts]
        if len(numbers) > known:
            self.scores = np.concatenate([self.scores, word_scores(self.model, list(numbers)[known:])])
        return np.array([self.scores[f].sum(0) for f in found]).reshape(len(texts), -1)


def _groups(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Where to cut a batch so that a group has one text or a bounded number of characters."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > CHARS_AT_ONCE:
            yield start, i
            start, size = i, 0
        size += len(text or "")
    yield start, len(texts)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` in place of columns of these names.

    ``lang_pred`` is the language in which the whole text is most probable, the
    first by code of equal ones, and ``score`` its share of the probability in
    all languages.  A null text, one without a letter, and every text if the
    model knows no language is ``und`` with score 0.
    """
    docs = docs.drop("lang_pred", "score")
    columns = docs.columns
    lettered = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in _groups(texts) if texts else ():
                part = batch.slice(a, b - a)
                languages, shares = [UNDETERMINED] * (b - a), np.zeros(b - a)
                some = np.flatnonzero(part["_lettered"].to_numpy(zero_copy_only=False)) if model.languages else []
                if len(some):
                    scores = scorer([texts[a + i] for i in some])
                    best = scores.argmax(1)
                    shares[some] = 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)
                    for i, k in zip(some.tolist(), best.tolist()):
                        languages[i] = model.languages[k]
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in columns), pa.array(languages), pa.array(shares)], [*columns, "lang_pred", "score"]
                )

    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.withColumn("_lettered", lettered).mapInArrow(predict, schema)
