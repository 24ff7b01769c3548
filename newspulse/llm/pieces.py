"""SentencePiece encoding and decoding through a lattice of pieces."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from newspulse.llm.wordcache import WordCache, ragged

SPACE = "▁"
TEXTS_AT_ONCE = 1000
LONG_WORD = 200
_BASE, _SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20


class PieceTable:
    """The pieces of a model as arrays, small enough to travel with a task.

    ``kind`` is the model's: "bpe" merges the best neighbours first, "unigram"
    takes the path with the highest sum of scores.
    """

    def __init__(self, pieces: list[str], scores: list[float], first_byte: int, kind: str):
        self.kind, self.first_byte = kind, first_byte
        self.scores = np.array(scores)
        self.bytes = [p.replace(SPACE, " ").encode() for p in pieces]
        self.bytes[first_byte : first_byte + 256] = [bytes([b]) for b in range(256)]
        plain = [i for i in range(len(pieces)) if i >= first_byte + 256]
        self.longest = max(len(pieces[i]) for i in plain)
        keys = np.array([self._key(pieces[i]) for i in plain], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(plain)[order]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self._spread(self.keys)] = True

    @classmethod
    def read(cls, model_file: str, kind: str = "bpe") -> PieceTable:
        model = SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        first_byte = next(i for i in range(n) if model.is_byte(i))
        return cls([model.id_to_piece(i) for i in range(n)], [model.get_score(i) for i in range(n)], first_byte, kind)

    @staticmethod
    def _key(piece: str) -> int:
        key = 0
        for c in piece:
            key = (key * int(_BASE) + ord(c) + 1) % (1 << 64)
        return key

    @staticmethod
    def _spread(keys: np.ndarray) -> np.ndarray:
        return (keys * _SPREAD) >> np.uint64(64 - _FILTER_BITS)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The piece of each key, -1 where there is none."""
        out = np.full(len(keys), -1, np.int32)
        some = np.flatnonzero(self.maybe[self._spread(keys)])
        at = np.minimum(np.searchsorted(self.keys, keys[some]), len(self.keys) - 1)
        hit = self.keys[at] == keys[some]
        out[some[hit]] = self.ids[at[hit]]
        return out


def lattice(table: PieceTable, chars: np.ndarray, left: np.ndarray) -> np.ndarray:
    """For each character, the piece of each length that begins there, -1 for none.

    ``left`` counts the characters up to the end of the word.  The substrings
    of all words of one length are joined to the piece table at a time.
    """
    edges = np.full((len(chars), table.longest + 1), -1, np.int32)
    keys = np.zeros(len(chars), np.uint64)
    at = np.arange(len(chars))
    for length in range(1, table.longest + 1):
        at = at[left[at] >= length]
        keys[at] = keys[at] * _BASE + chars[at + length - 1] + np.uint64(1)
        edges[at, length] = table.find(keys[at])
    return edges


def _fold_best_path(table: PieceTable, edges: np.ndarray) -> np.ndarray:
    """Viterbi: where each piece of the best path ends, for words of one length."""
    n_words, n, _ = edges.shape
    unknown = table.scores.min() - 10.0
    best, came = np.full((n_words, n + 1), -np.inf), np.zeros((n_words, n + 1), int)
    best[:, 0] = 0
    for end in range(1, n + 1):
        for length in range(1, min(end, table.longest) + 1):
            piece = edges[:, end - length, length]
            score = np.where(piece >= 0, table.scores[piece], unknown if length == 1 else -np.inf) + best[:, end - length]
            better = score > best[:, end]
            best[better, end], came[better, end] = score[better], end - length
    ends, at = np.zeros((n_words, n), int), np.full(n_words, n)
    while (on := at > 0).any():
        start = came[on, at[on]]
        ends[on, start] = at[on]
        at[on] = start
    return ends


def _fold_merges(table: PieceTable, edges: np.ndarray) -> np.ndarray:
    """Merges: where each piece ends after the best neighbours have merged, again and again."""
    n_words, n, _ = edges.shape
    words, at = np.arange(n_words), np.arange(n)
    ends = np.tile(at + 1, (n_words, 1))
    todo = words
    while len(todo) and n > 1:
        end = ends[todo]
        after = np.where(end < n, np.take_along_axis(end, np.minimum(end, n - 1), 1), 0)
        length = after - at
        fits = (end > 0) & (length > 0) & (length <= table.longest)
        piece = edges[todo[:, None], at, np.where(fits, length, 0)]
        score = np.where(piece >= 0, table.scores[piece], -np.inf)
        best = score.argmax(1)
        row = np.arange(len(todo))
        merged = score[row, best] > -np.inf
        row, best, todo = row[merged], best[merged], todo[merged]
        ends[todo, end[row, best]] = 0
        ends[todo, best] = after[row, best]
    return ends


def _merge_long(table: PieceTable, edges: np.ndarray) -> np.ndarray:
    """``_fold_merges`` for one very long word, with a heap of neighbours."""
    n = len(edges)
    end, start_of = list(range(1, n + 1)), list(range(-1, n - 1))
    heap: list[tuple[float, int, int, int]] = []

    def offer(i: int) -> None:
        middle = end[i]
        if 0 < middle < n and end[middle] - i <= table.longest and (piece := edges[i, end[middle] - i]) >= 0:
            heapq.heappush(heap, (-table.scores[piece], i, middle, end[middle]))

    for i in range(n - 1):
        offer(i)
    while heap:
        _, i, middle, last = heapq.heappop(heap)
        if end[i] != middle or end[middle] != last:
            continue
        end[i], end[middle] = last, 0
        if last < n:
            start_of[last] = i
        offer(i)
        if start_of[i] >= 0:
            offer(start_of[i])
    return np.array(end)[None]


def encode_words(table: PieceTable, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The number of ids of each word, and all ids; unknown characters become byte pieces."""
    chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.array([len(w) for w in words])
    first = np.cumsum(sizes) - sizes
    left = np.repeat(first + sizes, sizes) - np.arange(len(chars))
    edges = lattice(table, chars, left)
    ends = np.zeros(len(chars), int)
    for n in np.unique(sizes):
        begins = first[sizes == n]
        at = begins[:, None] + np.arange(n)
        if table.kind == "unigram":
            ends[at] = _fold_best_path(table, edges[at])
        elif n <= LONG_WORD:
            ends[at] = _fold_merges(table, edges[at])
        else:
            for row in at:
                ends[row] = _merge_long(table, edges[row])
    at = np.flatnonzero(ends)
    word = np.repeat(np.arange(len(words)), sizes)[at]
    ids = edges[at, ends[at] - (at - first[word])]
    if (unknown := np.flatnonzero(ids < 0)).size:
        spelled = [chr(c).encode("utf-8", "surrogatepass") for c in chars[at[unknown]].tolist()]
        times = np.ones(len(ids), int)
        times[unknown] = [len(s) for s in spelled]
        begins = (np.cumsum(times) - times)[unknown]
        ids, word = np.repeat(ids, times), np.repeat(word, times)
        ids[ragged(begins, times[unknown])] = table.first_byte + np.frombuffer(b"".join(spelled), np.uint8)
    return np.bincount(word, minlength=len(words)), ids


def encoder(table: PieceTable) -> WordCache:
    """Texts to ids.  No piece crosses from a word to the next space or line feed."""
    cache = WordCache(f"{SPACE}+[^{SPACE}\n]*|\n|[^{SPACE}\n]+", lambda words: encode_words(table, words))
    plain = cache.encode
    cache.encode = lambda texts: plain([SPACE + t.replace(" ", SPACE) if t else "" for t in texts])
    return cache


def decode(table: PieceTable, lengths: np.ndarray, ids: np.ndarray) -> list[str]:
    """The texts of ids, of which text i has ``lengths[i]``."""
    ends = np.cumsum(lengths)
    joined = [b"".join(map(table.bytes.__getitem__, ids[e - n : e].tolist())) for n, e in zip(lengths.tolist(), ends.tolist())]
    return [j.decode("utf-8", "replace")[1:] for j in joined]


def encode_documents(docs: DataFrame, model_file: str | None = None, kind: str = "bpe") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``round_trip`` for every row of ``docs``.

    The ids are those of the SentencePiece library for the model.  Within a
    task, the distinct words of a batch are cut into all substrings up to the
    longest piece, these are joined to the piece table, and a fold over each
    word's edges picks its pieces.  ``round_trip`` tells whether the ids decode
    to the text; a text that holds the character U+2581 comes back with spaces
    in its place.  A null text has no ids, like an empty one.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names; only the driver reads it.
    """
    table = PieceTable.read(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), kind)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = encoder(table)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts = [t or "" for t in part["text"].to_pylist()]
                lengths, ids = cache.encode(texts)
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), ids)
                same = [a == b for a, b in zip(texts, decode(table, lengths, ids))]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(lengths), lists, pa.array(same)], ["doc_id", "n_tokens", "ids", "round_trip"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>, round_trip boolean")
