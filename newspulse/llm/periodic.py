"""Periodic runs of words: the same few words over and over again.

Crawled pages hold counters, menus and generated lists that repeat with a fixed
period.  A run is a stretch of words that repeats its first ``period`` words to
its end and that no neighbouring word extends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newspulse.llm.wordcache import ragged

MIN_WORDS, MIN_TIMES = 24, 3
# A run of at least 24 words and three periods repeats a stretch of this many words.
WINDOW = 16
PAIRS_AT_ONCE = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)

SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, kept_text string, "
    "n_dropped long"
)


def _may_repeat(hashes: np.ndarray) -> bool:
    """Whether some stretch of ``WINDOW`` words may occur twice; never a wrong no."""
    if len(hashes) <= WINDOW:
        return False
    width = 1
    while width < WINDOW:
        hashes = hashes[:-width] * _STEP + (hashes[width:] ^ (hashes[width:] >> np.uint64(31)))
        width *= 2
    hashes = np.sort(hashes)
    return bool((hashes[1:] == hashes[:-1]).any())


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``words`` in order, and the place of each suffix in that order.

    Sorted by their first word, then by 2, 4, 8 words and so on; suffixes that
    already have a place of their own are left alone.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.r_[True, words[order][1:] != words[order][:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    width = 1
    while True:
        alone = new & np.r_[new[1:], True]
        places = np.flatnonzero(~alone)
        if not len(places):
            return order, rank
        suffix = order[places]
        after = np.where(suffix + width < n, rank[np.minimum(suffix + width, n - 1)] + 1, 0)
        group = rank[suffix]
        by = np.lexsort((after, group))
        suffix, after, group = suffix[by], after[by], group[by]
        order[places] = suffix
        first = np.r_[True, (group[1:] != group[:-1]) | (after[1:] != after[:-1])]
        new[places] = first
        rank[suffix] = places[first][np.cumsum(first) - 1]
        width *= 2


def common_prefixes(words: list[int], order: list[int], rank: list[int]) -> list[int]:
    """How many words each suffix shares with the one before it in ``order``."""
    n, shared, out = len(words), 0, [0] * len(words)
    for i, place in enumerate(rank):
        if not place:
            shared = 0
            continue
        j = order[place - 1]
        most = n - max(i, j)
        while shared < most and words[i + shared] == words[j + shared]:
            shared += 1
        out[place] = shared
        if shared:
            shared -= 1
    return out


def _intervals(prefixes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each place, where the suffixes begin and end that share its common prefix.

    The place itself divides that interval in two: suffixes before it and from
    it on.
    """
    n = len(prefixes)
    begins, ends, stack = [0] * n, [n] * n, []
    for place, depth in enumerate(prefixes):
        while stack and prefixes[stack[-1]] > depth:
            ends[stack.pop()] = place
        begins[place] = stack[-1] if stack else 0
        stack.append(place)
    return np.array(begins), np.array(ends)


def _squares(order: np.ndarray, rank: np.ndarray, prefixes: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and period of every stretch that is repeated at once and goes on differently.

    Suffixes i and i + p that share exactly p words are divided at a place of
    depth p.  So for every place the smaller of its two sides is gone through,
    and the suffix ``p`` words before or after is looked up on the other side:
    n log n lookups in all.
    """
    begins, ends = _intervals(prefixes)
    depth = np.array(prefixes)
    places = np.flatnonzero((depth > 0) & (depth <= len(order) // 2))
    left = places - begins[places] <= ends[places] - places
    low = np.where(left, begins[places], places)
    size = np.where(left, places, ends[places]) - low
    cuts = np.searchsorted(np.cumsum(size), np.arange(PAIRS_AT_ONCE, size.sum() + PAIRS_AT_ONCE, PAIRS_AT_ONCE))
    for a, b in zip(np.r_[0, cuts], np.r_[cuts, len(places)]):
        if a == b:
            continue
        suffix = order[ragged(low[a:b], size[a:b])]
        of = np.repeat(np.arange(a, b), size[a:b])
        period, place = depth[places[of]], places[of]
        from_, to = np.where(left[of], place, begins[place]), np.where(left[of], ends[place], place)
        for other in (suffix + period, suffix - period):
            there = (other >= 0) & (other < len(order))
            at = rank[np.where(there, other, 0)]
            hit = there & (at >= from_) & (at < to)
            yield np.minimum(suffix, other)[hit], period[hit]


def _start(words: np.ndarray, start: int, period: int) -> int:
    """Rotate a square to the left as long as it stays one; where the last begins."""
    step = 64
    while start:
        low = max(0, start - step)
        differs = np.flatnonzero(words[low:start] != words[low + period : start + period])
        if len(differs):
            return low + int(differs[-1]) + 1
        start, step = low, step * 2
    return 0


def periodic_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_times: int = MIN_TIMES) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run in ``words``, by start and period.

    Runs have at least ``min_words`` words and ``min_times`` (2 or more) periods.
    """
    order, rank = suffix_array(words)
    prefixes = common_prefixes(words.tolist(), order.tolist(), rank.tolist())
    found = list(_squares(order, rank, prefixes))
    if not found:
        return []
    starts, periods = (np.concatenate(x) for x in zip(*found))
    by_end: dict[int, list[tuple[int, int]]] = {}
    for i in np.argsort(periods, kind="stable").tolist():
        start, period = int(starts[i]), int(periods[i])
        runs = by_end.setdefault(start + 2 * period, [])
        # Two, three and more periods of a run known by its smallest period end there too.
        if not any(period % q == 0 and s <= start for s, q in runs):
            runs.append((_start(words, start, period), period))
    runs = [(s, end - s, q) for end, ends in by_end.items() for s, q in ends]
    return sorted((r for r in runs if r[1] >= max(min_words, min_times * r[2])), key=lambda r: (r[0], r[2]))


def _described(text: bytes | None, min_words: int, min_times: int) -> tuple[int, list[dict], str | None, int]:
    words = (text or b"").split()
    n = len(words)
    runs = []
    # With other limits a run need not repeat a whole window, so every text is searched.
    repeats = min_words * (min_times - 1) // min_times
    if n >= min_words and (repeats < WINDOW or _may_repeat(np.fromiter(map(hash, words), np.int64, n).view(np.uint64))):
        numbers: dict[bytes, int] = {}
        runs = periodic_runs(np.array([numbers.setdefault(w, len(numbers)) for w in words]), min_words, min_times)
    if runs:
        change = np.zeros(n + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()
        words = [words[i] for i in kept]
    described = [{"start": s, "length": length, "period": p} for s, length, p in runs]
    return n, described, None if text is None else b" ".join(words), n - len(words)


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_times: int = MIN_TIMES) -> DataFrame:
    """Each document's periodic runs, and its text without their repeats.

    Words are what ASCII white space divides.  Returns a row for every row of
    ``docs``: ``doc_id``, ``n_words``, ``runs`` (``start`` as a word number from
    0, ``length`` and smallest ``period`` in words, ordered by start and period),
    ``kept_text`` (the words without those after a run's first period, joined by
    one space) and ``n_dropped``.  A null text has no words and stays null.

    Only texts in which a stretch of 16 words occurs twice can hold a run of 24
    words and three periods; the others cost one hash a word.  The rest get a
    suffix array each, whose intervals of common prefixes give every repeated
    stretch once, at the end of its run.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                rows = [_described(t.as_py(), min_words, min_times) for t in part["text"]]
                n, runs, texts, dropped = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].cast(pa.int64()),
                        pa.array(n, pa.int64()),
                        pa.array(runs, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                        pa.array(texts, pa.binary()).view(pa.string()),
                        pa.array(dropped, pa.int64()),
                    ],
                    ["doc_id", "n_words", "runs", "kept_text", "n_dropped"],
                )

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(search, SCHEMA)
