"""Weighted word shingles and ProbMinHash signatures of whole batches of texts."""

from __future__ import annotations

import hashlib

import numpy as np

WIDTH = 5
_A, _B = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x100000001B3
_INVERSE = pow(_BASE, -1, 1 << 64)
# Letters, digits and every byte of a character beyond ASCII belong to words.
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * _A
    x = (x ^ (x >> np.uint64(27))) * _B
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, in order, and the number of its text."""
    encoded = [t.lower().encode() for t in texts]
    joined = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    inside = _IN_WORD[joined]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum((joined + np.uint64(1)) * _powers(_BASE, len(joined)), dtype=np.uint64)])
    hashes = _mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(joined) + 1)[starts] + (ends - starts).astype(np.uint64))
    begins = np.cumsum([0] + [len(e) + 1 for e in encoded])
    return hashes, np.searchsorted(begins, starts, "right") - 1


def weighted_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes | None]]:
    """Distinct shingles of each text: text number, hash and count, sorted.

    A shingle is five successive words, all words of a shorter text.  Also
    gives each text a digest of its words in order, null if it has none.
    """
    hashes, text = _word_hashes(texts)
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    digests = [hashlib.blake2b(hashes[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(bounds, bounds[1:])]
    last = bounds[text + 1]
    at = np.arange(len(hashes))
    mixed = np.zeros(len(hashes), np.uint64)
    for k in range(WIDTH):
        there = at + k < last
        mixed = np.where(there, _mix(mixed + _STEP) + hashes[np.minimum(at + k, len(hashes) - 1)] if len(hashes) else mixed, mixed)
    full = (at + WIDTH <= last) | (at == bounds[text])
    text, mixed = text[full], _mix(mixed[full])
    order = np.lexsort((mixed, text))
    text, mixed = text[order], mixed[order]
    new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (mixed[1:] != mixed[:-1])][: len(text)])
    return text[new], mixed[new], np.diff(np.r_[new, len(text)]), digests


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """ProbMinHash: ``size`` components a text; two agree with the probability Jaccard similarity.

    Every shingle arrives again and again, after exponential waits with its
    weight as rate, each time at a random component; a component keeps its
    earliest arrival.  A shingle is dropped as soon as it can only come later
    than what every component of its text has.
    """
    first = np.full(n_texts * size, np.inf)
    out = np.zeros(n_texts * size, np.uint64)
    time, state = np.zeros(len(text)), shingle
    while len(text):
        state = state + _STEP
        draw = _mix(state)
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / weight
        slot = text * size + (_mix(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = time == first[slot]
        out[slot[won]] = shingle[won]
        on = time < first.reshape(n_texts, size).max(1)[text]
        text, shingle, weight, time, state = text[on], shingle[on], weight[on], time[on], state[on]
    return out.reshape(n_texts, size)


def similarity(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """Exact probability Jaccard similarity of sorted shingles ``a``, ``b`` with weights ``x``, ``y``.

    The sum, over common shingles i, of 1 / sum_j max(x_j / x_i, y_j / y_i); for
    equal weights, shared shingles over all shingles.
    """
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    only_x, only_y = x.sum() - x[i].sum(), y.sum() - y[j].sum()
    x, y = x[i], y[j]
    ratio, which = np.unique(x / y, return_inverse=True)
    scale = np.array([np.maximum(x, r * y).sum() + only_x + r * only_y for r in ratio])
    return float((x / scale[which]).sum())


def pairs_in_reach(shingles: list[np.ndarray], counts: list[np.ndarray], least: float) -> np.ndarray:
    """A matrix that is true for every two texts whose ``similarity`` can be ``least`` or more.

    If common shingles hold the shares P and Q of two texts' weights, their
    similarity is at most 1 / (1/P + 1/Q - 1).  So both shares are at least
    ``least``, and one is at least 2 * least / (1 + least).  With every text's
    shingles in one order, the first common one then comes before the rest of
    these shares: in the first fifth of either text and the first ninth of one,
    for 0.8.  Rare shingles go first, so that pages of one template, alike in
    most but not enough of their words, do not meet.
    """
    n = len(shingles)
    row = np.repeat(np.arange(n), [len(s) for s in shingles])
    weight = np.concatenate([c / c.sum() for c in counts])
    _, value, texts = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    order = np.lexsort((value, texts[value], row))
    row, weight, value = row[order], weight[order], value[order]
    before = np.cumsum(weight) - weight - row
    wide = (before <= 1 - least + 1e-6) & (texts[value] > 1)
    row, value, near = row[wide], value[wide], before[wide] <= (1 - least) / (1 + least) + 1e-6
    value = np.unique(value, return_inverse=True)[1]
    order = np.argsort(value, kind="stable")
    row, value, near = row[order], value[order], near[order]
    reach = np.zeros((n, n), bool)
    for start in range(0, int(value.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(value, (start, start + 4096)))
        has = np.zeros((2, n, 4096), np.float32)
        has[0, row[part], value[part] - start] = 1
        has[1, row[part], value[part] - start] = near[part]
        reach |= has[1] @ has[0].T > 0
    return reach | reach.T
