"""Encoding of batches of texts through their distinct words."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import chain

import numpy as np

MAX_WORDS = 400_000


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every run, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class _Numbers(dict):
    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordCache:
    """Encode texts whose codes are those of their words, one after the other.

    ``pattern`` cuts a text into words.  ``encode`` turns a list of words into
    their numbers of ids and all ids; it sees each word once until the cache
    holds ``MAX_WORDS``, when the cache starts anew.
    """

    def __init__(self, pattern: str, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.words_of, self.encode_words = re.compile(pattern).findall, encode
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and all ids."""
        if len(self.numbers) > MAX_WORDS:
            self._clear()
        known = len(self.numbers)
        words = [self.words_of(t) for t in texts]
        found = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64)
        if len(self.numbers) > known:
            lengths, ids = self.encode_words(list(self.numbers)[known:])
            self.ids, self.lengths = np.concatenate([self.ids, ids.astype(np.int32)]), np.concatenate([self.lengths, lengths])
        lengths = self.lengths[found]
        ids = self.ids[ragged((np.cumsum(self.lengths) - self.lengths)[found], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0, *map(len, words)])]
        return np.diff(ends), ids
