"""Compression of token ids in blocks: mixed contexts drive a range coder.

Many blocks are coded side by side, one id of each at a time, so that every
step is a numpy operation over all blocks.  No block needs another to be read.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096
SLOTS = 512
TOTAL_BITS = 12
REFRESH = 256
# An id is coded as one event: order 2 is right, order 1 is right, it is one of
# the block's frequent ids, or it lies in one of the ranges that begin at LITERAL_FROM.
# In the last case so many low bits follow as they are.
LITERAL_FROM, LITERAL_BITS = [0, *(1 << np.arange(8, 20)), 0], [8, *range(8, 20), 28]
GUESSES, CONTEXTS, EVENTS = 2, 3, 32
LITERAL = EVENTS - len(LITERAL_BITS)
FREQUENT = LITERAL - GUESSES
LOW_BITS = np.array([0] * LITERAL + LITERAL_BITS)
# The event of a literal by its number of bits.
LITERAL_EVENT = LITERAL + np.clip(np.arange(29) - 8, 0, len(LITERAL_BITS) - 1)
_U = np.uint64
_TOP, _BOTTOM, _WORD = _U(1 << 32), _U(1 << 24), _U(32)
_LOW_MASKS = (1 << LOW_BITS) - 1


class _Contexts:
    """What each block has seen so far, and so the odds of what comes next.

    Order 2 and order 1 predict the id that last followed the same two ids or
    the same id; order 0 knows how often each of the block's frequent ids came.
    The odds mix the counts of events seen while the predictions agreed as they
    do now with all counts.
    """

    def __init__(self, blocks: int):
        self.row = np.arange(blocks) * SLOTS
        self.context_row = np.arange(blocks) * CONTEXTS
        self.after_two, self.after_one = np.full(blocks * SLOTS, -1, np.int32), np.full(blocks * SLOTS, -1, np.int32)
        self.last, self.one, self.two = np.zeros(blocks, int), self.row, self.row
        self.counts = np.ones(blocks * CONTEXTS * EVENTS, np.float32)
        self.recent, self.n_recent, self.seen = np.empty((REFRESH, blocks), int), 0, 0

    def predict(self) -> None:
        if self.seen % REFRESH == 0 or self.seen & (self.seen - 1) == 0:
            self._refresh()
        self.seen += 1
        self.two_says, self.one_says = self.after_two.take(self.two), self.after_one.take(self.one)
        known = self.two_says >= 0
        self.context = self.context_row + known + (known & (self.two_says == self.one_says))

    def _refresh(self) -> None:
        self.counts += (8 * np.bincount(self.recent[: self.n_recent].ravel(), minlength=len(self.counts))).astype(np.float32)
        self.n_recent = 0
        counts = self.counts.reshape(-1, CONTEXTS, EVENTS)
        whole = counts.sum(1, keepdims=True)
        odds = counts * (0.8 / counts.sum(2, keepdims=True)) + whole * (0.2 / whole.sum(2, keepdims=True))
        sizes = 1 + (odds * ((1 << TOTAL_BITS) - EVENTS)).astype(np.uint16)
        self.ends = np.cumsum(sizes, 2, dtype=np.uint16).reshape(-1, EVENTS)
        self.ends[:, -1] = 1 << TOTAL_BITS
        self.begins = np.zeros_like(self.ends)
        self.begins[:, 1:] = self.ends[:, :-1]

    def span(self, event: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the events; return where their shares of the odds begin, and the shares."""
        at = self.context * EVENTS + event
        self.recent[self.n_recent] = at
        self.n_recent += 1
        begin = self.begins.take(at)
        return begin.astype(_U), (self.ends.take(at) - begin).astype(_U)

    def update(self, ids: np.ndarray) -> None:
        self.after_two[self.two] = ids
        self.after_one[self.one] = ids
        self.one = self.row + (ids & (SLOTS - 1))
        self.two = self.row + ((self.last * 31 + ids * 1009) & (SLOTS - 1))
        self.last = ids


class _Range:
    """Low end and width of each block's interval, in 64 bits; 32 leave at a time."""

    def __init__(self, blocks: int):
        self.low, self.width = np.zeros(blocks, _U), np.full(blocks, (1 << 64) - 1, _U)

    def narrow(self, unit: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Take ``size`` units from ``begin``; return the blocks whose upper 32 bits are settled."""
        self.low = self.low + unit * begin
        self.width = unit * size
        small = self.width < _BOTTOM
        settled = (self.low ^ (self.low + self.width)) < _TOP
        if (cut := small & ~settled).any():
            self.width[cut] = (~self.low[cut] + _U(1)) & (_BOTTOM - _U(1))
        return np.flatnonzero(settled | small)

    def shift(self, at: np.ndarray) -> None:
        self.low[at] <<= _WORD
        self.width[at] <<= _WORD


class _Words:
    """32-bit words that are added to some of the blocks at a time."""

    def __init__(self, blocks: int, most: int):
        self.words, self.first = np.empty(blocks * most, np.uint32), np.arange(blocks) * most
        self.next = self.first.copy()

    def add(self, at: np.ndarray, words: np.ndarray) -> None:
        place = self.next[at]
        self.words[place] = words
        self.next[at] = place + 1

    def of(self, block: int) -> np.ndarray:
        return self.words[self.first[block] : self.next[block]]


def _frequent_ids(ids: np.ndarray) -> np.ndarray:
    """The most frequent ids of each row, in ascending order of their counts."""
    ordered = np.sort(ids, 1).astype(int)
    begins = np.flatnonzero(np.diff(ordered, axis=1, prepend=-1))
    keys = np.zeros(ids.size, int)
    keys[begins] = np.diff(begins, append=ids.size) << 32 | ordered.ravel()[begins]
    found = np.sort(keys.reshape(ids.shape), 1)[:, -FREQUENT:] & 0xFFFFFFFF
    return np.pad(found, ((0, 0), (FREQUENT - found.shape[1], 0)))


def encode_blocks(ids: np.ndarray) -> list[np.ndarray]:
    """The 32-bit words of each row of ``ids``, a block each; ids are below 2**28.

    A block is the number of words from its range coder, its frequent ids, these
    words, and the low bits of its other ids.
    """
    blocks, n = ids.shape
    contexts, coder = _Contexts(blocks), _Range(blocks)
    coded, low_bits = _Words(blocks, n + 2), _Words(blocks, n + 1)
    waiting, n_waiting = np.zeros(blocks, int), np.zeros(blocks, int)
    frequent = _frequent_ids(ids)
    frequent_row = np.arange(blocks) * FREQUENT
    rank_at = np.zeros(blocks * SLOTS, np.uint8)
    rank_at[contexts.row[:, None] + (frequent & (SLOTS - 1))] = np.arange(FREQUENT)

    for value in np.ascontiguousarray(ids.T).astype(int):
        contexts.predict()
        event = LITERAL_EVENT.take(np.frexp(value.astype(float))[1])
        rank = rank_at.take(contexts.row + (value & (SLOTS - 1)))
        event = np.where(frequent.take(frequent_row + rank) == value, GUESSES + rank, event)
        event = np.where(value == contexts.one_says, 1, event)
        event = np.where(value == contexts.two_says, 0, event)
        settled = coder.narrow(coder.width >> _U(TOTAL_BITS), *contexts.span(event))
        coded.add(settled, coder.low[settled] >> _WORD)
        coder.shift(settled)
        waiting |= (value & _LOW_MASKS.take(event)) << n_waiting
        n_waiting += LOW_BITS.take(event)
        full = np.flatnonzero(n_waiting >= 32)
        low_bits.add(full, waiting[full] & 0xFFFFFFFF)
        waiting[full] >>= 32
        n_waiting[full] -= 32
        contexts.update(value)
    everything = np.arange(blocks)
    for _ in range(2):
        coded.add(everything, coder.low >> _WORD)
        coder.shift(everything)
    low_bits.add(everything, waiting)
    sizes = coded.next - coded.first
    return [np.concatenate([sizes[i : i + 1], frequent[i], coded.of(i), low_bits.of(i)]).astype(np.uint32) for i in range(blocks)]


def decode_blocks(words: list[np.ndarray], n: int) -> np.ndarray:
    """The blocks of ``n`` ids that ``encode_blocks`` made into ``words``."""
    blocks = len(words)
    contexts, coder = _Contexts(blocks), _Range(blocks)
    sizes = np.array([len(w) for w in words])
    data = np.concatenate([*words, np.zeros(2, np.uint32)]).astype(_U)
    pairs = data[:-1] | data[1:] << _WORD
    begins, last = np.cumsum(sizes) - sizes, len(data) - 1
    next_word = begins + 1 + FREQUENT
    next_bit = 32 * (next_word + data[begins].astype(int))
    # What each event says, apart from guesses and low bits.
    says = np.zeros((blocks, EVENTS), int)
    says[:, GUESSES:LITERAL] = data[begins[:, None] + np.arange(1, 1 + FREQUENT)]
    says[:, LITERAL:] = LITERAL_FROM
    says_row = np.arange(blocks) * EVENTS
    code = (data[next_word] << _WORD) | data[next_word + 1]
    next_word += 2
    ids = np.empty((n, blocks), np.uint32)

    for row in range(n):
        contexts.predict()
        unit = coder.width >> _U(TOTAL_BITS)
        place = np.minimum((code - coder.low) // unit, _U((1 << TOTAL_BITS) - 1)).astype(np.uint16)
        # The number of events that end at or before the place: EVENTS bits a block.
        before = contexts.ends.take(contexts.context, 0) <= place[:, None]
        event = np.bitwise_count(np.packbits(before).view(np.uint32)).astype(int)
        settled = coder.narrow(unit, *contexts.span(event))
        word = next_word[settled]
        code[settled] = (code[settled] << _WORD) | data[np.minimum(word, last)]
        next_word[settled] = word + 1
        coder.shift(settled)
        low_bits = (pairs.take(next_bit >> 5, mode="clip") >> (next_bit & 31).astype(_U)).astype(int) & _LOW_MASKS.take(event)
        next_bit += LOW_BITS.take(event)
        value = says.take(says_row + event) | low_bits
        value = np.where(event == 1, contexts.one_says, value)
        value = np.where(event == 0, contexts.two_says, value)
        contexts.update(value)
        ids[row] = value
    return np.ascontiguousarray(ids.T)
