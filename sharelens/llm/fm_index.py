"""A compressed full-text index over sequences of word numbers."""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits with the number of ones before any position."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def rank(self, ends: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word, bit = ends >> 6, (ends & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class FMIndex:
    """Backward search over sequences of positive numbers.

    The Burrows-Wheeler transform of the sequences, each ended by a mark of
    its own that sorts before all numbers, is kept as a wavelet tree with one
    bit vector per level.
    """

    def __init__(self, text: np.ndarray) -> None:
        """``text`` holds the sequences one after the other, each followed by 0."""
        self.order = suffix_order(text)
        last = text[self.order - 1]
        size = int(text.max(initial=0)) + 1
        self.levels = []
        for level in range(size.bit_length() - 1, -1, -1):
            bits = (last >> level & 1).astype(bool)
            self.levels.append((level, BitVector(bits)))
            last = np.concatenate([last[~bits], last[bits]])
        counts = np.bincount(text, minlength=size)
        self.smaller = np.cumsum(counts) - counts
        self.base = self._descend(np.arange(size), np.zeros(size, np.int64))

    def _descend(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        for level, bits in self.levels:
            ones = bits.rank(ends)
            ends = np.where(symbols >> level & 1 == 1, bits.zeros + ones, ends - ones)
        return ends

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that begin with a symbol and then what was matched so far."""
        shift = self.smaller[symbols] - self.base[symbols]
        return self._descend(symbols, low) + shift, self._descend(symbols, high) + shift


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the length they are compared over."""
    marks = text == 0
    rank = np.where(marks, np.cumsum(marks), text.astype(np.int64) + int(marks.sum()))
    step, size = 1, len(text)
    while True:
        after = np.zeros(size, np.int64)
        after[:-step] = rank[step:]
        after[marks] = 0
        key = rank * (int(rank.max(initial=0)) + 1) + after
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[True], key[order[1:]] != key[order[:-1]]]) if size else np.zeros(0, bool)
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(fresh)
        step *= 2
        if fresh.all() or step >= size:
            return order


def first_seen(text: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """For each position the smallest owner of a place where its window begins too.

    ``text`` is as for ``FMIndex``; the owner of a position is that of its
    sequence. Positions whose window would leave the sequence keep their owner.
    Searching backwards from each window's end stops once one match is left,
    which is the window itself.
    """
    index, size = FMIndex(text), len(text)
    marks = np.flatnonzero(text == 0)
    room = marks[np.searchsorted(marks, np.arange(size))] - np.arange(size)
    starts = np.flatnonzero(room >= window)
    low, high = np.zeros(len(starts), np.int64), np.full(len(starts), size)
    for step in range(window - 1, -1, -1):
        low, high = index.extend(text[starts + step], low, high)
        shared = high - low > 1
        starts, low, high = starts[shared], low[shared], high[shared]
    first = owner.copy()
    if len(starts):
        ranges, which = np.unique(low, return_inverse=True)
        ends = np.zeros(len(ranges), np.int64)
        ends[which] = high
        ordered = np.append(owner[index.order], np.iinfo(np.int64).max)
        least = np.minimum.reduceat(ordered, np.stack([ranges, ends], axis=1).ravel())[::2]
        first[starts] = least[which]
    return first
