"""Compressed full-text index of many short token sequences: a BWT in a wavelet tree."""

from __future__ import annotations

import numpy as np


class _Bits:
    """A packed bit array with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, dtype=bool)), bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FmIndex:
    """Index of the sequences ``symbols[first[i]:first[i + 1]]`` with symbols from 1 on.

    A pattern's places in suffix order form one interval, which a backward search narrows
    by one symbol at a time. Each step costs a few bit counts per level of the wavelet
    tree, whatever the size of the text.
    """

    def __init__(self, symbols: np.ndarray, first: np.ndarray):
        sizes = np.diff(first)
        self.sequence = np.repeat(np.arange(len(sizes)), sizes + 1)
        text = np.zeros(len(symbols) + len(sizes), dtype=np.int64)  # a 0 ends each sequence
        text[np.arange(len(symbols)) + np.repeat(np.arange(len(sizes)), sizes)] = symbols
        self.places = self._suffix_order(text, int(sizes.max(initial=0)))
        bwt = text[self.places - 1]
        self.counts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=2))])
        self.depth = max(1, int(text.max(initial=0)).bit_length())
        self.levels: list[tuple[_Bits, int]] = []
        begin = np.arange(len(self.counts) - 1) * 0  # where each symbol's run starts after the last level
        for level in range(self.depth - 1, -1, -1):
            ones = (bwt >> level) & 1 == 1
            bits, zeros = _Bits(ones), int(len(ones) - np.count_nonzero(ones))
            self.levels.append((bits, zeros))
            high = (np.arange(len(begin)) >> level) & 1 == 1
            passed = bits.ones(begin)
            begin = np.where(high, zeros + passed, begin - passed)
            bwt = np.concatenate([bwt[~ones], bwt[ones]])
        self.begin = begin

    @staticmethod
    def _suffix_order(text: np.ndarray, longest: int) -> np.ndarray:
        """Start of every suffix in sorted order; each end mark is a symbol of its own."""
        marks = np.flatnonzero(text == 0)
        rank = text + len(marks)
        rank[marks] = np.arange(len(marks))
        width = 1
        while True:
            ahead = np.zeros(len(rank), dtype=np.int64)
            ahead[:-width] = rank[width:] + 1
            key = rank * (len(rank) + int(rank.max(initial=0)) + 2) + ahead
            order = np.argsort(key, kind="stable")
            steps = np.diff(key[order]) > 0
            rank = np.empty(len(order), dtype=np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(steps)])
            width *= 2
            if steps.all() or width > longest + 1:
                return order

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of ``symbol`` + pattern from the intervals of the patterns."""
        down = symbol
        for level, (bits, zeros) in zip(range(self.depth - 1, -1, -1), self.levels):
            one = (down >> level) & 1 == 1
            a, b = bits.ones(low), bits.ones(high)
            low = np.where(one, zeros + a, low - a)
            high = np.where(one, zeros + b, high - b)
        shift = self.counts[symbol] - self.begin[symbol]
        return low + shift, high + shift

    def matches(self, symbols: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics of a text, cut off at ``width``.

        For each end, the length up to which the symbols before it also occur at a second
        place of the index, and the interval of those ``width`` long (else an empty one).
        All searches advance together and leave once a single place is left.
        """
        length = np.zeros(len(ends), dtype=np.int64)
        low, high = np.zeros(len(ends), dtype=np.int64), np.zeros(len(ends), dtype=np.int64)
        alive = np.arange(len(ends))
        a, b = np.zeros(len(ends), dtype=np.int64), np.full(len(ends), len(self.places))
        for step in range(1, width + 1):
            symbol = symbols[ends[alive] - step]
            a, b = (self.counts[symbol], self.counts[symbol + 1]) if step == 1 else self.extend(a, b, symbol)
            more = b - a > 1
            alive, a, b = alive[more], a[more], b[more]
            length[alive] = step
        low[alive], high[alive] = a, b
        return length, low, high
