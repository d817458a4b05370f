"""A full-text index of word numbers: counts and places of phrases by backward search."""

from __future__ import annotations

import numpy as np


class FmIndex:
    """FM-index over an array of word numbers, where 0 ends a passage.

    Phrases are found from their last word to the first: each step narrows the
    range of sorted suffixes by two ranks in a wavelet matrix. Places come from
    suffix positions sampled at every ``step``-th word and at passage starts.
    """

    def __init__(self, words: np.ndarray, step: int = 16):
        self.size = len(words)
        order = self._sorted_suffixes(words)
        last = words[order - 1]
        self.levels = max(1, int(words.max(initial=0)).bit_length())
        self.begins = np.r_[0, np.cumsum(np.bincount(words, minlength=1 << self.levels))]
        self.ones, self.zeros, rest = [], [], last
        for level in reversed(range(self.levels)):
            bits = rest >> level & 1
            self.ones.append(np.r_[0, np.cumsum(bits)])
            self.zeros.append(len(bits) - int(bits.sum()))
            rest = np.r_[rest[bits == 0], rest[bits == 1]]
        self.last = last
        sampled = (order % step == 0) | (last == 0)
        self.places = np.where(sampled, order, -1)

    @staticmethod
    def _sorted_suffixes(words: np.ndarray) -> np.ndarray:
        """Positions in the order of their suffixes, by doubling the length compared; every 0 is unlike all others."""
        n, ends = len(words), np.flatnonzero(words == 0)
        rank = words.astype(np.int64) + len(ends)
        rank[ends] = np.arange(len(ends))
        length = 1
        while True:
            after = np.r_[rank[length:], np.full(min(length, n), -1)][:n] + 1
            key = rank * (int(rank.max(initial=0)) + n + 2) + after
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.r_[False, np.diff(key[order]) != 0][:n])
            if n == 0 or rank.max() == n - 1:
                return order
            length *= 2

    def _rank(self, word: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each word precedes the first ``end`` sorted suffixes."""
        begin = np.zeros_like(end)
        for level, ones, zeros in zip(reversed(range(self.levels)), self.ones, self.zeros):
            one = (word >> level & 1).astype(bool)
            begin = np.where(one, zeros + ones[begin], begin - ones[begin])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - begin

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of sorted suffixes that begin with each row of ``phrases`` (numbers above 0, of one length)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        known = (phrases < 1 << self.levels).all(axis=1)
        phrases = np.where(known[:, None], phrases, 0)
        for word in phrases.T[::-1]:
            low = self.begins[word] + self._rank(word, low)
            high = self.begins[word] + self._rank(word, high)
        return low, np.where(known, high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of sorted suffixes: step back word by word to a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.flatnonzero(self.places[rows] < 0)
        while len(open_):
            at = rows[open_]
            word = self.last[at]
            rows[open_] = self.begins[word] + self._rank(word, at)
            steps[open_] += 1
            open_ = open_[self.places[rows[open_]] < 0]
        return self.places[rows] + steps
