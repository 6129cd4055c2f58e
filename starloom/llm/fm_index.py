"""A compressed full-text index over words, and the search of repeated windows in it.

The index keeps the Burrows-Wheeler transform of its passages in a wavelet
matrix: one packed bit vector per bit of the word numbers, with counts at every
64th place.  Suffixes are sorted by their first ``window`` words, which is as
far as searches look.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits that tell how many ones lie before a place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))[:-1]

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletMatrix:
    """A sequence of numbers that tells how often one occurs before a place."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        self.depth = max(1, int(values.max()).bit_length()) if len(values) else 1
        symbols = np.arange(1 << self.depth)
        start = np.zeros(1 << self.depth, np.int64)
        for shift in range(self.depth - 1, -1, -1):
            bits = (values >> shift & 1).astype(bool)
            level = BitVector(bits), len(bits) - int(bits.sum())
            self.levels.append(level)
            start = self._down(level, symbols >> shift & 1, start)
            values = np.concatenate([values[~bits], values[bits]])
        self.start = start

    @staticmethod
    def _down(level: tuple[BitVector, int], bit: np.ndarray, at: np.ndarray) -> np.ndarray:
        ones = level[0].ones(at)
        return np.where(bit, level[1] + ones, at - ones)

    def occurrences(self, value: np.ndarray, before: np.ndarray) -> np.ndarray:
        at = before
        for shift, level in zip(range(self.depth - 1, -1, -1), self.levels):
            at = self._down(level, value >> shift & 1, at)
        return at - self.start[value]


def order_by_window(text: np.ndarray, window: int) -> np.ndarray:
    """The rank of each suffix by its first ``window`` numbers; equal ones share a rank."""
    rank = np.unique(text, return_inverse=True)[1]
    known = 1
    while known < window:
        step = min(known, window - known)
        later = np.append(rank[step:], np.zeros(step, rank.dtype))
        later[len(rank) - step :] = -1
        rank = np.unique(rank.astype(np.int64) * (len(rank) + 1) + later + 1, return_inverse=True)[1]
        known += step
    return rank


class WindowIndex:
    """An FM-index of passages that finds the first owner of every window of a passage.

    ``passages`` are arrays of word hashes; ``owners`` the smallest document
    that holds each.
    """

    def __init__(self, passages: list[np.ndarray], owners: np.ndarray, window: int):
        self.window = window
        lengths = np.fromiter(map(len, passages), np.int64, len(passages))
        self.vocabulary, numbers = np.unique(np.concatenate(passages), return_inverse=True)
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(int(ends[-1]) + 1, np.int64)  # 0 ends a passage
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = numbers + 1
        rank = order_by_window(text, window)
        rows = np.argsort(rank, kind="stable")
        self.transform = WaveletMatrix(text[rows - 1])
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text))))[:-1]
        new = np.concatenate(([True], rank[rows[1:]] != rank[rows[:-1]]))
        self.first_row = np.flatnonzero(new)  # of each distinct window
        self.window_at = np.cumsum(new) - 1
        self.owner = np.minimum.reduceat(np.repeat(owners, lengths + 1)[rows], self.first_row)

    def first_owners(self, passages: list[np.ndarray]) -> list[np.ndarray]:
        """Per window of each passage, the smallest owner of a passage that holds it.

        Passages must be in the index.  They are read from their ends, all at
        once: each step extends the match by the word before it and then lets
        go of the last word, so the match always covers a whole window.
        """
        lengths = np.fromiter(map(len, passages), np.int64, len(passages))
        ends = np.cumsum(lengths)
        words = np.searchsorted(self.vocabulary, np.concatenate(passages)) + 1
        found = np.full(len(words), -1, np.int64)
        active = np.argsort(-lengths, kind="stable")
        row = np.zeros(len(passages), np.int64)
        for step in range(1, int(lengths.max()) + 1):
            active = active[: np.searchsorted(-lengths[active], -step, "right")]
            at = ends[active] - step
            word = words[at]
            row[active] = self.smaller[word] + self.transform.occurrences(word, row[active])
            if step >= self.window:
                window = self.window_at[row[active]]
                row[active] = self.first_row[window]
                found[at] = self.owner[window]
        return [found[e - n : e - self.window + 1] for e, n in zip(ends, lengths)]
