"""Exact ranked search by a tree of balls around sparse document vectors.

Every document is a sparse vector of integer term scores, every query one of
integer term weights, and a document's score is their inner product.  A tree
halves the documents again and again; each subtree knows its centroid and how
far its documents lie from it.  By the Cauchy-Schwarz inequality no document of
a subtree can score more than the centroid does, plus the query's length times
that radius.  Subtrees are opened best first, and the search ends at the first
whose bound is below the k-th best score found.

One radius for the whole vocabulary is too loose a bound to skip anything, so
the vocabulary is cut into slices of a few terms, and a subtree keeps a radius
for each.  A slice of which its documents hold nothing then adds nothing.
"""

from __future__ import annotations

import heapq

import numpy as np


class Queries:
    """Sparse queries: the weights of distinct terms, in ascending order, query by query.

    ``slice_terms`` is the number of neighbouring terms that share a radius.
    Terms that stand in the same queries are best numbered in a row.
    """

    def __init__(self, starts: np.ndarray, terms: np.ndarray, weights: np.ndarray, slice_terms: int):
        self.starts, self.terms, self.weights = starts, terms, weights
        self.number = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        self.slice_terms = slice_terms
        runs = _runs(self.number, terms // slice_terms)
        self.run_number, self.run_slice = self.number[runs], terms[runs] // slice_terms
        self.run_length = np.sqrt(np.add.reduceat(weights.astype(float) ** 2, runs)) if len(runs) else np.zeros(0)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def products(self, vector: np.ndarray) -> np.ndarray:
        """The inner product of every query with one dense vector."""
        return np.bincount(self.number, self.weights * vector[self.terms], len(self))

    def reaches(self, radius: np.ndarray) -> np.ndarray:
        """How much every query can gain within the given radius of each slice."""
        return np.bincount(self.run_number, self.run_length * radius[self.run_slice], len(self))


def _runs(row: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Where the row or the slice changes among cells in order."""
    return np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))


class BallTree:
    """A search tree over the rows of a sparse matrix.

    ``starts`` bounds the rows in ``terms`` (ascending in each row, at least
    one) and ``values`` (integers above zero).
    """

    def __init__(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int, queries: Queries, leaf: int = 32):
        self.starts, self.terms, self.values = starts, terms, values
        self.width, self.queries = width, queries
        self.rows = np.arange(len(starts) - 1)
        self.first: list[int] = []
        self.last: list[int] = []
        self.children: list[tuple[int, int] | None] = []
        self.bounds: list[np.ndarray] = []
        todo = [(0, len(self.rows), -1)] if len(self.rows) else []
        while todo:
            lo, hi, parent = todo.pop()
            cut = self._add(lo, hi, hi - lo > leaf)
            node = len(self.first) - 1
            if parent >= 0:
                self.bounds[node] = np.minimum(self.bounds[node], self.bounds[parent])
                self.children[parent] = (*(self.children[parent] or ()), node)
            if cut:
                todo += [(lo, cut, node), (cut, hi, node)]
        if len(self.rows):  # a leaf's cells now lie together
            cells, row = self._cells(self.rows)
            self.terms, self.values = terms[cells], values[cells]
            self.starts = np.append(np.flatnonzero(np.diff(row, prepend=-1)), len(cells))

    def _cells(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the given rows' cells lie, and the row (counted from 0) of each."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[rows] - (ends - sizes), sizes)
        return np.arange(ends[-1]) + shift, np.repeat(np.arange(len(rows)), sizes)

    def _add(self, lo: int, hi: int, split: bool) -> int:
        """Adds the subtree of some rows; returns where its halves meet, the rows put in order."""
        rows, size = self.rows[lo:hi], self.queries.slice_terms
        n = len(rows)
        cells, row = self._cells(rows)
        terms, values = self.terms[cells], self.values[cells].astype(float)
        centroid = np.bincount(terms, values, self.width) / n
        # squared distance per row and slice: over the row's own terms, plus the centroid's length elsewhere
        runs = _runs(row, terms // size)
        part = terms[runs] // size
        length = np.add.reduceat(centroid**2, np.arange(0, self.width, size))
        beyond = np.add.reduceat(values * (values - 2 * centroid[terms]), runs)
        farthest = np.where(np.bincount(part, minlength=len(length)) < n, 0.0, -np.inf)  # a row without the slice's terms
        np.maximum.at(farthest, part, beyond)
        largest = np.zeros(len(length))
        np.maximum.at(largest, part, np.add.reduceat(values**2, runs))
        radius = np.sqrt(np.maximum(farthest + length, 0) + 1e-12 * (largest + length))  # never below the true one
        bound = self.queries.products(centroid) + self.queries.reaches(radius)
        self.first.append(lo)
        self.last.append(hi)
        self.children.append(None)
        self.bounds.append(np.ceil(bound * (1 + 1e-9)) + 1)
        if not split:
            return 0
        one = self._dense(rows[np.bincount(row[runs], beyond, n).argmax()])
        far = np.bincount(row, values * (values - 2 * one[terms]), n)
        other = self._dense(rows[far.argmax()])
        side = np.bincount(row, values * (one - other)[terms], n)
        middle = n // 2
        self.rows[lo:hi] = rows[np.argpartition(side, middle)]
        return lo + middle

    def _dense(self, row: int) -> np.ndarray:
        out = np.zeros(self.width)
        own = slice(self.starts[row], self.starts[row + 1])
        out[self.terms[own]] = self.values[own]
        return out

    def best(self, query: int, k: int, floor: int = 1) -> tuple[list[tuple[int, int]], int]:
        """The k rows that score highest, as ``(score, -row)``, and the number of rows looked at.

        Equal scores go to the smaller row.  Rows scoring below ``floor`` don't count.
        """
        own = slice(self.queries.starts[query], self.queries.starts[query + 1])
        weights = np.zeros(self.width, np.int64)
        weights[self.queries.terms[own]] = self.queries.weights[own]
        found: list[tuple[int, int]] = []
        looked_at = 0
        todo = [(-self.bounds[0][query], 0)] if self.bounds else []
        while todo:
            bound, node = heapq.heappop(todo)
            if -bound < (found[0][0] if len(found) == k else floor):
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(todo, (-self.bounds[child][query], child))
                continue
            lo, hi = self.first[node], self.last[node]
            starts = self.starts[lo : hi + 1]
            cells = slice(starts[0], starts[-1])
            sums = np.add.reduceat(weights[self.terms[cells]] * self.values[cells], starts[:-1] - starts[0])
            looked_at += hi - lo
            for i in np.flatnonzero(sums >= (found[0][0] if len(found) == k else floor)):
                hit = (int(sums[i]), -int(self.rows[lo + i]))
                if len(found) < k:
                    heapq.heappush(found, hit)
                else:
                    heapq.heappushpop(found, hit)
        return found, looked_at
