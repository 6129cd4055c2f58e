"""Benchmark passages in documents, found by greedy string tiling.

Benchmark items that share a run of words with a document are compared with
it: the longest run of equal words that no earlier tile touches becomes a
tile, again and again, down to a shortest length.  Tiles may lie in any order,
so a passage with moved sentences is still covered.

The benchmark is sent to the tasks in blocks of bounded size, one pass over
the documents per block; documents are never shuffled.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import WordHashes, texts, text_bytes

WORD = re.compile(rb"[0-9a-z_\x80-\xff]+")
BASE = np.uint64(0x9E3779B97F4A7C15)


def rolling(words: np.ndarray, n: int) -> np.ndarray:
    """Karp-Rabin hash of each run of ``n`` word hashes."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = out * BASE + words[i : len(words) - n + 1 + i]
    return out


def match_starts(doc: np.ndarray, item: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in both where a match of at least ``shortest`` words begins and can't begin earlier.

    Equal runs whose words before are equal too lie inside a longer match and
    are never listed, so texts that repeat a word have few starts.
    """
    a, b = rolling(doc, shortest), rolling(item, shortest)
    runs = np.unique(b)
    at = np.flatnonzero(np.isin(a, runs))
    if not len(at):
        return at, at
    words = np.unique(item)
    kinds = len(words) + 2  # the last two: a word that the item lacks or no word before, in the text and in the item
    before = np.append(doc[:1], doc)[at]
    known = np.minimum(np.searchsorted(words, before), len(words) - 1)
    word_a = np.where((words[known] == before) & (at > 0), known, len(words))
    run_a = np.searchsorted(runs, a[at])
    key = np.searchsorted(runs, b) * kinds + np.append(len(words) + 1, np.searchsorted(words, item[: len(b) - 1]))
    order = np.argsort(key, kind="stable")
    key = key[order]
    # of the equal runs in the item, all but those behind the same word
    bounds = (run_a * kinds, run_a * kinds + word_a, run_a * kinds + word_a + 1, (run_a + 1) * kinds)
    low, same, after, high = (np.searchsorted(key, x) for x in bounds)
    lows, counts = np.concatenate([low, after]), np.concatenate([same - low, high - after])
    shift = np.repeat(np.cumsum(counts) - counts - lows, counts)
    return np.repeat(np.concatenate([at, at]), counts), order[np.arange(counts.sum()) - shift]


def match_lengths(doc: np.ndarray, item: np.ndarray, at: np.ndarray, to: np.ndarray) -> np.ndarray:
    """How many words from ``at`` and ``to`` on are equal, by halving over sums of hashes."""
    powers = np.cumprod(np.append(np.uint64(1), np.full(max(len(doc), len(item)), BASE)))
    sums = [np.append(np.uint64(0), np.cumsum(w * powers[: len(w)])) for w in (doc, item)]
    low, high = np.zeros(len(at), np.int64), np.minimum(len(doc) - at, len(item) - to)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = (sums[0][at + middle] - sums[0][at]) * powers[to] == (sums[1][to + middle] - sums[1][to]) * powers[at]
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def tiles(doc: np.ndarray, item: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: ``(start in doc, start in item, length)``, longest first.

    A match that a tile has cut comes back with its free parts.
    """
    at, to = match_starts(doc, item, shortest)
    lengths = match_lengths(doc, item, at, to)
    heap = [(-int(n), int(at[s]), int(to[s])) for s, n in enumerate(lengths)]
    heapq.heapify(heap)
    doc_free, item_free = np.ones(len(doc), bool), np.ones(len(item), bool)
    found = []
    while heap:
        n, i, j = heapq.heappop(heap)
        free = doc_free[i : i - n] & item_free[j : j - n]
        if free.all():
            doc_free[i : i - n] = item_free[j : j - n] = False
            found.append((i, j, -n))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([False], free, [False]))))
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start >= shortest:
                heapq.heappush(heap, (int(start - end), i + int(start), j + int(start)))
    return found


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    shortest: int = 5,
    coverage: float = 0.6,
    block_bytes: int = 16_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: ``(doc_id, item_id, covered_words, item_words)``.

    Words are runs of letters and digits, A-Z lower-cased; punctuation does not
    count.  An item is held if tiles of at least ``shortest`` words cover at
    least ``coverage`` of it.  Items of fewer words are held if they stand in
    the text word for word.  Items without words are never held; nor is anything
    in null or empty texts.  Rows without an id are reported with a
    null id, repeated rows each for themselves.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text"))
    blocks = -(-text_bytes(items, "text") // block_bytes) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = (
        own.mapInArrow(
            _finder(own.sparkSession.sparkContext.broadcast(_Items(items.where(block == n).collect(), shortest)), shortest, coverage),
            "doc_id long, item_id long, covered_words long, item_words long",
        )
        for n in range(blocks)
    )
    return reduce(DataFrame.union, found)


class _Items:
    """A block of benchmark items with their runs of words, sorted by hash.

    Items of fewer than ``shortest`` words are looked up as a whole, by their length.
    """

    def __init__(self, rows: list, shortest: int):
        hashes = WordHashes()
        self.ids = [r["item_id"] for r in rows]
        self.words = [hashes.of(WORD.findall((r["text"] or "").encode().lower())) for r in rows]
        runs = [rolling(w, shortest) for w in self.words]
        seeds = np.concatenate([*runs, np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner = seeds[order], owner[order]
        self.short: dict[int, dict[int, list[int]]] = {}
        for n, w in enumerate(self.words):
            if 0 < len(w) < shortest:
                self.short.setdefault(len(w), {}).setdefault(int(rolling(w, len(w))[0]), []).append(n)
        self.short_runs = {length: np.array(sorted(found), np.uint64) for length, found in self.short.items()}

    def short_in(self, words: np.ndarray) -> Iterator[int]:
        """Short items that stand in a text."""
        for length, runs in self.short_runs.items():
            for run in np.intersect1d(rolling(words, length), runs).tolist():
                yield from self.short[length][run]

    def sharing(self, runs: np.ndarray) -> np.ndarray:
        """Items that have one of the runs."""
        if not len(self.seeds):
            return self.owner
        low = np.searchsorted(self.seeds, runs)
        hit = np.unique(runs[self.seeds[np.minimum(low, len(self.seeds) - 1)] == runs])
        low, high = np.searchsorted(self.seeds, hit, "left"), np.searchsorted(self.seeds, hit, "right")
        return np.unique(np.concatenate([self.owner[a:b] for a, b in zip(low, high)])) if len(hit) else self.owner[:0]


def _finder(shared, shortest: int, coverage: float):
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "item_id", "covered_words", "item_words")])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: _Items = shared.value
        hashes = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                words = hashes.of(WORD.findall(text.lower()))
                for n in items.sharing(rolling(words, shortest)):
                    item = items.words[n]
                    covered = sum(length for _, _, length in tiles(words, item, shortest))
                    if covered >= coverage * len(item):
                        rows.append((doc_id, items.ids[n], covered, len(item)))
                rows += [(doc_id, items.ids[n], len(items.words[n]), len(items.words[n])) for n in items.short_in(words)]
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], schema=schema)

    return run


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, shortest: int = 5, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay.

    Items of fewer words than a tile, like a bare "yes", stand in clean texts too and drop nothing.
    """
    held = find_benchmark_passages(docs, benchmark, shortest, id_col=id_col, **options).where(F.col("item_words") >= shortest)
    return docs.join(held.select(F.col("doc_id").alias("__held")).distinct(), F.col(id_col) == F.col("__held"), "left_anti")
