"""Language-model scores by prediction by partial matching over bytes.

The model is a trie of byte contexts, stored as sorted arrays: per order, how
often each symbol followed each context in the training texts.  A symbol is
predicted from the longest context that has been seen.  If it never followed
there, the model escapes to the next shorter context and leaves out the
symbols that the longer one has already offered.

A symbol's probability depends only on the bytes before it.  So documents are
dealt into blocks; each block asks once for every distinct run of bytes that
it holds; the requests meet the training counts by context, and the answers
return to the blocks, where they are summed per document.  No task needs the
whole trie: one holds a share of the contexts of three bytes or more, and only
the counts after at most two bytes, of which there are at most 2**24, go to all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import texts, text_bytes

ORDER = 5
ROOT_ORDER = 2
START = END = b"\n"
SYMBOL = np.uint64(0xFF)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _u(n: int) -> np.uint64:
    return np.uint64(n)


def normalised(text: bytes) -> tuple[list[bytes], bytes]:
    """The text's words, A-Z lower-cased, and the bytes to score: words with single spaces, then the end."""
    words = text.lower().split()
    return words, b" ".join(words) + END


def contexts(streams: list[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Per byte of the streams, a number of its context and itself, and the stream it is in.

    The last byte before it is the highest of the number, the byte itself the
    lowest, so contexts with the same end are neighbours once sorted.
    """
    pad = START * order
    joined = pad + pad.join(streams) + bytes(16)
    lengths = np.fromiter(map(len, streams), np.int64, len(streams))
    n = len(joined) - 16 - order
    runs = np.empty(-(-n // 8) * 8, np.uint64)
    for shift in range(8):
        runs[shift::8] = np.frombuffer(joined, "<u8", len(runs) // 8, shift)
    runs = runs[:n]
    keys = ((runs & _u((1 << 8 * order) - 1)) << _u(8)) | (runs >> _u(8 * order) & SYMBOL)
    inside = np.ones(n, bool)
    starts = np.cumsum(lengths + order)[:-1] - order
    for i in range(order):  # padding between streams is context only
        inside[starts + i] = False
    return keys[inside], np.repeat(np.arange(len(streams)), lengths)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], np.add.reduceat(counts, starts)


def _shorter(keys: np.ndarray) -> np.ndarray:
    """The keys with the farthest byte of their context left out."""
    return (keys >> _u(16) << _u(8)) | (keys & SYMBOL)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class Trie:
    """Counts of the symbols after each context, for all orders."""

    def __init__(self, roots: tuple[np.ndarray, np.ndarray], keys: np.ndarray, counts: np.ndarray, order: int = ORDER):
        """``roots``: counts after ``ROOT_ORDER`` bytes in all training texts; ``keys``, ``counts``: after ``order`` bytes."""
        self.order = order
        self.edges = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))] * (order + 1)
        self.edges[order] = keys, counts
        for j in range(order - 1, ROOT_ORDER, -1):
            self.edges[j] = _summed(_shorter(self.edges[j + 1][0]), self.edges[j + 1][1])
        self.edges[ROOT_ORDER] = roots
        for j in range(ROOT_ORDER - 1, -1, -1):
            self.edges[j] = _summed(_shorter(self.edges[j + 1][0]), self.edges[j + 1][1])
        self.nodes = []
        for j, (k, c) in enumerate(self.edges):
            ctx = k >> _u(8)
            starts = np.flatnonzero(np.concatenate(([True], ctx[1:] != ctx[:-1]))) if len(ctx) else np.zeros(0, np.int64)
            total = np.add.reduceat(c, starts) if len(starts) else c
            kinds = np.diff(np.append(starts, len(ctx)))
            seen = np.zeros(len(starts), np.int64)  # of the shorter context's count, what these symbols have
            if j and len(starts):
                at, there = _find(self.edges[j - 1][0], _shorter(k))
                seen = np.add.reduceat(np.where(there, self.edges[j - 1][1][at], 0), starts)
            self.nodes.append((ctx[starts], total, kinds, seen))

    def log10_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """For each context and symbol, given as a number of :func:`contexts`."""
        out = np.zeros(len(keys))
        todo = np.arange(len(keys))
        offered = np.zeros(len(keys), np.int64)  # kinds of symbols that longer contexts have offered
        taken = np.zeros(len(keys), np.int64)  # their count after the present context
        left = keys
        for j in range(self.order, -1, -1):
            ctx, total, kinds, seen = self.nodes[j]
            node, there = _find(ctx, left >> _u(8))
            edge, hit = _find(self.edges[j][0], left)
            if len(ctx):
                n = total[node] - taken
                d = kinds[node] - offered
                here = there & (d > 0)
                hit &= here
                count = self.edges[j][1][edge]
                out[todo[hit]] += np.log10((2 * count[hit] - 1) / (2 * n[hit]))
                miss = here & ~hit
                out[todo[miss]] += np.log10(d[miss] / (2 * n[miss]))
                offered = np.where(there, kinds[node], offered)
                taken = np.where(there, seen[node], taken)
            stay = ~hit
            todo, left, offered, taken = todo[stay], _shorter(left[stay]), offered[stay], taken[stay]
        out[todo] += -np.log10(256 - offered)
        return out


def _first_of_run(chunk: np.ndarray) -> np.ndarray:
    """Where a new run begins among sorted runs with a document's number in the lowest 16 bits."""
    return np.concatenate(([True], (chunk[1:] ^ chunk[:-1]) > 0xFFFF))


class _Block:
    """What a block of documents asks for: its distinct contexts and words, in the order of the buckets."""

    def __init__(self, table: pa.Table, buckets: int, chunk_bytes: int = 4_000_000):
        self.learn = table.column("learn").to_numpy()
        self.chunks: list[np.ndarray] = []
        self.chunk_starts = [0]
        index: dict[bytes, int] = {}
        words_of, streams, size = [], [], 0
        place = index.setdefault
        for text in texts(table.column("text")):
            words, stream = normalised(text)
            words_of.append(np.fromiter((place(w, len(index)) for w in words), np.int32, len(words)))
            streams.append(stream)
            size += len(stream)
            if size >= chunk_bytes or len(streams) == 1 << 16:
                self._close(streams)
                streams, size = [], 0
        if streams:
            self._close(streams)
        self.n_words = np.fromiter(map(len, words_of), np.int64, len(words_of))
        self.words = np.concatenate([*words_of, np.zeros(0, np.int32)])
        self.word_doc = np.repeat(np.arange(len(words_of)), self.n_words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, index), np.uint64, len(index))
        self.word_order = np.lexsort((hashes, hashes % _u(buckets)))
        self.word_hashes = hashes[self.word_order]
        self.word_bucket = (self.word_hashes % _u(buckets)).astype(np.int64)
        runs = np.unique(np.concatenate([*(c[_first_of_run(c)] >> _u(16) for c in self.chunks), np.zeros(0, np.uint64)]))
        bucket = ((runs >> _u(8 * (ORDER - ROOT_ORDER))) * _MIX >> _u(32)) % _u(buckets)
        order = np.argsort(bucket, kind="stable")
        self.sorted_runs, self.run_order = runs, order
        self.runs, self.run_bucket = runs[order], bucket[order].astype(np.int64)

    def _close(self, streams: list[bytes]) -> None:
        keys, doc = contexts(streams)
        keys = keys << _u(16) | doc.astype(np.uint64)
        keys.sort()
        self.chunks.append(keys)
        self.chunk_starts.append(self.chunk_starts[-1] + len(streams))

    def run_counts(self) -> np.ndarray:
        """How often each run occurs in the block's training texts, in the order of ``runs``."""
        counts = np.zeros(len(self.sorted_runs), np.int64)
        for first, chunk in zip(self.chunk_starts, self.chunks):
            learnt = chunk[self.learn[first + (chunk & _u(0xFFFF)).astype(np.int64)]] >> _u(16)
            if len(learnt):
                starts = np.flatnonzero(np.concatenate(([True], learnt[1:] != learnt[:-1])))
                counts[np.searchsorted(self.sorted_runs, learnt[starts])] += np.diff(np.append(starts, len(learnt)))
        return counts[self.run_order]

    def word_counts(self) -> np.ndarray:
        learnt = np.bincount(self.words[self.learn[self.word_doc]], minlength=len(self.word_order))
        return learnt[self.word_order]

    def sums(self, answers: np.ndarray) -> np.ndarray:
        """The answers to ``runs``, added up per document."""
        by_run = np.empty(len(answers))
        by_run[self.run_order] = answers
        out = np.zeros(len(self.learn))
        for first, last, chunk in zip(self.chunk_starts, self.chunk_starts[1:], self.chunks):
            new = _first_of_run(chunk)
            value = by_run[np.searchsorted(self.sorted_runs, chunk[new] >> _u(16))]
            each = value[np.cumsum(new) - 1]
            out[first:last] = np.bincount((chunk & _u(0xFFFF)).astype(np.int64), each, last - first)
        return out


def _roots(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the symbols after ``ROOT_ORDER`` bytes in the training texts: at most 2**24 numbers."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams, size = [], 0

        def counted() -> pa.RecordBatch:
            keys, counts = np.unique(contexts(streams, ROOT_ORDER)[0], return_counts=True)
            return pa.record_batch([pa.array(keys.astype(np.int64)), pa.array(counts)], ["key", "n"])

        for batch in batches:
            for text in texts(batch.column(0)):
                streams.append(normalised(text)[1])
                size += len(streams[-1])
                if size >= 2_000_000:
                    yield counted()
                    streams, size = [], 0
        if streams:
            yield counted()

    found = docs.where("learn").select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    return _summed(found.column("key").to_numpy().astype(np.uint64), found.column("n").to_numpy())


def score(
    docs: DataFrame, learn: Column, block_bytes: int = 12_000_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The log10 probability of every text under a model of those for which ``learn`` is true.

    What is scored is the text's words, A-Z lower-cased and joined by single
    spaces, and its end.  Returns per row ``doc_id``, ``held_out`` (not learnt
    from), ``n_tokens`` (words and the end), ``n_known`` (tokens found in the
    training texts), ``train_tokens``, ``base_score`` (a unigram model with
    add-one smoothing over the same tokens) and ``score``.

    A null text is an empty one: its end alone.  A null ``learn`` is false.
    Rows without an id, or with a repeated one, are scored like any other.
    Without training texts every byte has probability 1/256.
    """
    spark = docs.sparkSession
    blocks = -(-text_bytes(docs, text_col) // block_bytes) or 1
    block = F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(blocks)).alias("block")
    dealt = docs.select(
        block, F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")
    )
    buckets = max(8, blocks)
    roots = spark.sparkContext.broadcast(_roots(dealt))

    def ask(table: pa.Table) -> pa.Table:
        own = _Block(table, buckets)
        run_cuts = np.searchsorted(own.run_bucket, np.arange(buckets + 1))
        word_cuts = np.searchsorted(own.word_bucket, np.arange(buckets + 1))
        ends = int(own.learn.sum())
        run_counts, word_counts = own.run_counts().astype(np.uint32), own.word_counts().astype(np.uint32)
        rows = [
            {
                "bucket": b,
                "block": table.column("block")[0].as_py(),
                "runs": own.runs[run_cuts[b] : run_cuts[b + 1]].tobytes(),
                "run_counts": run_counts[run_cuts[b] : run_cuts[b + 1]].tobytes(),
                "words": own.word_hashes[word_cuts[b] : word_cuts[b + 1]].tobytes(),
                "word_counts": word_counts[word_cuts[b] : word_cuts[b + 1]].tobytes(),
                "ends": ends if b == 0 else 0,
            }
            for b in range(buckets)
        ]
        kinds = {"bucket": pa.int64(), "block": pa.int64(), "ends": pa.int64()}
        return pa.Table.from_pylist(rows, pa.schema([(k, kinds.get(k, pa.binary())) for k in rows[0]]))

    def answer(table: pa.Table) -> pa.Table:
        asked = {c: [np.frombuffer(x, t) for x in table.column(c).to_pylist()] for c, t in (("runs", "<u8"), ("run_counts", "<u4"), ("words", "<u8"), ("word_counts", "<u4"))}
        keys, counts = _summed(np.concatenate(asked["runs"]), np.concatenate(asked["run_counts"]).astype(np.int64))
        logs = Trie(roots.value, keys[counts > 0], counts[counts > 0]).log10_probabilities(keys).astype("<f4")
        words, known = _summed(np.concatenate(asked["words"]), np.concatenate(asked["word_counts"]).astype(np.int64))
        ends = sum(table.column("ends").to_pylist())
        return pa.table(
            {
                "block": table.column("block"),
                "bucket": table.column("bucket"),
                "logs": pa.array([logs[np.searchsorted(keys, r)].tobytes() for r in asked["runs"]], pa.binary()),
                "known": pa.array([known[np.searchsorted(words, w)].astype("<i8").tobytes() for w in asked["words"]], pa.binary()),
                "tokens": pa.array([int(known.sum()) + ends] * len(table)),
                "kinds": pa.array([int((known > 0).sum()) + (ends > 0)] * len(table)),
                "ends": pa.array([ends] * len(table)),
            }
        )

    def add_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Block(table, buckets)
        answers = answers.sort_by("bucket")
        logs = np.frombuffer(b"".join(answers.column("logs").to_pylist()), "<f4")
        known = np.empty(len(own.word_order), np.int64)
        known[own.word_order] = np.frombuffer(b"".join(answers.column("known").to_pylist()), "<i8")
        tokens, kinds, ends = (sum(answers.column(c).to_pylist()) for c in ("tokens", "kinds", "ends"))
        n = len(table)
        each = known[own.words]
        base = np.bincount(own.word_doc, np.log10(each + 1), n) + np.log10(ends + 1)
        n_tokens = own.n_words + 1
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "held_out": pa.array(~own.learn),
                "n_tokens": pa.array(n_tokens),
                "n_known": pa.array((np.bincount(own.word_doc, each > 0, n) + (ends > 0)).astype(np.int64)),
                "train_tokens": pa.array([tokens] * n),
                "base_score": pa.array(base - n_tokens * np.log10(tokens + kinds + 1)),
                "score": pa.array(own.sums(logs)),
            }
        )

    asked = dealt.groupBy("block").applyInArrow(
        ask, "bucket long, block long, runs binary, run_counts binary, words binary, word_counts binary, ends long"
    )
    answers = asked.groupBy("bucket").applyInArrow(
        answer, "block long, bucket long, logs binary, known binary, tokens long, kinds long, ends long"
    )
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        add_up,
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
