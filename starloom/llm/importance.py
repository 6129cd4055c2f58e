"""Selection of training documents by importance resampling.

Two generative models over hashed n-grams, one of target text and one of the
raw corpus, give each document a log importance weight.  Gumbel noise is added
and the largest sums are taken: a sample without replacement in which a
document's chance follows its weight.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored
from starloom.llm.text import texts

BITS = 20
TOKEN = re.compile(rb"[0-9a-z_\x80-\xff]+|[^0-9a-z_\x80-\xff\s]+")
STEM_BYTES = 5
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(64 - BITS)


class Vocabulary(dict):
    """Hashes of words and of the stems of longer ones, each computed once per distinct word.

    It starts over between texts once it holds ``limit`` words.
    """

    def __init__(self, limit: int = 1_000_000):
        super().__init__()
        self.limit = limit
        self.words, self.stems = array("Q"), array("Q")

    def __missing__(self, word: bytes) -> int:
        at = self[word] = len(self.words)
        self.words.append(xxhash.xxh64_intdigest(word))
        self.stems.append(xxhash.xxh64_intdigest(b"^" + word[:STEM_BYTES]) if len(word) > STEM_BYTES else 0)
        return at

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each word, and the stem hashes of those that have one."""
        if len(self.words) >= self.limit:
            self.clear()
            self.words, self.stems = array("Q"), array("Q")
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if not len(at):
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        stems = np.frombuffer(self.stems, np.uint64)[at]
        return np.frombuffer(self.words, np.uint64)[at], stems[stems != 0]


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and how often each occurs; sorting short arrays is faster than ``np.unique``."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    starts = np.flatnonzero(first)
    return values[starts], np.append(starts[1:], len(values))[: len(starts)] - starts


def features(text: bytes, vocabulary: Vocabulary) -> np.ndarray:
    """Buckets of the n-grams a text holds, each once.

    N-grams are words and runs of punctuation, pairs of them, and the first
    bytes of longer words, A-Z lower-cased.  One that occurs 2, 4, 8, ... times
    counts as a further n-gram for each doubling, and so does the most frequent
    pair whatever its words, so repetition shows.
    """
    words, stems = vocabulary.of(TOKEN.findall(text.lower()))
    pairs, pair_counts = _counted(words[:-1] * _MIX + words[1:])
    singles, single_counts = _counted(np.concatenate([words, stems]))
    again = int(pair_counts.max(initial=1))
    out, doubling = [np.arange(1, again.bit_length(), dtype=np.uint64) * _MIX >> _SHIFT], 0
    grams, counts = np.concatenate([pairs, singles]), np.concatenate([pair_counts, single_counts])
    while len(grams):
        out.append((grams + np.uint64(doubling)) * _MIX >> _SHIFT)
        doubling += 1
        more = counts >= 1 << doubling
        grams, counts = grams[more], counts[more]
    return _counted(np.concatenate(out).astype(np.int32))[0]


def log_ratios(raw: np.ndarray, target: np.ndarray, n_raw: int, n_target: int, evidence: float = 2.5) -> np.ndarray:
    """Log ratio of the two models per bucket, from the documents that hold it.

    0 where the target count lies within ``evidence`` standard deviations of
    what the raw corpus lets expect, so rare n-grams don't count by chance.
    """
    expected = raw * (n_target / max(n_raw, 1))
    sure = np.abs(target - expected) > evidence * np.sqrt(expected + 1)
    return np.where(sure, np.log((target + 1) / (expected + 1)), 0.0)


def _counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Documents per bucket, of all and of the target ones, and the numbers of documents."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary()
        counts = np.zeros((2, (1 << BITS) + 1), np.int64)
        for batch in batches:
            for text, target in zip(texts(batch.column(1)), batch.column(2).to_pylist()):
                held = np.append(features(text, vocabulary), 1 << BITS)  # the last bucket counts documents
                counts[0][held] += 1
                if target:
                    counts[1][held] += 1
        held = np.flatnonzero(counts[0])
        yield pa.record_batch([pa.array(held), *(pa.array(c[held]) for c in counts)], ["bucket", "raw", "target"])

    found = docs.mapInArrow(run, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toArrow()
    out = np.zeros((2, (1 << BITS) + 1), np.int64)
    for row, name in zip(out, ("raw", "target")):
        row[found.column("bucket").to_numpy()] = found.column(name).to_numpy()
    return out[0][:-1], out[1][:-1], int(out[0][-1]), int(out[1][-1])


def _threshold(scored: DataFrame) -> float:
    """The weight that best tells target documents from the other labelled ones, by the sum of both error rates."""
    bins = scored.where("label is not null").groupBy("label", F.round(F.greatest(F.least("log_weight", F.lit(1e3)), F.lit(-1e3)), 1).alias("w")).count().collect()
    good, bad = ({r["w"]: r["count"] for r in bins if r["label"] == label} for label in (1, 0))
    if not good or not bad:
        return -math.inf
    best, at, lost, caught = 0.0, -math.inf, 0, 0
    for w in sorted({*good, *bad}):
        lost, caught = lost + good.get(w, 0), caught + bad.get(w, 0)
        gain = caught / sum(bad.values()) - lost / sum(good.values())
        if gain > best:
            best, at = gain, w + 0.05
    return at


def largest(scored: DataFrame, k: int, key: str, tie: str) -> DataFrame:
    """The ``k`` rows with the largest keys, smallest ``tie`` first: narrowed down by histograms, never sorted as a whole."""
    span = scored.agg(F.min(key), F.max(key)).first()
    if k <= 0 or span[0] is None:
        return scored.limit(0)
    low, high = span[0], span[1]
    inside, above = scored, scored.limit(0)
    while high > low:
        width = (high - low) / 1024
        place = F.least(F.floor((F.col(key) - low) / width), F.lit(1023)).cast("int")
        counts = dict(inside.groupBy(place).count().collect())
        if sum(counts.values()) <= 10_000:
            break
        cut = 1023
        while k > counts.get(cut, 0):
            k -= counts.get(cut, 0)
            cut -= 1
            if cut < 0:
                return scored
        above = above.union(inside.where(place > cut))
        inside = inside.where(place == cut)
        span = inside.agg(F.min(key), F.max(key)).first()
        low, high = span[0], span[1]
    return above.union(inside.orderBy(F.desc(key), tie).limit(k))


def resample(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    temperature: float = 0.25,
    seed: int = 7,
    max_labels: int = 200_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """A sample of ``docs`` that resembles the target documents: ``(doc_id, log_weight)``.

    ``labels(doc_id, label)`` says of some documents whether they are target
    text (1) or not (0).  The raw model covers all documents, the target model
    those labelled 1.  ``k`` documents are drawn; left out, as many as lie above
    the weight that best separates the labels.  Of more than ``max_labels``
    labels a sample of about that size is used, which bounds what is sent to
    every task; raw counts and weights always cover all documents.  ``temperature`` scales the
    Gumbel noise, which depends on ``seed`` and the id alone.

    Empty and null texts weigh 0.  Rows without an id are never drawn; rows
    that repeat an id are drawn or left each by its own text.  Without labels
    of both kinds and without ``k``, all documents are drawn.
    """
    marks = labels.select(F.col("doc_id").alias("marked"), F.col("label").cast("int").alias("label")).dropna()
    share = min(1.0, max_labels / max(marks.count(), 1))
    marks = marks.where(F.pmod(F.xxhash64("marked"), F.lit(1 << 20)) < share * (1 << 20))
    marks = F.broadcast(marks.groupBy("marked").agg(F.min("label").alias("label")))
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    own = own.join(marks, F.col("doc_id") == F.col("marked"), "left").select("doc_id", "text", "label")
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(*_counts(own.select("doc_id", "text", F.coalesce(F.col("label") == 1, F.lit(False))))))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, table = Vocabulary(), ratios.value
        for batch in batches:
            weights = [float(table[features(t, vocabulary)].sum()) for t in texts(batch.column(1))]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(weights, pa.float64())], ["doc_id", "label", "log_weight"])

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = own.mapInArrow(weigh, "doc_id long, label int, log_weight double")
    scored = stored(scored.withColumn("drawn", F.col("log_weight") - temperature * F.log(-F.log(uniform))), "weights")
    if k is None:
        k = scored.where(F.col("log_weight") >= _threshold(scored)).count()
    return largest(scored, k, "drawn", "doc_id").select("doc_id", "log_weight")
