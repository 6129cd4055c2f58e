"""Quality rules for documents, and for the hosts they come from.

Rules judge each document.  Their failures are added up per host, and each
host's rate is drawn towards the rate of all hosts by a beta prior that is
itself estimated from the hosts, so a host with few documents is not judged by
chance.  The hosts' verdicts then return to their documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import stored
from starloom.llm.text import WordHashes, texts

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def too_short(words: int = 50) -> Column:
    return F.col("n_words") < words


def too_repetitive(percent: int = 50) -> Column:
    return 100 * F.col("n_repeat_words") > percent * F.col("n_words")


def repeated_words(words: np.ndarray) -> int:
    """Words inside three-word windows that occur twice or more, first occurrences included."""
    if len(words) < 4:
        return 0
    first, second = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
    windows = (words[:-2] * first + words[1:-1]) * second + words[2:]
    order = np.argsort(windows)
    same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    again = np.zeros(len(words), bool)
    for at in (order[same], order[same + 1]):
        for i in range(3):
            again[at + i] = True
    return int(again.sum())


def measure(text: bytes, hashes: WordHashes) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(hashes.of(words)),
    )


def document_measures(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            columns = zip(*(measure(t, hashes) for t in texts(batch.column(2)))) if len(batch) else [[]] * len(MEASURES)
            yield pa.record_batch([batch.column(0), batch.column(1), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "host", *MEASURES])

    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(host_col).cast("string").alias("host"), F.col(text_col))
    return own.mapInArrow(run, "doc_id long, host string, " + ", ".join(f"{m} long" for m in MEASURES))


def prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta prior of the hosts' failure rates, by moments: failures and passes to add to each host.

    ``hosts`` has ``n`` documents and ``failed`` ones per host.  The hosts'
    rates, weighted by their documents, spread by chance alone as much as there
    are hosts; what goes beyond tells how alike the documents of one host are,
    and so how little the prior weighs.  Hosts of one document say nothing about that.
    """
    count, n, failed, squares = hosts.agg(F.count("*"), F.sum("n"), F.sum("failed"), F.sum(F.col("n").cast("double") ** 2)).first()
    if not count:
        return 1.0, 1.0
    mean = min(max(failed / n, 0.5 / n), 1 - 0.5 / n)
    spread = hosts.agg(F.sum(F.col("n") * (F.col("failed") / F.col("n") - mean) ** 2)).first()[0] / (mean * (1 - mean))
    by_chance, at_most = count - 1, n - squares / n
    alike = (spread - by_chance) / (at_most - by_chance) if at_most > by_chance else 0.0
    weight = min(max((1 - alike) / alike, 1.0), 1e6) if alike > 0 else 1e6
    return weight * mean, weight * (1 - mean)


def judge(
    docs: DataFrame,
    rules: tuple[Column, ...] | None = None,
    max_host_rate: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
) -> DataFrame:
    """Per row ``doc_id``, its measures, ``base_failed``, ``host_rate`` and ``kept``.

    A document fails if one of ``rules`` (conditions on the measures) holds.  A
    host fails if its shrunk failure rate exceeds ``max_host_rate``.  Documents
    are kept if neither they nor their host failed.

    A null text has no words.  Documents without a host are judged alone and
    have a null ``host_rate``.  Rows that repeat an id count each.
    """
    failed = F.lit(False)
    for rule in rules if rules is not None else (too_short(), too_repetitive()):
        failed = failed | F.coalesce(rule, F.lit(False))
    judged = stored(document_measures(docs, id_col, text_col, host_col), "measures").withColumn("base_failed", failed)
    failures = F.sum(F.col("base_failed").cast("long")).alias("failed")
    hosts = stored(judged.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), failures), "hosts")
    add_failed, add_passed = prior(hosts)
    rates = hosts.select(
        F.col("host").alias("of"), ((F.col("failed") + add_failed) / (F.col("n") + add_failed + add_passed)).alias("host_rate")
    )
    return judged.join(rates, F.col("host") == F.col("of"), "left").select(
        "doc_id",
        *MEASURES,
        "base_failed",
        "host_rate",
        (~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)).alias("kept"),
    )
