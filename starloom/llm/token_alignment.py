"""Alignment of two tokenizers over the same texts.

Both cut a text into intervals of bytes.  All intervals of both are sorted by
their start, and the furthest end so far is carried along: where the next start
reaches it, no token spans the place, and a new group begins.  Within a group,
overlapping intervals are expanded into pairs; a pair that ends together links
a token of one vocabulary to one of the other.  Counted over the whole corpus,
links tell which tokens mean the same, as needed to carry embeddings or
distilled probabilities from one vocabulary to another.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.byte_tokenizers import SharedTokenizer, TokenTable
from starloom.llm.storage import stored

FIRST_FILE, SECOND_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"


def coalesced(starts: np.ndarray, ends: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Intervals in the order of their starts, and the group of each: groups share no byte."""
    order = np.lexsort((kinds, starts))
    reached = np.maximum.accumulate(ends[order])
    return order, np.cumsum(np.append(0, starts[order][1:] >= reached[:-1])) if len(order) else order


def overlaps(starts_a: np.ndarray, ends_a: np.ndarray, starts_b: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping intervals of two rows of intervals, each in order and apart."""
    first = np.searchsorted(ends_b, starts_a, "right")
    counts = np.searchsorted(starts_b, ends_a, "left") - first
    a = np.repeat(np.arange(len(starts_a)), counts)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts - first, counts)


class _Names:
    """Decimal ids with the mark that follows them, to write groups as text."""

    def __init__(self, size: int):
        self.marked = [b"%d%s" % (i, mark) for mark in (b",", b"|", b";") for i in range(size)]
        self.size = size

    def write(self, ids: np.ndarray, kinds: np.ndarray, groups: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Per text its groups, like ``a1,a2|b1;a3|b2,b3``."""
        mark = np.where(np.diff(groups, append=-1) != 0, 2, np.diff(kinds, append=0) != 0)
        parts = [self.marked[i] for i in (ids + mark * self.size).tolist()]
        return [b"".join(parts[a:b])[:-1].decode() for a, b in zip(bounds, bounds[1:])]


def _tokens(table: TokenTable, texts: list[str], raw: list[bytes]) -> list[list[int]]:
    """Ids of each text; None where the tokens don't spell it."""
    return [ids if b"".join([table.bytes[i] for i in ids]) == whole else None for ids, whole in zip(table.encode(texts), raw)]


def _aligned(texts: list[str | None], a: TokenTable, b: TokenTable, names: _Names) -> dict[str, pa.Array]:
    plain = [t or "" for t in texts]
    raw = [b" " + t.encode() if t else b"" for t in plain]
    both = list(zip(_tokens(a, plain, raw), _tokens(b, plain, raw)))
    both = [(x, y) if t and x is not None and y is not None else ([], []) for t, x, y in zip(plain, *zip(*both))]
    n = len(both)
    sizes = [np.fromiter((len(pair[k]) for pair in both), np.int64, n) for k in (0, 1)]
    ids = [np.fromiter((i for pair in both for i in pair[k]), np.int64, int(sizes[k].sum())) for k in (0, 1)]
    lengths = [a.length[ids[0]], b.length[ids[1]]]
    ends = [np.cumsum(x) for x in lengths]  # of all texts in a row: both tokenizers reach each text's end
    starts = [e - x for e, x in zip(ends, lengths)]
    docs = [np.repeat(np.arange(n), s) for s in sizes]

    kinds = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
    order, group = coalesced(np.concatenate(starts), np.concatenate(ends), kinds)
    by_group = np.argsort(group * 2 + kinds[order], kind="stable")
    order, group = order[by_group], group[by_group]
    doc = np.concatenate(docs)[order]
    written = names.write(np.concatenate(ids)[order], kinds[order], group, np.searchsorted(doc, np.arange(n + 1)))
    new = np.diff(group, prepend=-1) != 0

    of_a, of_b = overlaps(starts[0], ends[0], starts[1], ends[1])
    together = ends[0][of_a] == ends[1][of_b]
    linked = docs[0][of_a[together]]
    links = ids[0][of_a[together]] << 32 | ids[1][of_b[together]]
    return {
        "n_a": pa.array(sizes[0]),
        "n_b": pa.array(sizes[1]),
        "n_groups": pa.array(np.bincount(doc[new], minlength=n)),
        "n_overlaps": pa.array(np.bincount(docs[0][of_a], minlength=n)),
        "groups": pa.array(written, pa.string()),
        "links": pa.ListArray.from_arrays(pa.array(np.searchsorted(linked, np.arange(n + 1)).astype(np.int32)), pa.array(links)),
    }


def align(
    docs: DataFrame,
    first_tokenizer: str | None = None,
    second_tokenizer: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = 1_000_000,
    block_bytes: int = 12_000_000,
) -> DataFrame:
    """How two tokenizers cut every text: one row per document.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_overlaps`` (pairs of tokens that share a byte), ``groups`` (the ids of
    each group as text, ``a1,a2|b1;a3|b2,b3``), ``links`` (pairs of ids that end
    together, the first shifted left by 32 bits) and ``block`` (texts of about
    ``block_bytes`` that one task has read in a row).

    The tokenizers are files, by default those named above in the folder
    ``TOKENIZER_DIR``.  A null or empty text, and one that a tokenizer does not
    spell byte for byte, has no tokens.  Rows that repeat an id are aligned each.
    """
    spark = docs.sparkSession
    shared = [
        SharedTokenizer(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], name))
        for path, name in ((first_tokenizer, FIRST_FILE), (second_tokenizer, SECOND_FILE))
    ]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = (s.get() for s in shared)
        names = _Names(max(len(a.bytes), len(b.bytes)))
        block, read = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            sizes = np.fromiter((len(t or "") for t in batch.column(1).to_pylist()), np.int64, len(batch))
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes, prepend=0))
            for lo, hi in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                if lo == hi:
                    continue
                part = batch.slice(lo, hi - lo)
                found = _aligned(part.column(1).to_pylist(), a, b, names)
                yield pa.record_batch([part.column(0), *found.values(), pa.array([block] * len(part))], ["doc_id", *found, "block"])
                read += int(sizes[lo:hi].sum())
                if read >= block_bytes:
                    block, read = block + 1, 0

    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    kind = own.schema["doc_id"].dataType.simpleString()
    columns = "n_a long, n_b long, n_groups long, n_overlaps long, groups string, links array<long>, block long"
    return own.mapInArrow(run, f"doc_id {kind}, {columns}")


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Adds how common each document's links are in the whole table; ``links`` and ``block`` go.

    A link's count is how often its pair of ids is linked anywhere.  New columns:
    ``n_links``, ``n_best`` (links whose count is the highest among those of
    their second id, ties included) and ``count_sum`` (over the links).

    Links are counted per block of documents, so what is joined is one row per
    pair and block, however common the pair.
    """
    table = stored(aligned, "alignment")
    asked = table.select("block", F.explode("links").alias("link")).groupBy("block", "link").agg(F.count("*").alias("n"))
    counts = asked.groupBy("link").agg(F.sum("n").alias("count")).withColumn("second", F.col("link").bitwiseAND(0xFFFFFFFF))
    highest = counts.groupBy(F.col("second").alias("of")).agg(F.max("count").alias("highest"))
    known = counts.join(highest, F.col("second") == F.col("of")).select("link", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = asked.join(known, "link").select(F.col("block").alias("asking"), "link", "count", "best")
    kept = [f for f in table.schema if f.name not in ("links", "block")]

    def add_up(docs: pa.Table, answers: pa.Table) -> pa.Table:
        links = docs.column("links").combine_chunks()
        sizes = np.diff(links.offsets.to_numpy())
        answers = answers.sort_by("link")
        at = np.searchsorted(answers.column("link").to_numpy(), links.flatten().to_numpy())
        bounds = np.cumsum(np.append(0, sizes))

        def sums(column: str) -> pa.Array:
            total = np.cumsum(np.append(0, answers.column(column).cast(pa.int64()).to_numpy()[at]))
            return pa.array(total[bounds[1:]] - total[bounds[:-1]])

        out = docs.select([f.name for f in kept])
        for name, column in (("n_links", pa.array(sizes.astype(np.int64))), ("n_best", sums("best")), ("count_sum", sums("count"))):
            out = out.append_column(name, column)
        return out

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + ["n_links long, n_best long, count_sum long"])
    return table.groupBy("block").cogroup(answers.groupBy("asking")).applyInArrow(add_up, schema)
