"""Ranked lexical search: the best documents for each of a set of short queries.

A document scores by the terms it shares with a query: rare terms weigh more,
repeats weigh less and less, and long documents are marked down.  All scores are
integers, so they are the same on every cluster.

Each document becomes a sparse vector over the terms of the queries.  Tasks build
trees of balls over their documents (:mod:`starloom.llm.ball_tree`), search them
for every query and return their best; Spark ranks these.  The queries are taken
in blocks of bounded size, so neither the driver nor a task holds all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.ball_tree import BallTree, Queries
from starloom.llm.storage import stored
from starloom.llm.text import text_bytes, texts

#: Letters, digits and all beyond ASCII make up terms; A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class Vocabulary(dict):
    """The number of each query term; -1 for any other word."""

    def __missing__(self, word: bytes) -> int:
        return -1


def _counted(texts_: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text the number of its terms and the bounds of its cells; per cell the term's number and count."""
    size = max(len(vocabulary), 1)
    sizes, keys = np.zeros(len(texts_), np.int64), [np.zeros(0, np.int64)]
    for i, text in enumerate(texts_):
        words = terms_of(text)
        sizes[i] = len(words)
        found = np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words))
        keys.append(found[found >= 0] + i * size)
    cells, counts = np.unique(np.concatenate(keys), return_counts=True)
    return sizes, np.searchsorted(cells, np.arange(len(texts_) + 1) * size), cells % size, counts


def term_vectors(docs: DataFrame, vocabulary: Vocabulary, id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, n_terms, terms, counts)`` of each document with any term; the last two as packed 32-bit numbers."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, bounds, terms, counts = _counted(texts(batch.column(1)), shared.value)
            packed = [
                pa.array([column[a:b].astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                for column in (terms, counts)
            ]
            yield pa.record_batch([batch.column(0), pa.array(sizes), *packed], ["doc_id", "n_terms", "terms", "counts"])

    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    kind = own.schema["doc_id"].dataType.simpleString()
    return own.mapInArrow(run, f"doc_id {kind}, n_terms long, terms binary, counts binary").where("n_terms > 0")


def document_frequencies(vectors: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of ``size`` terms stands."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            found += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), minlength=size)
        terms = np.flatnonzero(found)
        yield pa.record_batch([pa.array(terms), pa.array(found[terms])], ["term", "n"])

    held = vectors.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[held.column("term").to_numpy()] = held.column("n").to_numpy()
    return out


def _search_block(docs: DataFrame, block: pa.Table, k: int, slice_terms: int, id_col: str, text_col: str) -> DataFrame | None:
    """The best documents of each partition for each query of one block."""
    vocabulary = Vocabulary()
    for text in texts(block.column(1)):
        for word in terms_of(text):
            vocabulary.setdefault(word, len(vocabulary))
    if not vocabulary:
        return None
    _, starts, terms, repeats = _counted(texts(block.column(1)), vocabulary)
    vectors = stored(term_vectors(docs, vocabulary, id_col, text_col), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count("*"), F.sum("n_terms")).first()
    holding = document_frequencies(vectors, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    queries = Queries(starts, terms, repeats * weights[terms], slice_terms)
    shared = docs.sparkSession.sparkContext.broadcast((queries, block.column(0).combine_chunks()))
    width = len(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, ids = shared.value
        floors = [[] for _ in range(len(queries))]  # the k best scores so far of each query
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column(0)))  # equal scores go to the smaller id
            cells = batch.column(2).to_pylist()
            bounds = np.cumsum([0, *(len(c) // 4 for c in cells)])
            held = np.frombuffer(b"".join(cells), "<u4").astype(np.int64)
            counts = np.frombuffer(b"".join(batch.column(3).to_pylist()), "<u4").astype(np.int64)
            marked_down = 25 + 75 * batch.column(1).to_numpy() * n_docs // n_terms
            values = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(marked_down, np.diff(bounds)))
            tree = BallTree(bounds, held, values, width, queries)
            found = []
            for q in range(len(queries)):
                best, _ = tree.best(q, k, floors[q][0] if len(floors[q]) == k else 1)
                found += [(q, -row, score) for score, row in best]
                floors[q] = sorted([*floors[q], *(score for score, _ in best)])[-k:]
            number, row, score = (pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], [])))
            yield pa.record_batch([number, ids.take(number), batch.column(0).take(row), score], ["query", "item_id", "doc_id", "score"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    item_kind = "string" if pa.types.is_string(block.schema.types[0]) else "long"
    holds_any = vectors.where(F.octet_length("terms") > 0)
    return holds_any.mapInArrow(run, f"query long, item_id {item_kind}, doc_id {kinds['doc_id']}, score long")


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    block_bytes: int = 1_000_000,
    slice_terms: int = 4,
) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z
    lower-cased.  A document's score adds up, over the query's terms with
    repeats, the term's weight times its saturated count in the document.
    Documents that share no term with a query are not ranked for it, so a query
    may have fewer than ``k`` rows or none.  Equal scores rank by ascending id, null last.

    A null or empty text has no terms.  Documents that repeat an id are ranked
    each.  Equal queries count once; if an id comes with several texts, each
    is ranked by itself.  The query's id is returned as long or string.
    """
    kind = "string" if queries.schema[query_id_col].dataType.simpleString() in ("string", "binary") else "long"
    own = queries.select(F.col(query_id_col).cast(kind).alias("item_id"), F.col(query_text_col).cast("string").alias("text")).distinct()
    blocks = -(-text_bytes(own, "text") // block_bytes)
    found = []
    for i in range(blocks):
        part = own.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toArrow()
        best = _search_block(docs, part, k, slice_terms, id_col, text_col)
        if best is not None:
            found.append(best.withColumn("block", F.lit(i)))
    if not found:
        return docs.select(F.col(id_col).alias("doc_id")).limit(0).selectExpr(
            f"cast(null as {kind}) item_id", "cast(null as int) rank", "doc_id", "cast(null as long) score"
        )
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
