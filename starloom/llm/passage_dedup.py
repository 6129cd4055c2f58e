"""Removal of passages that an earlier document already holds.

Every window of words has an anchor: the smallest hash of the short runs of
words in it.  Equal windows have equal anchors, so only passages around
anchors that several documents share can repeat.  Those passages are dealt
into shards by anchor; each shard builds a compressed index of its distinct
passages and streams them through it to find each window's first owner.

A notice in very many documents gives its anchors more passages than a task can
index, as each reaches into the text around the notice.  Passages of such
crowded anchors are first cut down to the windows that different passages
share, found by hashes that spread over all tasks.  What is left is mostly the
notice itself, so its copies merge.  It is dealt anew by anchors of longer runs
and then indexed like the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.fm_index import WindowIndex
from starloom.llm.storage import stored
from starloom.llm.text import WordHashes, texts
from starloom.llm.tiling import BASE, rolling
from starloom.session import shuffle_partitions

ANCHOR_WORDS = 10
CROWDED_WORDS = 500_000  # in all passages of an anchor


def window_minimum(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of each ``n`` neighbours."""
    width = 1
    while width < n:
        step = min(width, n - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def window_anchors(words: np.ndarray, window: int, run: int = ANCHOR_WORDS) -> np.ndarray:
    """Of each window, the smallest hash of ``run`` consecutive words in it."""
    run = min(run, window)
    return window_minimum(rolling(words, run), window - run + 1)


def anchored_passages(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, first window, number of windows)`` of each run of windows with one anchor."""
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 3
    anchors = window_anchors(words, window)
    starts = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    return anchors[starts].view(np.int64), starts, np.diff(np.append(starts, len(anchors)))


def drop_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id``, ``n_words``, ``n_removed`` and the ``text`` that is left.

    A word goes if it lies in ``window`` consecutive words that also stand, in
    the same order, in a document with a smaller id.  Windows are compared as
    they are in the input.  The words that stay are joined by single spaces.

    Null, empty and short texts lose nothing.  Rows without an id lose nothing
    and take nothing from others.  Rows that repeat an id don't take from each
    other, but all take from larger ids.
    """
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    version = F.xxhash64("text")
    anchors = stored(
        own.where("doc_id is not null").select("doc_id", version.alias("version"), "text").mapInArrow(
            _anchors(window), "doc_id long, version long, anchor long, start long, windows long"
        ),
        "anchors",
    )
    crowded = F.sum(F.col("windows") + window - 1) > CROWDED_WORDS
    shared = (
        anchors.groupBy("anchor")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), crowded.alias("crowded"))
        .where("low < high")
        .select("anchor", "crowded")
    )
    cuts = (
        anchors.join(shared, "anchor")
        .groupBy(F.col("doc_id").alias("of"), "version")
        .agg(F.collect_list(F.struct("anchor", "start", "windows", "crowded")).alias("cuts"))
    )
    same = (F.col("doc_id") == F.col("of")) & (version == F.col("version"))
    passages = stored(
        own.join(cuts, same).select("doc_id", "version", "text", "cuts").mapInArrow(
            _cutter(window), "doc_id long, version long, start long, anchor long, crowded boolean, words binary"
        ),
        "passages",
    )
    content = [F.xxhash64("words").alias("h1"), F.xxhash64(F.lit(1), "words").alias("h2")]
    distinct = [
        passages.where(kind).groupBy("anchor", "words").agg(F.min("doc_id").alias("owner")).select("anchor", *content, "words", "owner")
        for kind in ("not crowded", "crowded")
    ]
    earlier = _indexed(distinct[0], window).union(_indexed_crowds(distinct[1], window))
    spans = F.filter("spans", lambda s: s["owner"] < F.col("doc_id"))
    removed = (
        passages.select("doc_id", "version", "start", *content)
        .join(earlier, ["h1", "h2"])
        .select("doc_id", "version", F.transform(spans, lambda s: F.struct((s["first"] + F.col("start")).alias("a"), (s["last"] + F.col("start") + window).alias("b"))).alias("spans"))
        .where(F.size("spans") > 0)
        .groupBy(F.col("doc_id").alias("of"), "version")
        .agg(F.flatten(F.collect_list("spans")).alias("removed"))
    )
    return own.join(removed, same, "left").select("doc_id", "text", "removed").mapInArrow(
        _remover, "doc_id long, n_words long, n_removed long, text string"
    )


def _indexed(distinct: DataFrame, window: int) -> DataFrame:
    """``(h1, h2, spans)``: for each passage, the first owner of its windows among all passages of its anchor."""
    return (
        distinct.repartition(shuffle_partitions(distinct.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_searcher(window), "h1 long, h2 long, spans array<struct<first:long,last:long,owner:long>>")
    )


def _indexed_crowds(distinct: DataFrame, window: int, run: int = ANCHOR_WORDS) -> DataFrame:
    """The same for passages whose anchors, of ``run`` words, have too many of them for one task.

    One span gives the whole passage to its own owner.  Further ones come from
    an index of the pieces that other passages share, dealt by longer runs.
    Anchors that are still crowded are split again; a run as long as the window
    leaves one window for each anchor.
    """
    run = min(window, run + 2 * ANCHOR_WORDS)
    distinct = stored(distinct.select("h1", "h2", "words", "owner"), "crowded")
    windows = distinct.mapInArrow(_window_hashes(window), "h1 long, h2 long, owner long, at long, w1 long, w2 long")
    shared = stored(windows.groupBy("w1", "w2").agg(F.min("owner").alias("low"), F.max("owner").alias("high")).where("low < high").select("w1", "w2"), "shared-windows")
    places = windows.join(shared, ["w1", "w2"]).groupBy("h1", "h2").agg(F.array_sort(F.collect_list("at")).alias("places"))
    pieces = stored(
        distinct.join(places, ["h1", "h2"]).select("h1", "h2", "owner", "words", "places").mapInArrow(
            _shared_pieces(window, run), "h1 long, h2 long, owner long, at long, anchor long, words binary"
        ),
        "pieces",
    )
    content = [F.xxhash64("words").alias("p1"), F.xxhash64(F.lit(1), "words").alias("p2")]
    merged = pieces.groupBy("anchor", "words").agg(F.min("owner").alias("owner"))
    merged = merged.select("anchor", *[c.alias(h) for c, h in zip(content, ("h1", "h2"))], "words", "owner")
    n_words = F.size(F.split(F.col("words").cast("string"), " "))
    if run < window:
        crowded = stored(merged.groupBy("anchor").agg(F.sum(n_words).alias("n")).where(F.col("n") > CROWDED_WORDS).select("anchor"), "crowded-anchors")
        found = _indexed(merged.join(crowded, "anchor", "left_anti"), window)
        if not crowded.isEmpty():
            found = found.union(_indexed_crowds(merged.join(crowded, "anchor", "left_semi"), window, run))
    else:
        found = _indexed(merged, window)

    def moved(s: Column) -> Column:
        return F.struct((s["first"] + F.col("at")).alias("first"), (s["last"] + F.col("at")).alias("last"), s["owner"].alias("owner"))

    found = found.withColumnsRenamed({"h1": "p1", "h2": "p2"})
    taken = pieces.select("h1", "h2", "at", *content).join(found, ["p1", "p2"]).select("h1", "h2", F.transform("spans", moved).alias("spans"))
    own = F.struct(F.lit(0).cast("long").alias("first"), (n_words - window).cast("long").alias("last"), F.col("owner"))
    whole = distinct.select("h1", "h2", F.array(own).alias("spans"))
    return whole.union(taken).groupBy("h1", "h2").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _shared_pieces(window: int, run: int):
    """Cuts passages into runs of the windows at ``places`` that have one anchor."""
    schema = pa.schema([(n, pa.int64()) for n in ("h1", "h2", "owner", "at", "anchor")] + [("words", pa.binary())])

    def cut(batch: pa.RecordBatch, hashes: WordHashes) -> pa.RecordBatch:
        row, at, anchor, pieces = [], [], [], []
        for i, (text, places) in enumerate(zip(texts(batch.column(3)), batch.column(4))):
            words, places = text.split(), places.values.to_numpy()
            anchors = window_anchors(hashes.of(words), window, run)[places].view(np.int64)
            new = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (np.diff(places) > 1))))
            first, last = places[new].tolist(), places[np.append(new[1:], len(places)) - 1].tolist()
            row += [i] * len(new)
            at += first
            anchor += anchors[new].tolist()
            pieces += [b" ".join(words[a : b + window]) for a, b in zip(first, last)]
        ids = [batch.column(c).take(pa.array(row, pa.int64())) for c in range(3)]
        return pa.record_batch([*ids, pa.array(at, pa.int64()), pa.array(anchor, pa.int64()), pa.array(pieces, pa.binary())], schema=schema)

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for offset in range(0, len(batch), 1000):
                yield cut(batch.slice(offset, 1000), hashes)

    return parts


def _window_hashes(window: int):
    """Two independent hashes of every window of each passage."""
    names = ["h1", "h2", "owner", "at", "w1", "w2"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for whole in batches:
            for offset in range(0, len(whole), 1000):
                batch = whole.slice(offset, 1000)
                passages = [hashes.of(t.split()) for t in texts(batch.column(2))]
                lengths = np.fromiter(map(len, passages), np.int64, len(passages))
                counts = lengths - window + 1
                row = np.repeat(np.arange(len(passages)), counts)
                at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                place = at + np.repeat(np.cumsum(lengths) - lengths, counts)
                words = np.concatenate(passages)
                found = [rolling(w, window)[place].view(np.int64) for w in (words, (words ^ words >> np.uint64(29)) * BASE)]
                yield pa.record_batch([*(batch.column(i).take(pa.array(row)) for i in (0, 1, 3)), *map(pa.array, (at, *found))], names)

    return run


def _anchors(window: int):
    names = ["doc_id", "version", "anchor", "start", "windows"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [anchored_passages(hashes.of(t.split()), window) for t in texts(batch.column(2))]
            row = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
            columns = [np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in range(3)]
            yield pa.record_batch([batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), *map(pa.array, columns)], names)

    return run


def _cutter(window: int):
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "version", "start", "anchor")] + [("crowded", pa.bool_()), ("words", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, version, text, cuts in zip(*(c.to_pylist() for c in (batch.column(0), batch.column(1))), texts(batch.column(2)), batch.column(3).to_pylist()):
                words = text.split()
                for c in cuts:
                    start, stop = c["start"], c["start"] + c["windows"] + window - 1
                    rows.append((doc_id, version, start, c["anchor"], c["crowded"], b" ".join(words[start:stop])))
                if len(rows) > 20_000:
                    yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                    rows = []
            if rows:
                yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return run


def _searcher(window: int, shard_bytes: int = 8_000_000):
    """Indexes the passages of a partition in shards of whole anchor groups."""
    span = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("owner", pa.int64())])
    schema = pa.schema([("h1", pa.int64()), ("h2", pa.int64()), ("spans", pa.list_(span))])

    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        passages = [hashes.of(t.split()) for t in texts(rows.column("words"))]
        index = WindowIndex(passages, rows.column("owner").to_numpy(), window)
        spans = []
        for owners in index.first_owners(passages):
            new = np.flatnonzero(np.concatenate(([True], owners[1:] != owners[:-1])))
            last = np.append(new[1:], len(owners)) - 1
            spans.append([{"first": a, "last": b, "owner": o} for a, b, o in zip(new.tolist(), last.tolist(), owners[new].tolist())])
        found = pa.table([rows.column("h1"), rows.column("h2"), pa.array(spans, schema.field("spans").type)], schema=schema)
        yield from found.combine_chunks().to_batches(max_chunksize=10_000)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size < shard_bytes:
                continue
            rows = pa.Table.from_batches(held)
            anchor = rows.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))  # the last group may go on
            if whole:
                yield from search(rows.slice(0, whole))
            rest = rows.slice(whole)
            held, size = rest.to_batches(), rest.nbytes
        if held and sum(map(len, held)):
            yield from search(pa.Table.from_batches(held))

    return run


def _remover(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, removed, kept = [], [], []
        for text, spans in zip(texts(batch.column(1)), batch.column(2).to_pylist()):
            words = text.split()
            left, at = [], 0
            for start, stop in sorted((s["a"], s["b"]) for s in spans or ()):
                if stop > at:
                    left += words[at : max(start, at)]
                    at = stop
            left += words[at:]
            counts.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
        yield pa.record_batch(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )
