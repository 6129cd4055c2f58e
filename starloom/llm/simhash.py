"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint is cut into so few segments that one of them differs by at most
one bit between any two fingerprints to be linked.  Each segment is indexed
once per bit with that bit left out, so such fingerprints meet in an equality
group, where the whole distance is verified.  Equal fingerprints are one entry
of the index, so a group of copies costs no more than one document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.storage import stored
from starloom.llm.text import texts
from starloom.session import shuffle_partitions

SEED = 42
BITS = 64
#: Groups up to this size are verified pair by pair; larger ones by leaving out bits and sorting.
PAIRWISE = 1024


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles as an unsigned 64-bit number; 0 without words.

    A-Z count as lower case.  A text of fewer words is one shingle.  A bit is
    set if more than half of the shingle hashes, repeats included, have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest, seed = xxhash.xxh64_intdigest, SEED
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.uint64, len(words) - k + 1)
    counts = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` per row, the fingerprint as a signed 64-bit number; a null text is empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in texts(batch.column(1))], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def _bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _masks(bits: int) -> np.ndarray:
    """All masks of a fingerprint with ``bits`` bits left out."""
    masks = {0}
    for _ in range(bits):
        masks = {m | 1 << i for m in masks for i in range(BITS) if not m >> i & 1}
    return ~np.array(sorted(masks), np.uint64)


def group_links(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of a group which lie within ``max_bits``, as pairs of positions.

    ``group`` is sorted.  Small groups are compared pair by pair.  In a large
    one, fingerprints that are equal once some ``max_bits`` bits are left out
    are chained in sorted order, which takes time in proportion to its size.
    """
    starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
    sizes = np.diff(np.append(starts, len(group)))
    size = np.repeat(sizes, sizes)
    left = np.flatnonzero(size <= PAIRWISE)
    a, b = [], []
    step = 1
    while len(left):
        left = left[left + step < len(group)]
        left = left[group[left] == group[left + step]]
        near = left[_bits_apart(prints[left], prints[left + step]) <= max_bits]
        a.append(near)
        b.append(near + step)
        step += 1
    for start, n in zip(starts[sizes > PAIRWISE], sizes[sizes > PAIRWISE]):
        own = prints[start : start + n]
        differing = np.bitwise_or.reduce(own ^ own[0])
        for mask in np.unique(_masks(max_bits) | ~differing):
            masked = own & mask
            order = np.argsort(masked)
            same = np.flatnonzero(masked[order[1:]] == masked[order[:-1]])
            a.append(start + order[same])
            b.append(start + order[same + 1])
    return (np.concatenate(a), np.concatenate(b)) if a else (np.zeros(0, np.int64),) * 2


def spanning_links(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the smallest position it is joined to by the links."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (up := root[root]).tobytes() != root.tobytes():
            root = up
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` per row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that links lead to, the own one
    included.  Empty and null texts have fingerprint 0 and are linked like any
    other.  Rows without an id get a result but lend their id to no component;
    rows that repeat an id are linked by each of their texts.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    entries = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).where("first is not null")
    links = entries.transform(_candidate_groups, max_bits).mapInArrow(_linker(max_bits), "a long, b long")
    components = connected_components(links)
    first_of = entries.join(components, F.col("first") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(first_of, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def _candidate_groups(entries: DataFrame, max_bits: int) -> DataFrame:
    """Entries once per segment and left-out bit, sorted into groups that agree in the rest of the segment."""
    width = -(-BITS // (max_bits // 2 + 1))
    low = f"(bit div {width} * {width})"
    high = f"least({low} + {width}, {BITS})"
    segment = f"shiftrightunsigned(shiftleft(fingerprint, int({BITS} - {high})), int({BITS} - {high} + {low}))"
    rest = F.expr(f"{segment} & ~shiftleft(1L, int(bit - {low}))")
    return (
        entries.select("fingerprint", "first", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("bit"))
        .select(F.xxhash64("bit", rest).alias("signature"), "fingerprint", "first")
        .repartition(shuffle_partitions(entries.sparkSession), "signature")
        .sortWithinPartitions("signature")
    )


def _linker(max_bits: int, rows: int = 1 << 19):
    """Verifies each group of equal signatures and returns links that keep its documents joined."""

    def links_of(signature: np.ndarray, prints: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        a, b = group_links(signature, prints.view(np.uint64), max_bits)
        root = spanning_links(len(first), a, b)
        moved = np.flatnonzero(root != np.arange(len(root)))
        pairs = np.unique(np.sort(np.stack([first[moved], first[root[moved]]], axis=1), axis=1), axis=0)
        return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        waiting: list[list[np.ndarray]] = []
        for batch in batches:
            waiting.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if sum(len(w[0]) for w in waiting) < rows:
                continue
            held = [np.concatenate([h, *(w[i] for w in waiting)]) for i, h in enumerate(held)]
            waiting = []
            whole = np.searchsorted(held[0], held[0][-1])  # the last group may go on
            if whole:
                yield links_of(*(h[:whole] for h in held))
                held = [h[whole:] for h in held]
        held = [np.concatenate([h, *(w[i] for w in waiting)]) for i, h in enumerate(held)]
        if len(held[0]):
            yield links_of(*held)

    return run


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document left of each group of near duplicates: the one with the smallest id.

    Rows without an id stay.
    """
    linked = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    later = linked.where(F.col("doc_id") > F.col("component_id")).select(F.col("doc_id").alias("__later")).distinct()
    return docs.join(later, F.col(id_col) == F.col("__later"), "left_anti")
