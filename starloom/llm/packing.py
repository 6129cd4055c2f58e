"""Packing of documents into training sequences by the sum-of-squares rule.

Documents arrive one by one.  An array counts the partly filled sequences at
each fill level.  A document goes to the level that leaves the sum of the
squared counts smallest, which keeps levels varied, so that later documents
find a sequence they complete.  Longer documents fill whole sequences first.
What is still open at the end of a task is joined by cutting, so no sequence
is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import texts
from starloom.llm.tokens import SharedEncoder


@dataclass
class Piece:
    """A run of one document's ids; ``start`` counts the document's ids before it."""

    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, n: int) -> tuple[Piece, Piece]:
        head, tail = self.ids[: 4 * n], self.ids[4 * n :]
        return Piece(self.doc_id, self.start, head, self.doc_tokens), Piece(self.doc_id, self.start + n, tail, self.doc_tokens)


class Packer:
    """Places pieces into sequences of ``size`` ids and hands out each sequence once it is full."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def level_for(self, n: int) -> int:
        """The fill level whose sequence takes ``n`` ids at the smallest sum of squared counts; the fullest if tied."""
        levels = np.concatenate(([0], np.flatnonzero(self.counts[: self.size - n + 1])))
        leave = np.where(levels > 0, 1 - 2 * self.counts[levels], 0)
        after = levels + n
        arrive = np.where(after < self.size, 1 + 2 * self.counts[after], 0)
        change = leave + arrive
        return int(levels[len(levels) - 1 - np.argmin(change[::-1])])

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        while len(piece) >= self.size:
            head, piece = piece.cut(self.size)
            yield [head]
        if not len(piece):
            return
        level = self.level_for(len(piece))
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.counts[level] -= 1
        pieces.append(piece)
        after = level + len(piece)
        if after == self.size:
            yield pieces
        else:
            self.open.setdefault(after, []).append(pieces)
            self.counts[after] += 1

    def finish(self) -> Iterator[list[Piece]]:
        """Joins the open sequences, fullest first; the last ids make sequences of a power of two each."""
        rest = [p for level in sorted(self.open, reverse=True) for pieces in self.open[level] for p in pieces]
        left = sum(map(len, rest))
        rest.reverse()
        while left:
            target = min(self.size, 1 << left.bit_length() - 1)
            left -= target
            pieces = []
            while target:
                piece = rest.pop()
                if len(piece) > target:
                    piece, tail = piece.cut(target)
                    rest.append(tail)
                pieces.append(piece)
                target -= len(piece)
            yield pieces
        self.open.clear()
        self.counts[:] = 0


SCHEMA = pa.schema(
    [(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    + [("ids", pa.binary())]
)


def pack(
    docs: DataFrame,
    size: int = 4096,
    tokenizer: str | None = None,
    with_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every document's token ids, cut into pieces that fill sequences of ``size`` ids.

    A row is a piece: its document, its start and length there, the CRC-32 of
    its ids, the document's length, its sequence and offset there, and the ids
    (little-endian unsigned 32-bit), unless ``with_ids`` is off.  Each id lies
    in one piece; offsets have no gaps.  Sequences are full but for the last
    few of each task, which hold a power of two.

    A null text is an empty one: the end id alone.  Rows without an id, or
    with a repeated one, are packed like any other.  Tasks pack what they
    read, so nothing is shuffled.
    """
    encoder = SharedEncoder(docs.sparkSession, tokenizer)
    schema = SCHEMA if with_ids else pa.schema(list(SCHEMA)[:-1])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.get().encode
        packer = Packer(size)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def placed(sequences: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for pieces in sequences:
                offset = 0
                for p in pieces:
                    rows.append((p.doc_id, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, sequence, offset, p.ids))
                    offset += len(p)
                sequence += 1

        def taken() -> pa.RecordBatch:
            columns = list(zip(*rows))
            rows.clear()
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                ids = encode(text)
                placed(packer.add(Piece(doc_id, 0, ids, len(ids) // 4)))
                if len(rows) >= 2000:
                    yield taken()
        placed(packer.finish())
        if rows:
            yield taken()

    columns = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, columns + ", ids binary" * with_ids)
