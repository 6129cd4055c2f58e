"""Binary files of token ids: frequency-ranked, in one to four bytes each.

A file holds, in this order and little-endian:

* 8 bytes ``TOKRANK1``; numbers of documents, ids and ranks (3 x uint64)
* the distinct token ids by falling frequency (uint32 each): an id is written
  as its place in this table, so frequent ids take one byte
* document ids and their numbers of token ids (int64 each); a null id is the
  smallest int64
* control bytes: per four ids, two bits each for the number of bytes less one
* the data bytes

Controls are separate from data, so a file is decoded by looking up each
control byte in a table of 256 byte masks, without a loop over ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.text import texts
from starloom.llm.tokens import SharedEncoder

MAGIC = b"TOKRANK1"
#: Tokenizers hardly have more ids than this; larger ones are ranked by a slower way to the same file.
VOCABULARY = 1 << 22
NO_ID = np.iinfo(np.int64).min


def _byte_masks() -> np.ndarray:
    """For each control byte, which of the 16 bytes of four ids are stored."""
    control = np.arange(256)[:, None]
    lengths = (control >> np.array([0, 2, 4, 6]) & 3) + 1
    return (np.arange(4) < lengths[:, :, None]).reshape(256, 16)


def encode_file(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of a file with the documents' ids (uint32), one document after the other."""
    if len(ids) and ids.max() < VOCABULARY:  # counted without sorting
        counts = np.bincount(ids)
        distinct = np.flatnonzero(counts)
        counts, place = counts[distinct], (np.cumsum(counts > 0) - 1)[ids]
    else:
        distinct, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(order), "<u4")
    rank[order] = np.arange(len(order), dtype="<u4")
    ranks = np.zeros(-(-len(ids) // 4) * 4, "<u4")
    ranks[: len(ids)] = rank[place]
    size = ((ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)).reshape(-1, 4)
    control = (size << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 16)[_byte_masks()[control]]
    head = np.array([len(doc_ids), len(ids), len(distinct)], "<u8")
    parts = (head, distinct[order].astype("<u4"), doc_ids.astype("<i8"), lengths.astype("<i8"), control, data)
    return MAGIC + b"".join(p.tobytes() for p in parts)


def decode_file(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document ids, numbers of token ids, and all token ids of a file."""
    if raw[:8] != MAGIC:
        raise ValueError("not a token file")
    n_docs, n_ids, n_ranks = (int(x) for x in np.frombuffer(raw, "<u8", 3, 8))
    at = 32
    table = np.frombuffer(raw, "<u4", n_ranks, at)
    doc_ids = np.frombuffer(raw, "<i8", n_docs, at := at + 4 * n_ranks)
    lengths = np.frombuffer(raw, "<i8", n_docs, at := at + 8 * n_docs)
    control = np.frombuffer(raw, np.uint8, -(-n_ids // 4), at := at + 8 * n_docs)
    data = np.frombuffer(raw, np.uint8, offset=at + len(control))
    ranks = np.zeros((len(control), 16), np.uint8)
    ranks[_byte_masks()[control]] = data
    return doc_ids, lengths, table[ranks.reshape(-1).view("<u4")[:n_ids]] if n_ids else np.zeros(0, "<u4")


def _open(folder: str) -> tuple[FileSystem, str]:
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[len("file:") :]
    return FileSystem.from_uri(folder)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    ids_per_file: int = 8_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encodes all documents into token files under ``folder``, in ascending order of their ids.

    ``folder`` must be a new folder that all executors can write to.  A null
    text is an empty one: the end id alone.  Rows without an id come first;
    rows that repeat an id stay next to each other.  The table ``files`` in
    the folder lists the valid files: what a lost task left is not in it.
    """
    encoder = SharedEncoder(docs.sparkSession, tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.get().encode
        task = TaskContext.get()
        held_docs: list[int] = []
        held_ids: list[bytes] = []
        size = number = 0

        def flush() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held_ids), "<u4")
            lengths = np.array([len(x) // 4 for x in held_ids], np.int64)
            name = f"{task.partitionId():06d}-{number:04d}-{task.taskAttemptId()}.tokens"
            fs, root = _open(folder)
            with fs.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(encode_file(np.array(held_docs, np.int64), lengths, ids))
            row = {"part": task.partitionId(), "number": number, "name": name, "n_ids": len(ids)}
            held_docs.clear()
            held_ids.clear()
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("name", pa.string()), ("n_ids", pa.int64())])
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                held_docs.append(NO_ID if doc_id is None else doc_id)
                held_ids.append(encode(text))
                size += len(held_ids[-1]) // 4
                if size >= ids_per_file:
                    yield flush()
                    size, number = 0, number + 1
        if held_docs:
            yield flush()

    fs, root = _open(folder)
    fs.create_dir(root, recursive=True)
    (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(run, "part int, number int, name string, n_ids long")
        .write.parquet(f"{folder}/files")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, ids)`` per document of the files under ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.  Only the list of files, a row per
    some million ids, is brought into one order.
    """
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files")
    files = files.select("name", F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("start"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with fs.open_input_stream(f"{root}/{name}", compression=None) as f:
                    doc_ids, lengths, ids = decode_file(f.read())
                ends = np.cumsum(lengths)
                raw, cuts = ids.tobytes(), (ends * 4).tolist()
                for part in range(0, len(doc_ids), 1000):
                    rows = range(part, min(part + 1000, len(doc_ids)))
                    pieces = [raw[cuts[i] - 4 * int(lengths[i]) : cuts[i]] for i in rows]
                    own = doc_ids[rows.start : rows.stop]
                    yield pa.record_batch(
                        [
                            pa.array(own, mask=own == NO_ID),
                            pa.array(start + (ends - lengths)[rows.start : rows.stop]),
                            pa.array(pieces, pa.binary()),
                        ],
                        ["doc_id", "start", "ids"],
                    )

    many = max(1, spark.sparkContext.defaultParallelism)
    return files.repartition(many, "name").mapInArrow(run, "doc_id long, start long, ids binary")
