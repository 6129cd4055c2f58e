"""What the text operators share: white space, letter case, words and row keys.

White space is the six ASCII characters ``[\\x20\\x09-\\x0D]``; only A-Z are
folded to lower case.  Python's ``bytes`` methods follow both rules exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(col: Column) -> Column:
    """Lower-cases A-Z alone; pure ASCII takes the faster built-in way to the same result."""
    ascii_only = F.octet_length(col) == F.char_length(col)
    return F.when(ascii_only, F.lower(col)).otherwise(F.translate(col, UPPER, LOWER))


def strip_ascii(col: Column) -> Column:
    return F.btrim(col, F.lit(WHITE_SPACE))


def text_bytes(docs: DataFrame, text_col: str) -> int:
    """Bytes of all texts, to size blocks by."""
    return docs.agg(F.sum(F.octet_length(text_col).cast("long")).alias("n")).first()["n"] or 0


def texts(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


class WordHashes(dict):
    """64-bit hash of each word, computed once per distinct word; starts over when full."""

    def __init__(self, limit: int = 1_000_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))

