"""Token ids of whole texts, by the ``tokenizers`` library."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_FILE = "word_bpe_49k.json"
END_ID = 2
_PROBE = "One, two  3 o'clock. Ünder <tag> ..."


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes.

    Where the tokenizer keeps white space and punctuation apart, a text's ids are those
    of its words in a row, so each distinct word is encoded once and kept.  The
    store starts over when it holds ``limit`` words.  Other tokenizers encode
    each text as a whole.
    """

    def __init__(self, definition: str, end_id: int | None = END_ID, limit: int = 600_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.limit = limit
        self.end = b"" if end_id is None else np.uint32(end_id).tobytes()
        apart = self._ids("One,") == self._ids("One") + self._ids(",")
        model = self.tokenizer.model
        plain = ["thing", "shelter", "quizzes"]
        self.split = model.tokenize if all(self._ids(w) == _packed(model.tokenize(w)) for w in plain) else None
        self.by_word = apart and self._ids(_PROBE) == b"".join(map(self._ids, _PROBE.split()))

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(b".,!?;:")
        if self.split and word.isalpha() and word.islower():  # ASCII letters reach the model as they are
            ids = _packed(self.split(word.decode()))
        elif stem and stem != word and stem.decode().isalpha():  # letters and marks at their end are always apart
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = self._ids(word.decode())
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of one text, the end id last."""
        if not self.by_word:
            return self._ids(text.decode()) + self.end
        if b"<|" not in text:  # may be a special token, which is told by its case
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split())) + self.end


def _packed(tokens: list) -> bytes:
    return np.array([t.id for t in tokens], "<u4").tobytes()


class SharedEncoder:
    """A tokenizer sent to the workers by broadcast, so they need not see its file.

    A Python worker unpacks a broadcast value once, so the words it has
    encoded serve all its tasks.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, end_id: int | None = END_ID):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), encoding="utf-8") as f:
            self._shared = spark.sparkContext.broadcast(_Definition(f.read(), end_id))

    def __getstate__(self):
        return {"_shared": self._shared}

    def get(self) -> TextEncoder:
        return self._shared.value.encoder()


class _Definition:
    def __init__(self, text: str, end_id: int | None):
        self.text, self.end_id, self._encoder = text, end_id, None

    def __getstate__(self):
        return {"text": self.text, "end_id": self.end_id, "_encoder": None}

    def encoder(self) -> TextEncoder:
        if self._encoder is None:
            self._encoder = TextEncoder(self.text, self.end_id)
        return self._encoder
