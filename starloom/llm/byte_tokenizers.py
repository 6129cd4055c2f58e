"""Tokenizers whose tokens are known to the byte, so that two of them can be laid side by side.

Both kinds encode a text with a space before it: byte-level BPE is given the
space, piece models add it themselves.
"""

from __future__ import annotations

import json
import os

import numpy as np
import sentencepiece
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelTokens:
    """Byte-level BPE from a ``tokenizers`` definition; special tokens inside texts are plain text.

    Where the definition merges in the order of its ids and splits by the usual
    pattern, ``tiktoken`` gives the same ids several times faster and is used.
    """

    def __init__(self, definition: bytes):
        rules = json.loads(definition)
        letters = _byte_letters()
        known = {i: token for token, i in rules["model"]["vocab"].items()}
        self.bytes = [b""] * (max(known) + 1)
        for i, token in known.items():
            self.bytes[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        vocabulary = rules["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in rules["model"]["merges"]]
        merged = [vocabulary[a + b] for a, b in merges]
        split = rules["pre_tokenizer"] or {}
        plain = not rules["normalizer"] and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        if plain and merged == sorted(set(merged)) and set(letters) <= set(vocabulary):
            ranks = {bytes([b]): vocabulary[c] for c, b in letters.items()} | {self.bytes[i]: i for i in merged}
            fast = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
            self._encode = fast.encode_ordinary
        else:
            slow = Tokenizer.from_str(definition.decode())
            slow.encode_special_tokens = True
            self._encode = lambda text: slow.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encode(" " + text) for text in texts]


class PieceTokens:
    """A sentencepiece model; unknown bytes are tokens of their own."""

    def __init__(self, definition: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        pieces = ((i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size()))
        self.bytes = [
            bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class TokenTable:
    """What alignment needs of a tokenizer: ids of texts, and the bytes, length and decimal name of each id."""

    def __init__(self, tokens: ByteLevelTokens | PieceTokens):
        self.encode, self.bytes = tokens.encode, tokens.bytes
        self.length = np.array([len(b) for b in tokens.bytes], np.int64)


class SharedTokenizer:
    """A tokenizer file sent to the workers by broadcast; each worker loads it once."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as f:
            self._shared = spark.sparkContext.broadcast(_File(f.read(), os.path.splitext(path)[1] == ".model"))

    def __getstate__(self):
        return {"_shared": self._shared}

    def get(self) -> TokenTable:
        return self._shared.value.table()


class _File:
    def __init__(self, content: bytes, pieces: bool):
        self.content, self.pieces, self._table = content, pieces, None

    def __getstate__(self):
        return {"content": self.content, "pieces": self.pieces, "_table": None}

    def table(self) -> TokenTable:
        if self._table is None:
            self._table = TokenTable((PieceTokens if self.pieces else ByteLevelTokens)(self.content))
        return self._table
