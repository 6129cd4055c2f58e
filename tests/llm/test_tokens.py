"""Token files and packed sequences: exact round trips."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm.packing import Packer, Piece, pack
from starloom.llm.token_files import decode_file, encode_file, read_token_files, write_token_files
from starloom.llm.tokens import TextEncoder
from tests.llm.corpus import SCHEMA, documents, rows


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for i, t, *_ in rows()}


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_encoder_equals_whole_text_encoding(name, by_word):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    with open(tokenizer_file(name), encoding="utf-8") as f:
        encoder = TextEncoder(f.read(), end_id=None, limit=50)
    assert encoder.by_word is by_word
    for _, text, *_ in rows():
        ids = np.frombuffer(encoder.encode((text or "").encode()), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=100, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 3), max_size=20), max_size=6))
def test_file_round_trip(docs):
    ids = np.array([x for d in docs for x in d], "<u4")
    lengths = np.array([len(d) for d in docs], np.int64)
    got = decode_file(encode_file(np.arange(len(docs)) - 3, lengths, ids))
    assert [x.tolist() for x in got] == [(np.arange(len(docs)) - 3).tolist(), lengths.tolist(), ids.tolist()]


def test_many_distinct_ids_take_more_bytes():
    ids = np.repeat(np.arange(70_000, dtype="<u4"), 2)
    assert (decode_file(encode_file(np.array([1]), np.array([len(ids)]), ids))[2] == ids).all()


def test_token_files_round_trip(spark, workdir, expected):
    folder = f"{workdir}/tokens"
    write_token_files(documents(spark), folder, ids_per_file=3000)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [(r.doc_id, bytes(r.ids)) for r in got] == sorted(expected.items())
    assert [r.start for r in got] == [0, *np.cumsum([len(r.ids) // 4 for r in got])[:-1]]


def test_token_files_of_no_documents_and_of_rows_without_id(spark, workdir):
    write_token_files(spark.createDataFrame([], SCHEMA), f"{workdir}/none")
    assert read_token_files(spark, f"{workdir}/none").count() == 0
    write_token_files(documents(spark, [(None, "a", None, None, None), (1, None, None, None, None)]), f"{workdir}/odd")
    assert [(r.doc_id, len(r.ids)) for r in read_token_files(spark, f"{workdir}/odd").orderBy("start").collect()] == [(None, 8), (1, 4)]


def test_packing_keeps_every_id_once(spark, expected):
    pieces = pack(documents(spark), size=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert p.length * 4 == len(p.ids) and p.ids_crc32 == zlib.crc32(p.ids) and p.doc_tokens * 4 == len(expected[p.doc_id])
    for i, ids in expected.items():
        own = sorted(by_doc[i], key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == ids
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        total = sum(p.length for p in own)
        assert total <= 256 and total & (total - 1) == 0
    assert pack(spark.createDataFrame([], SCHEMA)).count() == 0


def test_level_leaves_the_smallest_sum_of_squares():
    packer = Packer(10)
    rnd = np.random.default_rng(1)
    for n in rnd.integers(1, 10, 300):
        def squares(level):
            counts = packer.counts.copy()
            counts[level] -= level > 0
            counts[level + n] += level + n < 10
            return int((counts[:10] ** 2).sum())

        possible = [level for level in range(11 - n) if level == 0 or packer.counts[level]]
        assert squares(packer.level_for(int(n))) == min(map(squares, possible))
        list(packer.add(Piece(1, 0, bytes(4 * int(n)), int(n))))
