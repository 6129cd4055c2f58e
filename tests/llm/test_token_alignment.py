import base64
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starloom.llm.byte_tokenizers import ByteLevelTokens
from starloom.llm.token_alignment import align, coalesced, overlaps, weigh_links

from .corpus import documents, rows

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def cut():
    """Groups and links of one text, by comparing the places where tokens end."""
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as f:
        known = {int(i): base64.b64decode(b) for b, i in map(bytes.split, f)}
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))

    def spelled(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    def run(text):
        if not text:
            return [], [], []
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        assert b"".join(map(spelled, b)) == b"".join(map(known.get, a)) == (" " + text).encode()
        ends_a = list(accumulate(len(known[i]) for i in a))
        ends_b = list(accumulate(len(spelled(i)) for i in b))
        groups, x, y = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            i, j = ends_a.index(end, x) + 1, ends_b.index(end, y) + 1
            groups.append((a[x:i], b[y:j]))
            x, y = i, j
        return a, b, groups

    return run


def test_equals_comparing_ends(spark, cut):
    data = [r for r in rows(n=40) if len(r[1] or "") < 30_000]
    data += [(2000, "▁ stands for a space", None, None, 0), (2001, "  two  spaces \x00 <0x41> 日本 👍🏽 ﻿", None, None, 0)]
    want = {}
    counts = Counter()
    for doc, text, *_ in data:
        if doc == 2000:  # a piece model reads this character as a space, so the text isn't spelled
            want[doc] = ([], [], [])
            continue
        want[doc] = cut(text)
        counts.update((x[-1], y[-1]) for x, y in want[doc][2])
    top = Counter()
    for (_, second), n in counts.items():
        top[second] = max(top[second], n)

    aligned = align(documents(spark, data), chunk_bytes=2000, block_bytes=9000)
    texts = {r.doc_id: r for r in aligned.collect()}
    weighed = {r.doc_id: r for r in weigh_links(aligned.drop("groups")).collect()}
    assert texts.keys() == weighed.keys() == want.keys()
    for doc, (a, b, groups) in want.items():
        assert texts[doc].groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        links = [(x[-1], y[-1]) for x, y in groups]
        row = weighed[doc]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(a), len(b), len(groups), len(links))
        assert row.n_overlaps == sum(len(x) + len(y) - 1 for x, y in groups)
        assert row.n_best == sum(counts[x] == top[x[1]] for x in links)
        assert row.count_sum == sum(counts[x] for x in links)


def test_intervals_with_gaps():
    starts, ends = np.array([0, 2, 7, 1, 5, 9]), np.array([2, 5, 9, 4, 6, 12])
    order, group = coalesced(starts, ends, np.array([0, 0, 0, 1, 1, 1]))
    assert order.tolist() == [0, 3, 1, 4, 2, 5]
    assert group.tolist() == [0, 0, 0, 1, 2, 3]
    a, b = overlaps(starts[:3], ends[:3], starts[3:], ends[3:])
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (1, 0)]


def test_both_ways_of_byte_level_encoding_agree():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), "rb") as f:
        definition = f.read()
    fast = ByteLevelTokens(definition)
    slow = ByteLevelTokens(definition.replace(b'"add_prefix_space":false', b'"add_prefix_space":true').replace(b'"add_prefix_space": false', b'"add_prefix_space": true'))
    texts = [r[1] for r in rows(n=20) if r[1]]
    assert fast.encode(texts) == slow.encode(texts)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert weigh_links(align(empty)).collect() == []
