import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from starloom.llm.ball_tree import BallTree, Queries
from starloom.llm.lexical_search import search

from .corpus import documents, lower, rows

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, lower(text))


def ranking(docs, queries, k):
    """Every document scored for every query, one by one."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in sorted(set(queries)):
        scored = []
        for i, counts in held:
            m = 25 + 75 * sum(counts.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in terms(text)
                if counts[t]
            )
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_equals_scoring_every_document(spark):
    data = rows(n=90)
    rnd = random.Random(3)
    queries = []
    for item in range(25):
        words = terms(rnd.choice(data)[1])
        start = rnd.randrange(max(1, len(words)))
        queries.append((item, " ".join(words[start : start + rnd.randint(1, 30)]).upper()))
    queries += [queries[0], (100, "an An AN, the-the; É"), (101, "none such"), (102, ""), (104, "same " * 50)]
    asked = spark.createDataFrame([*queries, (103, None)], "item_id int, text string")
    want = ranking([(d[0], d[1]) for d in data], queries, 5)
    for blocks in (1_000_000, 500):  # one block of queries, and several
        got = search(documents(spark, data), asked, k=5, block_bytes=blocks)
        assert sorted(map(tuple, got.collect())) == want


def test_odd_tables(spark):
    asked = spark.createDataFrame([("q", "Alpha beta")], "item_id string, text string")
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert search(empty, asked).collect() == []
    assert search(documents(spark), asked.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    docs = spark.createDataFrame([(None, "alpha"), (3, "alpha"), (3, "alpha"), (2, "alpha"), (9, None), (8, "gamma")], "doc_id long, text string")
    assert [(r.rank, r.doc_id) for r in search(docs, asked).orderBy("rank").collect()] == [(1, 2), (2, 3), (3, 3), (4, None)]


@pytest.mark.parametrize("slice_terms", [1, 4, 50])
def test_tree_skips_subtrees_without_losing_a_row(slice_terms):
    rnd = np.random.default_rng(1)
    width, n = 50, 400
    dense = np.zeros((n, width), np.int64)
    for i in range(n):  # groups of documents with terms of their own
        group = i % 5
        chosen = rnd.choice(10, 4, replace=False) + 10 * group
        dense[i, chosen] = rnd.integers(1, 10**6, 4)
    row, term = np.nonzero(dense)
    starts = np.searchsorted(row, np.arange(n + 1))
    queries = Queries(np.array([0, 3, 5]), np.array([1, 4, 7, 20, 31]), np.array([9000, 10, 500, 7, 12_000]), slice_terms)
    tree = BallTree(starts, term, dense[row, term], width, queries, leaf=8)
    for q in range(2):
        own = slice(queries.starts[q], queries.starts[q + 1])
        scores = dense[:, queries.terms[own]] @ queries.weights[own]
        want = sorted(((int(s), -i) for i, s in enumerate(scores) if s > 0), reverse=True)[:10]
        found, looked_at = tree.best(q, 10)
        assert sorted(found, reverse=True) == want
        assert looked_at < n or slice_terms == 50
