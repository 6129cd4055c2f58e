"""Line, passage and near-duplicate removal against brute-force versions."""

import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import passage_dedup
from starloom.llm.components import connected_components
from starloom.llm.fm_index import WaveletMatrix, WindowIndex
from starloom.llm.line_dedup import drop_repeated_lines
from starloom.llm.passage_dedup import drop_repeated_passages
from starloom.llm.simhash import PAIRWISE, group_links, keep_one_of_each_group, near_duplicates, spanning_links
from tests.llm.corpus import SCHEMA, documents, lower, rows, words_of


def test_a_text_of_many_lines_loses_one_of_them_quickly(spark):
    notice = "this made-up notice is long enough to be looked at"
    text = "\n".join(["line"] * 200_000 + [notice, "end"])
    docs = spark.createDataFrame([(i, text if i == 1 else notice) for i in range(1, 7)], "doc_id long, text string")
    start = time.monotonic()
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert time.monotonic() - start < 60
    assert (got[1].n_lines, got[1].n_dropped, got[1].text) == (200_002, 1, "\n".join(["line"] * 200_000 + ["end"]))


def test_lines_equal_brute_force(spark):
    data = rows()
    holders = defaultdict(set)

    def key(line):
        return lower(line.strip(" \t\n\x0b\f\r"))

    for i, text, *_ in data:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    expected = {}
    for i, text, *_ in data:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or i == max(holders[key(x)])]
        expected[i] = len(lines), len(lines) - len(kept), "\n".join(kept)
    got = drop_repeated_lines(documents(spark)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in got} == expected
    assert any(n for _, n, _ in expected.values())
    assert {r["extra col"] for r in got} == {r[4] for r in data}


@pytest.mark.parametrize("crowded_words", [passage_dedup.CROWDED_WORDS, 3000, 0])
def test_passages_equal_brute_force(spark, monkeypatch, crowded_words):
    monkeypatch.setattr(passage_dedup, "CROWDED_WORDS", crowded_words)
    data, window = rows(), 50
    first = {}
    for i, text, *_ in sorted(data):
        words = words_of(text)
        for j in range(len(words) - window + 1):
            first.setdefault(tuple(words[j : j + window]), i)
    expected = {}
    for i, text, *_ in data:
        words = words_of(text)
        gone = {k for j in range(len(words) - window + 1) if first[tuple(words[j : j + window])] < i for k in range(j, j + window)}
        expected[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    got = drop_repeated_passages(documents(spark)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == expected
    assert any(n for _, n, _ in expected.values())


def test_no_task_indexes_all_passages_around_a_common_notice(spark, monkeypatch):
    searcher = passage_dedup._searcher

    def bounded(window):
        search = searcher(window)

        def run(batches):
            batches = list(batches)
            anchors = Counter(a for b in batches for a in b.column(0).to_pylist())
            assert max(anchors.values(), default=0) < 6000
            yield from search(iter(batches))

        return run

    monkeypatch.setattr(passage_dedup, "_searcher", bounded)
    notice = " ".join(f"n{i}" for i in range(60))
    data = [(i, " ".join([*(f"a{i}x{j}" for j in range(45)), notice, *(f"b{i}x{j}" for j in range(45))]), None, None, None) for i in range(7000)]
    got = {r.doc_id: r.n_removed for r in drop_repeated_passages(documents(spark, data)).collect()}
    assert got == {i: 60 if i else 0 for i in range(7000)}


def test_rows_without_id_or_with_a_repeated_one(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, [(None, text, "s", None, 1), (5, text, "s", None, 2), (5, text, "s", None, 3), (9, text, "s", None, 4)])
    removed = sorted(((r.doc_id or 0), r.n_removed) for r in drop_repeated_passages(docs).collect())
    assert removed == [(0, 0), (5, 0), (5, 0), (9, 60)]
    lines = drop_repeated_lines(docs, min_docs=2).collect()
    assert sorted(((r.doc_id or 0), r.n_dropped) for r in lines) == [(0, 0), (5, 1), (5, 1), (9, 0)]
    groups = near_duplicates(docs).collect()
    assert {r.component_id for r in groups} == {5} and len(groups) == 4
    assert sorted((r.doc_id or 0) for r in keep_one_of_each_group(docs).collect()) == [0, 5, 5]


def simhash(text):
    words = words_of(lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark):
    prints = {i: simhash(text) for i, text, *_ in rows()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(documents(spark)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}
    assert len(set(group.values())) < len(group)


@pytest.mark.parametrize("operator", [drop_repeated_lines, drop_repeated_passages, near_duplicates])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_large_groups_are_linked_like_small_ones():
    rnd = np.random.default_rng(3)
    centre = rnd.integers(0, 2**63, 1, np.uint64)
    flips = np.uint64(1) << rnd.integers(0, 32, (PAIRWISE + 500, 3)).astype(np.uint64)
    prints = np.unique(centre ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2])
    prints = np.unique(np.concatenate([prints, rnd.integers(0, 2**32, 300, np.uint64) | centre >> np.uint64(32) << np.uint64(32)]))
    assert len(prints) > PAIRWISE
    root = spanning_links(len(prints), *group_links(np.zeros(len(prints), np.int64), prints, 2))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 2
    expected = spanning_links(len(prints), *np.nonzero(near))
    assert (root == expected).all()


@settings(max_examples=50, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40))
def test_spanning_links_join_what_the_links_join(links):
    a, b = np.array([x for x, _ in links], int), np.array([x for _, x in links], int)
    root = spanning_links(31, a, b)
    expected = list(range(31))
    for _ in range(31):
        for x, y in links:
            expected[x] = expected[y] = min(expected[x], expected[y])
    assert root.tolist() == expected


def test_components_of_chain_star_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (None, 3), (7, 200)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, 7: 7, **{i: 7 for i in range(200, 230)}}
    assert connected_components(links.limit(0)).count() == 0


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=200), st.integers(0, 9))
def test_wavelet_matrix_counts(values, value):
    matrix = WaveletMatrix(np.array(values))
    value = min(value, max(values))
    at = np.arange(len(values) + 1)
    assert matrix.occurrences(np.full(len(at), value), at).tolist() == [values[:i].count(value) for i in at]


@settings(max_examples=50, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), min_size=5, max_size=30), min_size=1, max_size=8))
def test_window_index_finds_first_owners(passages):
    owners = np.arange(len(passages))[::-1] * 2
    arrays = [np.array(p, np.uint64) for p in passages]
    found = WindowIndex(arrays, owners, 5).first_owners(arrays)
    for passage, got in zip(passages, found):
        for i, owner in enumerate(got):
            window = passage[i : i + 5]
            assert owner == min(o for p, o in zip(passages, owners) if any(p[j : j + 5] == window for j in range(len(p) - 4)))
