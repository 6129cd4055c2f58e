"""Language-model scores, quality selection, host rules, URL rules and benchmark leaks."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import host_rules, importance, ppm, tiling, url_rules
from tests.llm.corpus import SCHEMA, documents, lower, rows, words_of


def ppm_log10(streams, text, order=ppm.ORDER):
    """Prediction by partial matching, symbol by symbol, with dictionaries."""
    counts = defaultdict(Counter)
    for s in streams:
        padded = b"\n" * order + s
        for i in range(order, len(padded)):
            for j in range(order + 1):
                counts[padded[i - j : i]][padded[i]] += 1
    total, padded = 0.0, b"\n" * order + text
    for i in range(order, len(padded)):
        excluded = set()
        for j in range(order, -1, -1):
            left = {s: n for s, n in counts.get(padded[i - j : i], {}).items() if s not in excluded}
            if not left:
                continue
            n = sum(left.values())
            if padded[i] in left:
                total += math.log10((2 * left[padded[i]] - 1) / (2 * n))
                break
            total += math.log10(len(left) / (2 * n))
            excluded |= set(left)
        else:
            total += -math.log10(256 - len(excluded))
    return total


def test_scores_equal_symbol_by_symbol_coding(spark):
    data = [r for r in rows(n=24) if len(r[1] or "") < 4000]
    learn = {r[0] for r in data if r[0] % 2}
    tokens = {r[0]: [*words_of(lower(r[1])), ""] for r in data}
    streams = {i: (" ".join(t[:-1]) + "\n").encode() for i, t in tokens.items()}
    counts = Counter(t for i in learn for t in tokens[i])
    n, kinds = sum(counts.values()), len(counts)
    got = ppm.score(documents(spark, data), F.col("doc_id") % 2 == 1, block_bytes=3000).collect()
    assert len(got) == len(data)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id not in learn, len(own), sum(counts[t] > 0 for t in own), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (n + kinds + 1)) for t in own), rel_tol=1e-9)
        assert math.isclose(r.score, ppm_log10([streams[i] for i in learn], streams[r.doc_id]), rel_tol=1e-5)


def test_probabilities_of_all_symbols_add_up_to_one():
    learnt = [b"the cat sat on the mat\n", b"that hat\n"]
    total = sum(10 ** ppm_log10(learnt, b"th" + bytes([b])) for b in range(256)) / 10 ** ppm_log10(learnt, b"th")
    assert math.isclose(total, 1, rel_tol=1e-9)


def test_scores_without_training_texts_and_of_no_documents(spark):
    (row,) = ppm.score(documents(spark, [(1, "ab", None, None, None)]), F.lit(None).cast("boolean")).collect()
    assert row.held_out and row.n_known == row.train_tokens == 0 and math.isclose(row.score, -3 * math.log10(256), rel_tol=1e-6)
    assert ppm.score(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def planted_quality(n=600, seed=5):
    rnd = random.Random(seed)
    common, insults = [f"word{i}" for i in range(200)], ["zounds", "varlet", "knave"]  # made up for the test
    data, label = [], {}
    for i in range(n):
        words = rnd.choices(common, k=80)
        label[i] = int(i % 5 > 0)
        if not label[i]:
            words[:4] = rnd.choices(insults, k=4)
        data.append((i, " ".join(words), "s", None, None))
    return data, label


def test_resampling_keeps_what_resembles_the_target(spark):
    data, label = planted_quality()
    shown = spark.createDataFrame([(i, v) for i, v in label.items() if i % 2] + [(1, None), (None, 1)], "doc_id long, label int")
    kept = {r.doc_id for r in importance.resample(documents(spark, data), shown).collect()}
    unseen = [i for i in label if i % 2 == 0]
    assert np.mean([(i in kept) == label[i] for i in unseen]) > 0.95


def test_documents_without_id_are_selected_by_their_text(spark, workdir):
    data, label = planted_quality()
    labels = spark.createDataFrame([(i, v, 0) for i, v in label.items() if i % 2], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{workdir}/labels.parquet")
    docs = documents(spark, [(i if i % 2 else None, text, "s", None, i) for i, text, *_ in data])
    kept = {r["extra col"] for r in corpus_pipeline.select_quality(spark, docs, workdir).collect()}
    assert np.mean([(i in kept) == label[i] for i in label if i % 2 == 0]) > 0.95


def test_resampling_of_odd_tables(spark):
    docs = documents(spark, [(1, None, None, None, None), (2, "", None, None, None), (None, "x", None, None, None)])
    none = spark.createDataFrame([], "doc_id long, label int")
    assert {r.doc_id: r.log_weight for r in importance.resample(docs, none).collect()} == {1: 0.0, 2: 0.0}
    assert importance.resample(docs, none, k=1).count() == 1
    assert importance.resample(docs.limit(0), none).count() == 0


@pytest.mark.parametrize("k", [0, 1, 9_000, 17_000, 30_000, 40_000])
def test_largest_equals_a_full_sort(spark, k):
    table = spark.range(30_000).withColumn("v", F.pmod(F.xxhash64("id"), F.lit(1000)) * F.when(F.col("id") % 3 == 0, 0.0).otherwise(1.0))
    got = {r.id for r in importance.largest(table, k, "v", "id").collect()}
    assert got == {r.id for r in table.orderBy(F.desc("v"), "id").limit(k).collect()}


def test_measures_equal_brute_force(spark):
    expected = {}
    for i, text, *_ in rows():
        text = text or ""
        words = words_of(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {j + k for j, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words_of(x)]
        expected[i] = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
    got = host_rules.judge(documents(spark)).collect()
    assert {r.doc_id: tuple(r[m] for m in host_rules.MEASURES) for r in got} == expected
    assert all(r.base_failed == (r.n_words < 50 or r.n_repeat_words * 100 > 50 * r.n_words) for r in got)
    assert host_rules.judge(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bad_host_takes_its_documents_along_but_a_small_one_gets_the_benefit_of_doubt(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "short"
    data = [(i, good if i % 20 else bad, f"host{i % 10}", None, None) for i in range(1000)]
    data += [(2000 + i, bad if i % 10 else good, "spam", None, None) for i in range(200)]
    data += [(3000, bad, "new", None, None), (3001, good, "new", None, None), (3002, good, None, None, None)]
    kept = {r.doc_id: r.kept for r in host_rules.judge(documents(spark, data)).collect()}
    assert not any(kept[2000 + i] for i in range(200))
    assert kept[3001] and kept[3002] and not kept[3000] and kept[1]


def test_a_bad_host_stays_bad_among_many_hosts_of_one_document(spark):
    hosts = [("bad", 1000, 950)] + [(f"good{i}", 1000, 20) for i in range(5)]
    small = [(f"small{i}", 1, int(i % 5 == 0)) for i in range(5000)]
    for rows in (hosts, hosts + small):
        failed, passed = host_rules.prior(spark.createDataFrame(rows, "host string, n long, failed long"))
        assert (950 + failed) / (1000 + failed + passed) > 0.9
        assert (1 + failed) / (1 + failed + passed) < 0.9  # one bad document says little
    alike = [(f"h{i}", 100, 20) for i in range(50)]
    failed, passed = host_rules.prior(spark.createDataFrame(alike, "host string, n long, failed long"))
    assert failed + passed > 1000 and abs(failed / (failed + passed) - 0.2) < 1e-6


RULES = [("com", "/", "allow"), ("bad.com", "/en/", "block"), ("www.bad.com", "/en/", "allow"), ("net", "/es/", "block")]


def test_rules_are_learnt_where_most_urls_are_bad(spark):
    urls = [(f"x://spam.org/{i}", True) for i in range(160)] + [(f"x://fine.org/{i}", False) for i in range(40)]
    rules = url_rules.learn_rules(spark.createDataFrame(urls, "url string, bad boolean")).collect()
    assert [(r.tokens, r.confidence) for r in rules] == [(["spam"], 1.0)]


def test_a_bad_host_is_learnt_however_many_other_urls_there_are(spark):
    urls = spark.range(20_000).select(
        F.concat(F.when(F.col("id") < 40, F.lit("x://spam.org/")).otherwise(F.lit("x://fine.org/")), F.col("id")).alias("url"), (F.col("id") < 40).alias("bad")
    )
    assert [(r.tokens, r.confidence) for r in url_rules.learn_rules(urls).collect()] == [(["spam"], 1.0)]


def test_url_parts_and_curated_rules(spark):
    urls = {
        "http://WWW.Bad.com/en/x?q": ("www.bad.com", "/en/x", "www.bad.com/en/", "allow"),
        "https://m.bad.com/en/": ("m.bad.com", "/en/", "bad.com/en/", "block"),
        "x://notbad.com/en/": ("notbad.com", "/en/", "com/", "allow"),
        "x://a.net/es/1#f://b.com/": ("a.net", "/es/1", "net/es/", "block"),
        "x://a.net?u=/es/": ("a.net", "", None, "allow"),
        "no scheme/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, next(iter(urls)))], "page_id long, url string")
    curated = spark.createDataFrame(RULES, "host string, path string, verdict string")
    nothing = spark.createDataFrame([], "url string, bad boolean")
    got = url_rules.judge_urls(pages, curated, nothing).collect()
    assert sorted(((r.page_id, tuple(r)[1:]) for r in got), key=str) == sorted([*enumerate(urls.values()), (0, next(iter(urls.values())))], key=str)


def test_learnt_rules_find_a_planted_combination(spark):
    sections, topics = ["news", "shop", "blog"], ["casino", "garden", "music"]
    urls = [(f"http://h{i % 7}.org/{sections[i % 3]}/{topics[i // 3 % 3]}/{i}", i % 3 == 1 and i // 3 % 3 == 0) for i in range(900)]
    labelled = spark.createDataFrame(urls + [(None, True)], "url string, bad boolean")
    rules = [set(r.tokens) for r in url_rules.learn_rules(labelled).collect()]
    assert rules == [{"shop", "casino"}]
    pages = spark.createDataFrame([(1, "http://new.org/shop/x/casino"), (2, "http://new.org/shop/garden")], "page_id long, url string")
    nothing = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.page_id: r.verdict for r in url_rules.judge_urls(pages, nothing, labelled).collect()} == {1: "block", 2: "allow"}


def test_a_url_template_of_many_tokens_is_one_item(spark):
    path = "/".join(f"part{i}" for i in range(25))
    urls = [(f"x://a{i}.org/{path}/{'casino' if i % 2 else 'garden'}/{i}", i % 2 == 1 and i % 20 != 1) for i in range(400)]
    urls += [(f"x://b{i}.org/{'casino' if i % 2 else 'music'}/{i}", False) for i in range(600)]
    rules = url_rules.learn_rules(spark.createDataFrame(urls, "url string, bad boolean")).collect()
    assert [(set(r.tokens), round(r.confidence, 3)) for r in rules] == [({"casino", *path.split("/")}, 0.9)]


def test_pages_are_judged_by_their_text(spark):
    good = "<p>" + "plain words " * 40 + "</p>"
    pages = [good, "<p>few words</p><script>" + "var x " * 90 + "</script>", "<p>" + "junk%%% *** words### " * 30, None, ""]
    rows = spark.createDataFrame(list(enumerate(pages)), "i int, html string").select("i", url_rules.looks_bad(F.col("html")).alias("bad"))
    assert {r.i: r.bad for r in rows.collect()} == {0: False, 1: True, 2: True, 3: True, 4: True}


def greedy_tiling(doc, item, shortest):
    """Tiles found by comparing every pair of places, again after each tile."""
    doc, item, covered = list(doc), list(item), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best
        if n < shortest:
            return covered
        covered += n
        for k in range(n):
            doc[k - i], item[k - j] = None, None


def test_tiles_equal_brute_force():
    rnd = random.Random(2)
    for _ in range(60):
        doc, item = (rnd.choices(range(3), k=rnd.randint(0, 25)) for _ in range(2))
        found = tiling.tiles(np.array(doc, np.uint64), np.array(item, np.uint64), 3)
        for i, j, n in found:
            assert doc[i : i + n] == item[j : j + n]
        assert sum(n for *_, n in found) == greedy_tiling(doc, item, 3)


def test_tiles_of_a_text_that_repeats_one_word():
    word = np.uint64(7)
    starts = tiling.match_starts(np.full(100_000, word), np.full(200, word), 5)
    assert len(starts[0]) < 101_000  # not one for every pair of places
    assert tiling.tiles(np.full(100_000, word), np.full(200, word), 5) == [(0, 0, 200)]


def test_reordered_benchmark_passages_are_found(spark):
    item = [f"q{i}" for i in range(40)]
    moved = " ".join(item[20:]) + " and " + " ".join(item[:20]).upper() + "."
    data = [(1, "x " + " ".join(item) + " y", None, None, None), (2, moved, None, None, None), (3, " ".join(item[:15]), None, None, None)]
    data += [(4, None, None, None, None), (5, "", None, None, None), (None, moved, None, None, None)]
    bench = spark.createDataFrame([(7, ", ".join(item)), (8, "q1 q2"), (9, None), (10, "")], "item_id long, text string")
    got = tiling.find_benchmark_passages(documents(spark, data), bench, block_bytes=50).collect()
    long, short = [(1, 7, 40, 40), (2, 7, 40, 40), (None, 7, 40, 40)], [(1, 8, 2, 2), (2, 8, 2, 2), (3, 8, 2, 2), (None, 8, 2, 2)]
    assert sorted(map(tuple, got), key=str) == sorted(long + short, key=str)
    left = tiling.without_benchmark_passages(documents(spark, data), bench.where("item_id <> 8"))
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 3, 4, 5]
    left = tiling.without_benchmark_passages(documents(spark, data), bench)  # an item of two words drops nothing
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 3, 4, 5]
    assert tiling.find_benchmark_passages(documents(spark, data), bench.limit(0)).count() == 0
