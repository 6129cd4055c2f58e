import math
import re
import time

from starloom.llm.license_scan import NOTICES, PHRASES, match_notices, scan

from .corpus import documents, lower, rows

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, lower(text))


def matches(texts, notices, threshold):
    """Every block compared with every notice."""
    out = set()
    for text in set(texts):
        own = words(text)
        for label, notice in notices:
            wanted, step = set(words(notice)), math.ceil(len(words(notice)) * 1.25) or 1
            for block in range(-(-len(own) // step)):
                share = len(wanted & set(own[block * step : (block + 2) * step])) / max(len(wanted), 1)
                if wanted and share >= threshold - 1e-9:
                    out.add((text, label, block, round(share, 9)))
    return out


def made_up():
    """Made-up documents: notices whole, rewrapped, shortened, and far apart; phrases of several kinds."""
    data = rows(n=30)
    apache, gpl = NOTICES[0][1], NOTICES[3][1]
    extra = [
        apache,
        "x " * 333 + gpl.upper().replace(" ", "\n * ") + " y" * 70,
        " ".join(w for i, w in enumerate(gpl.split()) if i % 7),
        " ".join(w for i, w in enumerate(gpl.split()) if i % 3),
        (" filler" * 90).join(apache.split()),
        "MIT-License mit license; the GNU General\nPublic License, CC BY cc by-nc",
        "the mit licenses, summit license, cc by",
        "Apache License",
        apache,
    ]
    return data + [(3000 + i, t, None, None, 0) for i, t in enumerate(extra)]


def test_blocks_equal_comparing_all(spark):
    data = made_up()
    notices = [*NOTICES, ("made-up", rows()[0][1]), ("short", "mit license"), ("none", "--")]
    docs = documents(spark, data)
    table = spark.createDataFrame([*notices, notices[0]], "label string, text string")
    keys = {(r.h1, r.h2): r.text for r in docs.selectExpr("xxhash64(text) h1", "xxhash64(1, text) h2", "text").collect()}
    for threshold in (0.8, 0.5):
        got = match_notices(docs, table, threshold).collect()
        found = {(keys[r.h1, r.h2], r.label, r.block, round(r.share, 9)) for r in got}
        assert len(found) == len(got)
        assert found == matches([d[1] for d in data if d[1] is not None], notices, threshold)


def test_documents(spark):
    data = made_up()
    noticed = {}
    for text, label, _, share in matches([d[1] for d in data if d[1]], NOTICES, 0.8):
        noticed.setdefault(text, {})[label] = max(share, noticed.get(text, {}).get(label, 0))
    got = {r.doc_id: r for r in scan(documents(spark, data)).collect()}
    assert len(got) == len(data)
    for doc, text, *_ in data:
        own, row = words(text), got[doc]
        places = [
            (i, label) for phrase, label in PHRASES for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()
        ]
        labels = {label for _, label in places}
        assert (row.n_words, row.n_base, row.base_labels) == (len(own), len(places), ",".join(sorted(labels)))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        more = noticed.get(text, {})
        assert row.labels == ",".join(sorted(labels | more.keys()))
        assert abs(row.score - (1 if places else max(more.values(), default=0))) < 1e-9
    assert got[3001].labels == "gpl" and got[3007].labels == "apache"


def test_long_text_and_empty_table(spark):
    assert scan(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    long = " word, of" * 400_000 + " MIT License"
    docs = spark.createDataFrame([(1, long), (1, long), (None, "")], "doc_id long, text string")
    start = time.monotonic()
    assert [(r.n_words, r.first_word) for r in scan(docs).orderBy("n_words").collect()] == [(0, None)] + [(800_002, 800_000)] * 2
    assert time.monotonic() - start < 60
