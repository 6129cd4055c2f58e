"""Search of texts for licence notices: short phrases in order, and long notices by their words.

Long notices are rewrapped, renamed and shortened, so they are found by a set-
similarity join: a block of text matches a notice if it holds a large enough
share of the notice's distinct words.  No block is compared with every notice.
The words of a notice are ordered by how often they occur in all texts, rarest
first, and a block needs some of the first ones (prefix filter), enough of them
for the rest to make up the share (positional filter) and enough words at all
(length filter).  Only blocks that pass are counted in full.

Everything is DataFrame expressions, so it stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starloom.llm.storage import stored
from starloom.llm.text import lower_ascii

#: Phrases that name a licence, and its label.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

#: Notices that software and texts carry under common licences, and their labels.
NOTICES = (
    (
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
)

#: Notice words up to this number are sent to every task; beyond it, Spark joins by shuffling.
MAX_BROADCAST_WORDS = 200_000
#: Words of the prefix that a matching block must hold.
SHARED_IN_PREFIX = 3

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def _words(lowered: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII."""
    return F.array_remove(F.split(lowered, _BETWEEN + "+"), "")


def _text_key(text: Column) -> tuple[Column, Column]:
    """Two hashes that stand for a text: equal texts are judged once."""
    return F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= MAX_BROADCAST_WORDS else df


def match_notices(docs: DataFrame, notices: DataFrame, threshold: float = 0.8, text_col: str = "text") -> DataFrame:
    """Every block of text that holds at least ``threshold`` of a notice's distinct words.

    ``notices`` has ``label`` and ``text``.  A text is cut into blocks twice as
    long as the notice and a quarter, each overlapping half of the next, so any
    passage up to a quarter longer than the notice lies within one block.

    Returns ``h1`` and ``h2`` (hashes of the text), ``label``, ``block`` (from
    0), ``first_word`` of the block and ``share``.  Null texts hold nothing, and
    notices without words match nothing.  Equal texts are matched once.
    """
    words = _words(lower_ascii(F.col("text")))
    listed = stored(
        notices.select("label", "text")
        .distinct()
        .select(F.xxhash64("label", "text").alias("notice"), "label", words.alias("words"))
        .select("notice", "label", F.ceil(F.size("words") * 1.25).alias("step"), F.array_distinct("words").alias("words"))
        .select("notice", "label", "step", F.size("words").alias("size"), F.explode("words").alias("word"))
        .withColumn("needed", F.ceil(F.col("size") * threshold - 1e-9)),
        "notice-words",
    )
    rows = listed.count()
    texts = docs.select(*_text_key(F.col(text_col)), F.col(text_col).cast("string").alias("text")).where("text is not null")
    everywhere = texts.select(F.explode(words).alias("word"))
    frequency = (
        everywhere.join(_small(listed.select("word").distinct(), rows), "word").groupBy("word").agg(F.count("*").alias("n"))
    )
    rarest_first = Window.partitionBy("notice").orderBy(F.coalesce("n", F.lit(0)), "word")
    prefix = stored(
        listed.join(frequency, "word", "left")
        .withColumn("position", F.row_number().over(rarest_first))
        .withColumn("shared", F.least(F.col("needed"), F.lit(SHARED_IN_PREFIX)))
        .where(F.col("position") <= F.col("size") - F.col("needed") + F.col("shared"))
        .select("notice", "step", "needed", "shared", "word"),
        "notice-prefixes",
    )

    def in_blocks(texts: DataFrame, of: DataFrame) -> DataFrame:
        """Words of ``of`` where they stand in a text, once for each of the two blocks that hold the place."""
        placed = texts.select("h1", "h2", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word"))
        block = F.floor(F.col("at") / F.col("step"))
        both = F.when(block > 0, F.array(block - 1, block)).otherwise(F.array(block))
        return placed.join(_small(of, rows), "word").withColumn("block", F.explode(both))

    spot = ["h1", "h2", "notice", "block"]
    long_enough = F.least(F.col("n_words") - F.col("block") * F.col("step"), 2 * F.col("step")) >= F.col("needed")
    candidates = stored(
        in_blocks(texts.select("h1", "h2", words.alias("words")), prefix)
        .where(long_enough)
        .groupBy(*spot, "shared", "word")
        .agg(F.lit(1))
        .groupBy(*spot, "shared")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= F.col("shared"))
        .select(*spot),
        "notice-candidates",
    )
    hit = texts.join(candidates.select("h1", "h2").distinct(), ["h1", "h2"], "left_semi")
    return (
        in_blocks(hit.select("h1", "h2", words.alias("words")), listed)
        .join(candidates, spot)
        .groupBy(*spot, "label", "step", "size", "needed", "word")
        .agg(F.lit(1))
        .groupBy(*spot, "label", "step", "size", "needed")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= F.col("needed"))
        .select("h1", "h2", "label", "block", (F.col("block") * F.col("step")).alias("first_word"), (F.col("n") / F.col("size")).alias("share"))
    )


def _places(phrase: str, lowered: Column, words: Column) -> Column:
    """The words at which a phrase starts.  Only texts that a plain search finds it in are gone through word by word."""
    parts = phrase.split(" ")
    found = F.lit(True)
    for part in parts:
        found = found & F.contains(lowered, F.lit(part))
    found = found & F.rlike(lowered, F.lit(f"(?:^|{_BETWEEN}){f'{_BETWEEN}+'.join(parts)}(?:{_BETWEEN}|$)"))

    def starts(at: Column) -> Column:
        same = F.lit(True)
        for k, part in enumerate(parts):
            same = same & (F.get(words, at + k) == part)
        return same

    return F.when(found, F.filter(F.sequence(F.lit(0), F.size(words) - 1), starts)).otherwise(F.array().cast("array<int>"))


def scan(
    docs: DataFrame,
    notices: DataFrame | None = None,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The licences that each document names or carries: one row per document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where a phrase stands),
    ``first_word`` and ``last_word`` (where the first and the last of them start,
    counted from 0), ``base_labels`` (of the phrases), ``labels`` (of phrases and
    notices) and ``score``: 1 for a phrase, else the largest share of a notice
    that one block holds, 0 if none reaches ``threshold``.

    ``phrases`` are lower-case words and their label; ``notices`` has ``label``
    and ``text`` and is by default the list above.  A null text is an empty one.
    Rows that repeat an id, or have none, are scanned each.
    """
    spark = docs.sparkSession
    if notices is None:
        notices = spark.createDataFrame(NOTICES, "label string, text string")
    found = stored(
        match_notices(docs, notices, threshold, text_col)
        .groupBy(F.col("h1").alias("of1"), F.col("h2").alias("of2"))
        .agg(F.collect_set("label").alias("noticed"), F.max("share").alias("share")),
        "notices",
    )
    text = F.col(text_col).cast("string")
    read = docs.select(F.col(id_col).alias("doc_id"), *_text_key(F.col(text_col)), lower_ascii(F.coalesce(text, F.lit(""))).alias("lowered"))
    split = read.withColumn("words", _words(F.col("lowered")))
    each = split.select(
        "doc_id", "h1", "h2", F.size("words").cast("long").alias("n_words"),
        *(_places(phrase, F.col("lowered"), F.col("words")).alias(f"places{i}") for i, (phrase, _) in enumerate(phrases)),
    )
    places = [F.col(f"places{i}") for i in range(len(phrases))]
    all_places = F.flatten(F.array(*places))
    named = [F.when(F.size(p) > 0, F.lit(label)) for p, (_, label) in zip(places, phrases)]
    base = F.array_sort(F.array_distinct(F.array_compact(F.array(*named))))
    noticed = F.coalesce("noticed", F.array().cast("array<string>"))
    return each.join(found, (F.col("h1") == F.col("of1")) & (F.col("h2") == F.col("of2")), "left").select(
        "doc_id",
        "n_words",
        F.size(all_places).cast("long").alias("n_base"),
        F.array_min(all_places).cast("long").alias("first_word"),
        F.array_max(all_places).cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, noticed)), ",").alias("labels"),
        F.when(F.size(all_places) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
