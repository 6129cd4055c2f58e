"""Removal of lines that many documents share: menus, notices, licence headers.

Lines are exploded, normalised and hashed; documents are counted per hash;
frequent lines leave every document but one, and the rest is put together
again by position.  Everything is DataFrame expressions, so it stays in the
JVM.  Only hashes are shuffled for the counting; texts move once, to meet the
positions of their dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import lower_ascii, strip_ascii


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with repeated lines taken out of the text, plus ``n_lines`` and ``n_dropped``.

    A line's key is the line without white space at its ends and with A-Z
    lower-cased.  A key of at least ``min_chars`` code points found in at
    least ``min_docs`` documents loses all its lines except those of the
    largest id that holds it.  Other lines stay, in order.

    A null or empty text is one empty line.  Rows that repeat an id are one
    document for the counting and keep their own texts.  Rows without an id
    are not counted and lose nothing.  An empty table gives an empty table.
    Existing columns named ``n_lines`` or ``n_dropped`` are replaced.
    """
    line = F.col("line")
    keyed = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .where(F.col("id").isNotNull() & (F.octet_length("text") >= min_chars))
        .select("id", F.xxhash64("text").alias("version"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
        .where(F.octet_length(line) >= min_chars)
        .select("id", "version", "pos", lower_ascii(strip_ascii(line)).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    frequent = (
        keyed.groupBy("h1", "h2")
        .agg(F.count_distinct("id").alias("n"), F.max("id").alias("keeper"))
        .where(F.col("n") >= min_docs)
        .select("h1", "h2", "keeper")
    )
    dropped = (
        keyed.join(frequent, ["h1", "h2"])
        .where(F.col("id") < F.col("keeper"))
        .groupBy(F.col("id").alias("__id"), F.col("version").alias("__version"))
        .agg(F.collect_set("pos").alias("__dropped"))
    )
    lines = _lines(F.col(text_col))

    def without_dropped(lines: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__dropped"))
        return F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")

    # the split text is the variable of an outer transform, so that it isn't split again for every line
    joined = F.get(F.transform(F.array(lines), without_dropped), F.lit(0))
    kept = F.when(F.col("__dropped").isNull(), F.col(text_col)).otherwise(joined)
    return (
        docs.join(dropped, (F.col(id_col) == F.col("__id")) & (F.xxhash64(text_col) == F.col("__version")), "left")
        .withColumns(
            {
                "n_lines": F.size(lines).cast("long"),
                "n_dropped": F.coalesce(F.size("__dropped"), F.lit(0)).cast("long"),
                text_col: kept,
            }
        )
        .drop("__id", "__version", "__dropped")
    )
