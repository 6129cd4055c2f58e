"""Picking the few rows of a large table that a small set of keys can match.

A join sends the whole large table across the network, however few of its rows
find a partner.  :func:`may_match` leaves out most of the others while the table
is read.  It needs no shuffle of the table: the keys go to every task as a Bloom
filter of at most half a million numbers, whatever their count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers of 64 bits that hold the filter.
WORDS = 1 << 19


def _word(key: Column) -> Column:
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key), F.lit(WORDS)))


def _bits(key: Column) -> Column:
    """Three of a word's bits, from digits of the hash that don't choose the word."""
    one, h = F.lit(1).cast("long"), F.xxhash64(key)
    a, b, c = (F.call_function("shiftleft", one, F.shiftrightunsigned(h, n).bitwiseAND(63).cast("int")) for n in (40, 46, 52))
    return a.bitwiseOR(b).bitwiseOR(c)


def may_match(rows: DataFrame, column: str, keys: DataFrame, key: str | None = None) -> DataFrame:
    """All ``rows`` whose ``column`` equals a ``key`` of ``keys``, and by chance a few others.

    A join on the same column has to follow where the others would matter.  They
    are under one in a hundred for up to two million keys and more beyond.  Rows
    with equal values are either all kept or all left out; null equals nothing.
    """
    sought = F.col(key or column)
    found = keys.where(sought.isNotNull()).groupBy(_word(sought).alias("__word")).agg(F.bit_or(_bits(sought)).alias("__bits"))
    bits = _bits(F.col(column))
    return rows.join(F.broadcast(found), (_word(F.col(column)) == F.col("__word")) & (F.col("__bits").bitwiseAND(bits) == bits), "left_semi")
