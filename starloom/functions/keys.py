"""Stable surrogate keys derived from a row's grain.

A dimension row's key is a pure function of the columns that make the row
distinct.  It needs no shuffle, no global numbering and no single partition,
and recomputing a lost partition yields the same keys, so a dimension and a
fact built in different jobs agree.

Each grain value is encoded as ``<length>:<text>`` (null as ``~``), the parts
are joined with ``|``, and the key is the first 60 bits of the MD5 digest as a
non-negative BIGINT.  The length prefix keeps ``('a|b', 'c')`` and
``('a', 'b|c')`` apart, and the null marker keeps ``('a', null)`` and
``(null, 'a')`` apart.  Collisions are possible (about n^2 / 2^61), so the
uniqueness check stays in the quality gate.

The same key in SQL engines with ``md5`` (for example DuckDB)::

    ('0x' || substr(md5(encoded), 1, 15))::BIGINT
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_grain(*cols: str | Column) -> Column:
    """The text that the key hashes: length-prefixed values joined by ``|``."""
    parts = []
    for c in cols:
        text = _as_column(c).cast("string")
        parts.append(
            F.when(text.isNull(), F.lit("~")).otherwise(
                F.concat(F.length(text).cast("string"), F.lit(":"), text)
            )
        )
    return F.concat_ws("|", *parts)


def surrogate_key(*cols: str | Column) -> Column:
    """A non-null 64-bit key that depends only on the values of ``cols``.

    Floats should stay out of the grain: their text form differs between
    engines.
    """
    digest = F.md5(encode_grain(*cols))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
