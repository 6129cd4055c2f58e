"""Lookup joins that stay balanced when a few keys hold much of the data.

A sort-merge join sends every row of a key to one task, so a seller with a
tenth (or a third) of all order lines would make one task do that share of
the work.  The hot keys are found first with a bounded sketch of the most
frequent items; each gets a number of buckets in
proportion to its size.  Rows of the large side take a bucket from a hash of
their own columns, which is deterministic, so a recomputed partition lands in
the same place; rows of the lookup side for a hot key are repeated once per
bucket.  The join then runs on ``(key, bucket)``.  Cold keys keep bucket 0 and
join as usual.  Results are exactly those of the plain join.

Adaptive execution's own skew handling (``spark.sql.adaptive.skewJoin``)
stays on as a second line of defence.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import shuffle_partitions

# column name -> [(key as text, buckets)]
HotKeys = dict[str, list[tuple[str, int]]]

_KEY, _BUCKETS, _SALT, _SALT_R = "__hot_key", "__hot_buckets", "__salt", "__salt_lookup"


def top_items(column: str, k: int) -> Column:
    """The ``k`` most frequent values with their estimated counts, from a sketch that tracks ten thousand or more."""
    return F.expr(f"approx_top_k(`{column}`, {k}, {max(10_000, 8 * k)})")


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], partitions: int | None = None, hot_share: float = 0.01
) -> HotKeys:
    """Keys of ``columns`` in ``df`` larger than one task's share of rows.

    A key is hot when it holds more than ``min(hot_share, 1/partitions)`` of
    the rows, however many these are; it gets ``ceil(rows * partitions / n)``
    buckets (at least 2, at most ``partitions``).  One pass over the columns
    with a sketch of bounded size per task.
    """
    p = partitions or shuffle_partitions(df.sparkSession)
    share = min(hot_share, 1.0 / p)
    k = math.ceil(1.0 / share)
    sketches = [top_items(c, k).alias(f"top{i}") for i, c in enumerate(columns)]
    row = df.agg(F.count(F.lit(1)).alias("n"), *sketches).first()
    per_task = max(1.0, row.n / p)
    return {
        c: [
            (str(r["item"]), int(min(p, max(2, math.ceil(r["count"] / per_task)))))
            for r in row[f"top{i}"] or []
            if r["item"] is not None and r["count"] > share * row.n
        ]
        for i, c in enumerate(columns)
    }


def _hot_table(df: DataFrame, key_col: str, keys: list[tuple[str, int]]) -> DataFrame:
    key_type = df.schema[key_col].dataType
    table = df.sparkSession.createDataFrame(keys, f"{_KEY} string, {_BUCKETS} int")
    return F.broadcast(table.select(F.col(_KEY).cast(key_type).alias(_KEY), _BUCKETS))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    hot: list[tuple[str, int]] | None = None,
    salt_cols: Sequence[str | Column] | None = None,
) -> DataFrame:
    """``left.join(right, left[left_key] == right[right_key], how)``, hot keys split.

    ``how`` is ``inner`` or ``left`` (the large side is ``left``).  Column
    names of the two sides must not clash.  ``salt_cols`` pick a row's bucket;
    by default all columns of ``left``.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    if not hot:
        return left.join(right, left[left_key] == right[right_key], how)
    salt_source = [F.col(c) if isinstance(c, str) else c for c in (salt_cols or left.columns)]
    table = _hot_table(left, left_key, hot)
    lft = (
        left.join(table, left[left_key] == table[_KEY], "left")
        .withColumn(
            _SALT,
            F.when(F.col(_BUCKETS).isNull(), F.lit(0))
            .otherwise(F.pmod(F.xxhash64(*salt_source), F.col(_BUCKETS)))
            .cast("int"),
        )
        .drop(_KEY, _BUCKETS)
    )
    rgt = (
        right.join(table, right[right_key] == table[_KEY], "left")
        .withColumn(
            _SALT_R,
            F.explode(
                F.when(F.col(_BUCKETS).isNull(), F.array(F.lit(0))).otherwise(
                    F.sequence(F.lit(0), F.col(_BUCKETS) - 1)
                )
            ),
        )
        .drop(_KEY, _BUCKETS)
    )
    cond = (lft[left_key] == rgt[right_key]) & (lft[_SALT] == rgt[_SALT_R])
    return lft.join(rgt, cond, how).drop(_SALT, _SALT_R)
