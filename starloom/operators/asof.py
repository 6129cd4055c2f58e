"""As-of join: to each row the newest row of another table with the same key that is not later.

Keys are cut into time buckets.  What was valid when a bucket begins is carried
in from the buckets before it, by a window over one row per key and bucket.
Inside a bucket both tables are merged by time.  So no pair of rows is formed,
and a key with a large share of all rows is spread over its buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_of(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    at: str,
    since: str,
    order: Sequence[str] = (),
    bucket: Callable[[Column], Column] = month_of,
) -> DataFrame:
    """``left`` with the columns of the row of ``right`` that is newest at time ``at``.

    Both tables have the column ``key``; other names must not clash.  A row of
    ``right`` holds from its time ``since`` on; of rows with equal times the one
    with the greatest ``order`` columns counts.  Left rows without a key, a
    time or an earlier right row keep nulls.  ``bucket`` maps a time to a number that never falls as time goes on.
    """
    found_columns = [since, *order, *(c for c in right.columns if c not in (key, since, *order))]
    news = right.where(F.col(since).isNotNull()).select(
        F.col(key).alias("k"), bucket(F.col(since)).alias("b"), F.col(since).alias("t"), F.struct(*found_columns).alias("found")
    )
    asked = left.select(F.col(key).alias("k"), bucket(F.col(at)).alias("b"), F.col(at).alias("t"), F.struct(*left.columns).alias("own"))

    newest = news.groupBy("k", "b").agg(F.max("found").alias("found"))
    buckets = newest.unionByName(asked.select("k", "b").distinct(), allowMissingColumns=True).groupBy("k", "b").agg(F.max("found").alias("found"))
    before = Window.partitionBy("k").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("k", "b", F.last("found", ignorenulls=True).over(before).alias("found")).where("found is not null")

    merged = asked.unionByName(news, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    so_far = Window.partitionBy("k", "b").orderBy(F.asc_nulls_first("t"), F.col("own").isNotNull(), "found")
    held = merged.withColumn("held", F.last("found", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    matched = F.col("k").isNotNull() & F.col("t").isNotNull()
    return held.where("own is not null").select(
        "own.*", *(F.when(matched, F.col("held")[c]).alias(c) for c in right.columns if c != key)
    )
