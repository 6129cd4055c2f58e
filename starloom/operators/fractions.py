"""Scores by rank over a whole table, without ordering the table in one task.

A score only changes at a few values: those that a fifth, two fifths, ... of
the rows lie below.  They are found by counting rows per distinct value,
dealing the values into ranges and adding up the ranges, so no task sees more
than one range and a value that many rows share is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 64


def rows_below(df: DataFrame, value: str, ranges: int = RANGES) -> DataFrame:
    """Per distinct ``value`` the number of rows with a smaller one: ``value, below``.  Null is smallest, NaN largest."""
    v = F.col("value")
    counts = df.select(F.col(value).alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    number = F.when(v.isNotNull() & ~F.isnan(v.cast("double")), v.cast("double"))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = counts.agg(F.percentile_approx(number, shares, 1000).alias("cuts")).first()["cuts"] or []
    cuts = sorted(set(cuts))
    range_ = F.when(v.isNull(), 0).otherwise(F.size(F.filter(F.lit(cuts).cast("array<double>"), lambda c: c < v.cast("double"))))
    dealt = counts.withColumn("range", range_)
    totals = dealt.groupBy("range").agg(F.sum("n").alias("n")).where(F.col("range") < len(cuts))
    earlier = (
        totals.select(F.explode(F.sequence(F.col("range") + 1, F.lit(len(cuts)))).alias("range"), "n")
        .groupBy("range")
        .agg(F.sum("n").alias("earlier"))
    )
    up_to = Window.partitionBy("range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        dealt.join(earlier, "range", "left")
        .withColumn("below", F.coalesce("earlier", F.lit(0)) + F.sum("n").over(up_to) - F.col("n"))
        .select("value", "below")
    )


def score(df: DataFrame, value: str, steps: int = 5) -> Column:
    """``1 + floor(steps * b / n)`` for each row, b of the table's n rows having a smaller ``value``.

    Runs the counting at once and returns an expression over ``value``; equal values share a score.
    """
    n = df.count()
    below = rows_below(df, value)
    first = below.agg(*(F.min(F.when(F.col("below") * steps >= k * n, F.col("value"))).alias(f"v{k}") for k in range(1, steps))).first()
    out = F.lit(1)
    for at in first:
        if at is not None:
            out = out + F.coalesce((F.col(value) >= F.lit(at)).cast("int"), F.lit(0))
    return out
