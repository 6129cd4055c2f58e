"""Distinct buyers of any range of days, from small summaries.

Each day's buyers are kept as a sketch that estimates how many distinct ones it
holds; sketches of several days merge without counting anybody twice.  Days are
also merged into blocks of 2, 4, 8, ... days, so a range is covered by a few
blocks, however long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import purchase_date
from starloom.sources.tables import RetailSources

#: 2**14 registers: estimates are off by about 0.8%.
PRECISION = 14
#: The longest blocks have 2**LEVELS days.
LEVELS = 9


def buyer_blocks(src: RetailSources) -> DataFrame:
    """``level, block, buyers``: the sketch of the persons who bought in the 2**level days of a block.

    Days are counted from 1970-01-01; block b of level k begins with day b * 2**k.
    """
    people = src.shoppers.select("customer_id", "customer_unique_id").distinct()
    bought = src.purchases.select("customer_id", purchase_date("order_purchase_timestamp").alias("data")).where("data is not null").distinct()
    days = (
        bought.join(people, "customer_id")
        .groupBy(F.unix_date("data").alias("day"))
        .agg(F.hll_sketch_agg("customer_unique_id", PRECISION).alias("buyers"))
    )
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    return (
        days.select("day", "buyers", level)
        .groupBy("level", F.expr("shiftright(day, level)").alias("block"))
        .agg(F.hll_union_agg("buyers").alias("buyers"))
    )


def distinct_buyers(blocks: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (with the dates ``first`` and ``last``, both included) with the estimated number of ``buyers``.

    A range takes the blocks that lie in it and whose double does not.  Equal ranges are answered once; a range
    without buyers is left out.
    """
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    inside = (
        ranges.select("first", "last")
        .distinct()
        .select("first", "last", level)
        .withColumn("low", F.expr("shiftright(unix_date(first) + shiftleft(1, level) - 1, level)"))
        .withColumn("high", F.expr("shiftright(unix_date(last) + 1, level) - 1"))
        .where("low <= high")
    )
    ends = F.expr("filter(array(if(low & 1 = 1, low, null), if(high & 1 = 0, high, null)), b -> b is not null)")
    used = F.when(F.col("level") == LEVELS, F.sequence("low", "high")).otherwise(ends)
    return (
        inside.select("first", "last", "level", F.explode(used).alias("block"))
        .join(blocks, ["level", "block"])
        .groupBy("first", "last")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"))
    )


def distinct_buyers_any_period(src: RetailSources, path: str, spans: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """Saves the summaries under ``path``; per day with buyers the distinct ones of the ``spans`` days up to it."""
    buyer_blocks(src).write.parquet(path)
    blocks = src.purchases.sparkSession.read.parquet(path)
    span = F.explode(F.array(*map(F.lit, spans))).alias("span")
    asked = blocks.where("level = 0").select(F.date_from_unix_date("block").alias("last"), span)
    asked = asked.withColumn("first", F.expr("date_sub(last, span - 1)"))
    found = distinct_buyers(blocks, asked).withColumn("span", F.date_diff("last", "first") + 1)
    return found.groupBy(F.col("last").alias("data")).agg(
        *(F.max(F.when(F.col("span") == s, F.col("buyers"))).alias(f"compradores_{s}d") for s in spans)
    )
