"""Validation of landed purchase lines: pass clean lines on, set bad ones aside.

Rules, in order: ``orphan_order`` (no purchase has the order id),
``unknown_product``, ``unknown_seller`` (ids compared exactly),
``null_price``, ``negative_price`` and ``negative_freight``.  Zero price,
null freight and NaN are clean.  Every line gets the names of the rules it
breaks; a line with any is quarantined.  Lookups of the line's ids use
distinct parent keys and split hot products and sellers over several tasks.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import find_hot_keys, salted_join
from starloom.sources.tables import RetailSources

RULES = ("orphan_order", "unknown_product", "unknown_seller", "null_price", "negative_price", "negative_freight")
LINE_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "loaded_at")


def _known(df: DataFrame, column: str, flag: str) -> DataFrame:
    return df.select(F.col(column).alias(f"__{flag}")).where(F.col(f"__{flag}").isNotNull()).distinct().withColumn(flag, F.lit(True))


def annotate_lines(src: RetailSources, balance_hot_keys: bool = True) -> DataFrame:
    """Every purchase line with ``reasons`` (broken rules, in rule order) and ``quarantined``."""
    lines = src.purchase_lines.select(*LINE_COLUMNS)
    hot = find_hot_keys(lines, ["product_id", "seller_id"]) if balance_hot_keys else {}
    out = lines.join(_known(src.purchases, "order_id", "has_order"), lines["order_id"] == F.col("__has_order"), "left")
    out = salted_join(out, _known(src.products, "product_id", "has_product"), "product_id", "__has_product", "left", hot.get("product_id"), LINE_COLUMNS)
    out = salted_join(out, _known(src.merchants, "seller_id", "has_seller"), "seller_id", "__has_seller", "left", hot.get("seller_id"), LINE_COLUMNS)
    broken = [
        F.col("has_order").isNull(),
        F.col("has_product").isNull(),
        F.col("has_seller").isNull(),
        F.col("price").isNull(),
        F.col("price") < 0,
        F.col("freight_value") < 0,
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in zip(RULES, broken)]))
    return out.select(*LINE_COLUMNS, reasons.alias("reasons")).withColumn("quarantined", F.size("reasons") > 0)


def quarantine_lines(src: RetailSources, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Write clean lines to ``accepted_path`` and bad lines with reasons to ``quarantine_path``.

    Returns every line read back from the two tables, so each input row is
    seen in exactly one of them.
    """
    spark = src.purchases.sparkSession
    annotated = annotate_lines(src).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        annotated.where(~F.col("quarantined")).select(*LINE_COLUMNS).write.mode("overwrite").parquet(accepted_path)
        annotated.where("quarantined").write.mode("overwrite").parquet(quarantine_path)
    finally:
        annotated.unpersist()
    accepted = spark.read.parquet(accepted_path).select(
        *LINE_COLUMNS, F.array().cast("array<string>").alias("reasons"), F.lit(False).alias("quarantined")
    )
    return accepted.unionByName(spark.read.parquet(quarantine_path))
