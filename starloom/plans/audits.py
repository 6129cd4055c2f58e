"""Audits of the raw sources: what a load will meet before any star is built.

Each audit is one or a few aggregations over whole tables.  Lookups against
another table first reduce the probing side to one row per key value with
its count, so hot keys do not make hot tasks.
"""

from __future__ import annotations

import math
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import month_index
from starloom.functions.labels import category_label
from starloom.operators.skew import top_items
from starloom.operators.quality import (
    accepted_values,
    check_report,
    distinct_with_nulls,
    non_negative,
    not_null,
    reference_counts,
    referential_integrity,
    unique,
)
from starloom.sources.tables import ACCEPTED_ORDER_STATUS, RetailSources

IMPLIED_KEYS = (
    ("shoppers", ("customer_id",)),
    ("merchants", ("seller_id",)),
    ("products", ("product_id",)),
    ("purchases", ("order_id",)),
    ("purchase_lines", ("order_id", "order_item_id")),
    ("category_names", ("product_category_name",)),
)

REFERENCES = (
    ("purchase_lines", "order_id", "purchases", "order_id"),
    ("purchases", "customer_id", "shoppers", "customer_id"),
    ("purchase_lines", "product_id", "products", "product_id"),
    ("purchase_lines", "seller_id", "merchants", "seller_id"),
    ("products", "product_category_name", "category_names", "product_category_name"),
    ("shoppers", "customer_zip_code_prefix", "geo_points", "geolocation_zip_code_prefix"),
    ("merchants", "seller_zip_code_prefix", "geo_points", "geolocation_zip_code_prefix"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(src: RetailSources) -> DataFrame:
    """Rows and nulls of every column of every source (one scan per table)."""
    parts = []
    for name, df in src.as_dict().items():
        rows = [
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(c).isNull()).alias("violations"),
            )
            for c in df.columns
        ]
        parts.append(df.agg(F.array(*rows).alias("report")).select(F.inline("report")))
    return _union(parts).withColumn("passed", F.col("violations") == 0)


def key_uniqueness(src: RetailSources) -> DataFrame:
    """Surplus rows per implied key of each source, a null key part counting as a value."""
    tables = src.as_dict()
    parts = []
    for name, key in IMPLIED_KEYS:
        agg = tables[name].agg(F.count(F.lit(1)).alias("row_count"), distinct_with_nulls(*key).alias("distinct_keys"))
        parts.append(agg.select(F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"), "row_count", "distinct_keys"))
    out = _union(parts)
    return out.select(
        "table_name",
        "key_columns",
        "row_count",
        "distinct_keys",
        (F.col("row_count") - F.col("distinct_keys")).alias("violations"),
        (F.col("row_count") == F.col("distinct_keys")).alias("passed"),
    )


def dangling_references(src: RetailSources) -> DataFrame:
    """Child rows whose reference is null or finds no parent, per source reference."""
    tables = src.as_dict()
    parts = []
    for child, col, parent, pcol in REFERENCES:
        counts = reference_counts(tables[child], col, tables[parent], pcol)
        parts.append(
            counts.select(
                F.lit(f"{child}.{col}").alias("child"),
                F.lit(f"{parent}.{pcol}").alias("parent"),
                "child_rows",
                "violations",
            )
        )
    return _union(parts).withColumn("passed", F.col("violations") == 0)


def unaccepted_statuses(src: RetailSources, accepted: tuple[str, ...] = ACCEPTED_ORDER_STATUS) -> DataFrame:
    """Non-null order statuses outside the accepted list, with their row counts."""
    s = F.col("order_status")
    return (
        src.purchases.where(s.isNotNull() & ~s.isin(list(accepted)))
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("violations"))
    )


def negative_measures(src: RetailSources) -> DataFrame:
    """Negative prices and freight values of purchase lines (one scan)."""
    rows = [
        F.struct(
            F.lit(m).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(m) < 0).alias("violations"),
            F.min(F.when(~F.isnan(m), F.col(m))).alias("min_value"),
        )
        for m in ("price", "freight_value")
    ]
    report = src.purchase_lines.agg(F.array(*rows).alias("report")).select(F.inline("report"))
    return report.withColumn("passed", F.col("violations") == 0)


def raw_source_checks(src: RetailSources) -> DataFrame:
    """The gate's check kinds over the raw sources, reported without failing."""
    checks = [
        not_null("shoppers", "customer_zip_code_prefix"),
        unique("shoppers", "customer_id"),
        unique("purchases", "order_id"),
        unique("purchase_lines", "order_id", "order_item_id"),
        referential_integrity("purchase_lines", "order_id", "purchases", "order_id"),
        referential_integrity("purchases", "customer_id", "shoppers", "customer_id"),
        referential_integrity("purchase_lines", "product_id", "products", "product_id"),
        referential_integrity("purchase_lines", "seller_id", "merchants", "seller_id"),
        accepted_values("purchases", "order_status", ACCEPTED_ORDER_STATUS),
        non_negative("purchase_lines", "price"),
        non_negative("purchase_lines", "freight_value"),
    ]
    return check_report(src.as_dict(), checks)


def duplicate_rows(src: RetailSources) -> DataFrame:
    """Rows repeated verbatim in each source (null equal to null, NaN to NaN)."""
    parts = []
    for name, df in src.as_dict().items():
        agg = df.agg(F.count(F.lit(1)).alias("row_count"), distinct_with_nulls(*df.columns).alias("distinct_rows"))
        parts.append(agg.select(F.lit(name).alias("table_name"), "row_count", "distinct_rows"))
    return _union(parts).withColumn("repeated", F.col("row_count") - F.col("distinct_rows"))


WHITESPACE_EDGES = r"^\s+|\s+$"


def status_values(src: RetailSources, accepted: tuple[str, ...] = ACCEPTED_ORDER_STATUS) -> DataFrame:
    """Every stored status spelling, its rows and the accepted value it means once cleaned."""
    counts = src.purchases.groupBy("order_status").agg(F.count(F.lit(1)).alias("rows"))
    normalized = F.lower(F.regexp_replace("order_status", WHITESPACE_EDGES, ""))
    return counts.select(
        "order_status",
        "rows",
        normalized.alias("normalized"),
        F.coalesce(F.col("order_status").isin(list(accepted)), F.lit(False)).alias("accepted_raw"),
        F.coalesce(normalized.isin(list(accepted)), F.lit(False)).alias("accepted_normalized"),
    )


def untranslated_categories(src: RetailSources) -> DataFrame:
    """Local categories (null included) that equal no translated category exactly."""
    per_product = src.products.groupBy("product_category_name", "product_id").agg(F.count(F.lit(1)).alias("n"))
    names = src.category_names.select(F.col("product_category_name").alias("__name")).distinct()
    missing = per_product.join(names, per_product["product_category_name"] == names["__name"], "left_anti")
    return missing.groupBy("product_category_name").agg(
        F.sum("n").cast("bigint").alias("product_rows"), F.count(F.lit(1)).alias("products")
    )


def product_conflicts(src: RetailSources) -> DataFrame:
    """Product ids with two or more distinct records."""
    p = src.products
    cols = [c for c in p.columns if c != "loaded_at"]
    per_version = p.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_version.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.col("versions") >= 2)
    )


def geo_coverage_gaps(src: RetailSources) -> DataFrame:
    """Customer and seller records with a null or unknown postal prefix."""
    known = src.geo_points.select(F.col("geolocation_zip_code_prefix").alias("__prefix")).where("__prefix IS NOT NULL").distinct()
    known = known.withColumn("__known", F.lit(True))

    def gaps(party: str, df: DataFrame, prefix: str) -> DataFrame:
        per_prefix = df.groupBy(F.col(prefix).alias("p")).agg(F.count(F.lit(1)).alias("n"))
        flagged = per_prefix.join(known, per_prefix["p"] == known["__prefix"], "left")
        return flagged.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records"),
            F.coalesce(F.sum(F.when(F.col("p").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_prefix"),
            F.coalesce(F.sum(F.when(F.col("p").isNotNull() & F.col("__known").isNull(), F.col("n"))), F.lit(0))
            .cast("bigint")
            .alias("unknown_prefix"),
        ).select(
            F.lit(party).alias("party"),
            "records",
            "null_prefix",
            "unknown_prefix",
            (F.col("records") - F.col("null_prefix") - F.col("unknown_prefix")).alias("placed"),
        )

    return gaps("customer", src.shoppers, "customer_zip_code_prefix").unionByName(
        gaps("seller", src.merchants, "seller_zip_code_prefix")
    )


def multi_address_customers(src: RetailSources) -> DataFrame:
    """Persons recorded with two or more distinct addresses."""
    s = src.shoppers
    address = F.struct("customer_zip_code_prefix", "customer_city", "customer_state")
    return (
        s.groupBy("customer_unique_id")
        .agg(F.count_distinct(address).alias("addresses"), F.count_distinct("customer_id").alias("records"))
        .where(F.col("addresses") >= 2)
    )


def orphan_purchase_lines(src: RetailSources) -> DataFrame:
    """Purchase lines whose order id matches no purchase, repeats kept."""
    orders = src.purchases.select(F.col("order_id").alias("__order")).distinct()
    return src.purchase_lines.join(orders, src.purchase_lines["order_id"] == orders["__order"], "left_anti")


DAY_MICROS = 86_400_000_000


def late_arrivals(src: RetailSources) -> DataFrame:
    """How late order rows land after their purchase, per purchase month."""
    p = src.purchases.where(F.col("order_purchase_timestamp").isNotNull())
    late = F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"), F.col("loaded_at"))
    ts = F.col("order_purchase_timestamp")
    with_late = p.select(F.year(ts).alias("ano"), F.month(ts).alias("mes"), late.alias("late"))
    return with_late.groupBy("ano", "mes").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("late") > DAY_MICROS).alias("late_1d"),
        F.count_if(F.col("late") > 7 * DAY_MICROS).alias("late_7d"),
        F.count_if(F.col("late") > 30 * DAY_MICROS).alias("late_30d"),
        F.floor(F.max("late") / F.lit(DAY_MICROS)).cast("bigint").alias("max_late_days"),
    )


def buyer_orders(src: RetailSources) -> DataFrame:
    """Each purchases row paired with every shoppers row of its customer id."""
    persons = src.shoppers.select("customer_id", "customer_unique_id")
    return src.purchases.select("order_id", "customer_id", "order_purchase_timestamp").join(persons, "customer_id")


def distinct_buyers_by_year(src: RetailSources) -> DataFrame:
    """Distinct persons and orders per purchase year (null year its own group), exactly."""
    pairs = buyer_orders(src).select(F.year("order_purchase_timestamp").alias("ano"), "customer_unique_id", "order_id")
    return pairs.groupBy("ano").agg(
        F.count_distinct("customer_unique_id").alias("buyers"), F.count_distinct("order_id").alias("orders")
    )


def repeat_buyers(src: RetailSources) -> DataFrame:
    """Persons with two or more distinct orders, with first and last purchase time."""
    per_order = (
        buyer_orders(src)
        .groupBy("customer_unique_id", "order_id")
        .agg(F.min("order_purchase_timestamp").alias("first"), F.max("order_purchase_timestamp").alias("last"))
    )
    return (
        per_order.groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("pedidos"),
            F.min("first").alias("primeira_compra"),
            F.max("last").alias("ultima_compra"),
        )
        .where(F.col("pedidos") >= 2)
    )


def first_purchase_cohorts(src: RetailSources) -> DataFrame:
    """Of the persons who first bought in a month, how many buy in each later month."""
    ts = F.col("order_purchase_timestamp")
    months = (
        buyer_orders(src)
        .where(ts.isNotNull())
        .select("customer_unique_id", F.trunc(F.to_date(ts), "month").alias("mes"))
        .distinct()
    )
    cohorts = months.groupBy("customer_unique_id").agg(F.min("mes").alias("coorte"))
    joined = months.join(cohorts, "customer_unique_id")
    offset = month_index(F.year("mes"), F.month("mes")) - month_index(F.year("coorte"), F.month("coorte"))
    return joined.groupBy("coorte", offset.cast("int").alias("meses")).agg(F.count(F.lit(1)).alias("pessoas"))


def basket_size_distribution(src: RetailSources) -> DataFrame:
    """Orders by number of distinct line numbers, over lines whose order exists."""
    items = src.purchase_lines.select("order_id", "order_item_id").distinct()
    orders = src.purchases.select("order_id").distinct()
    per_order = items.join(orders, "order_id", "left_semi").groupBy("order_id").agg(
        F.count(F.lit(1)).cast("int").alias("itens")
    )
    return per_order.groupBy("itens").agg(F.count(F.lit(1)).alias("pedidos"))


def category_labels(src: RetailSources) -> DataFrame:
    """Every distinct English category name with its display label."""
    names = src.category_names.select(F.col("product_category_name_english").alias("english")).distinct()
    return names.select("english", category_label("english").alias("label"))


def approx_distinct_buyers_by_month(src: RetailSources, lg_k: int = 14) -> DataFrame:
    """Distinct buying persons per purchase month, estimated with an HLL sketch.

    Each task builds one sketch per month and sketches merge in the final
    aggregate, so memory is bounded by months times ``2**lg_k`` bytes.  The
    sketch counts exactly while small and has a relative standard error of
    about ``1.04 / sqrt(2**lg_k)`` (0.8% for 14) beyond that.
    """
    ts = F.col("order_purchase_timestamp")
    pairs = buyer_orders(src).where(ts.isNotNull())
    return pairs.groupBy(F.year(ts).alias("ano"), F.month(ts).alias("mes")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", lg_k)).alias("compradores")
    )


def approx_unique_key_check(src: RetailSources, lg_k: int = 16) -> DataFrame:
    """Exact line count and estimated distinct (order, line number) keys."""
    key = F.concat_ws("|", F.col("order_id"), F.col("order_item_id").cast("string"))
    out = src.purchase_lines.agg(
        F.count(F.lit(1)).alias("linhas"), F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).alias("chaves")
    )
    return out.select("linhas", "chaves", (F.col("linhas") - F.col("chaves")).alias("excedente"))


def approx_top_products(src: RetailSources, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Products with more than ``share`` of all lines, counts within ``error`` of n.

    Spark's sketch of frequent items keeps ten thousand products per task, so
    its counts are far closer than ``error`` asks; no product at or below
    ``share - error`` of the lines is reported.
    """
    found = src.purchase_lines.agg(F.count(F.lit(1)).alias("n"), top_items("product_id", math.ceil(1 / (share - error))).alias("top"))
    return (
        found.select("n", F.inline("top"))
        .where(F.col("count") > (share - error / 2) * F.col("n"))
        .select(F.col("item").alias("product_id"), F.col("count").alias("linhas_estimadas"))
    )
