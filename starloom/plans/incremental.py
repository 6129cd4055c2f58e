"""Incremental upkeep of the star from landed batches.

Batches are folders of ``batch=<id>`` partitions cut by landing time; ids
grow in landing order.  Progress is the commit log of a
:class:`~starloom.operators.changelog.ChangeLog`, so a stopped run resumes
after its last committed batch and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.calendar import date_parts, purchase_date
from starloom.functions.keys import surrogate_key
from starloom.operators.changelog import ChangeLog, merge_batches
from starloom.sources.tables import SOURCE_SCHEMAS, RetailSources

ORDER_KEY = (["order_id"], "loaded_at")
LINE_KEY = (["order_id", "order_item_id"], "loaded_at")
PURCHASE_SCHEMA = f"{SOURCE_SCHEMAS['purchases']}, loaded_at TIMESTAMP_NTZ"
LINE_SCHEMA = f"{SOURCE_SCHEMAS['purchase_lines']}, loaded_at TIMESTAMP_NTZ"


def merge_purchases(
    spark: SparkSession, landing: str, state_root: str, stop_after: int | None = None, compact_every: int | None = None
) -> list[int]:
    """Merge landed order snapshots into the current-orders log."""
    return merge_batches(
        spark,
        {"purchases": landing},
        ChangeLog(spark, state_root),
        {"purchases": ORDER_KEY},
        stop_after,
        compact_every,
        {"purchases": PURCHASE_SCHEMA},
    )


def current_orders(spark: SparkSession, state_root: str) -> DataFrame:
    """Each order's latest snapshot (by landing time) over the committed batches."""
    key, order = ORDER_KEY
    return ChangeLog(spark, state_root).latest("purchases", key, order, PURCHASE_SCHEMA)


def merge_sales(
    spark: SparkSession,
    lines_landing: str,
    purchases_landing: str,
    state_root: str,
    stop_after: int | None = None,
    compact_every: int | None = None,
) -> list[int]:
    """Merge landed line and order batches (one commit per batch id for both)."""
    return merge_batches(
        spark,
        {"purchase_lines": lines_landing, "purchases": purchases_landing},
        ChangeLog(spark, state_root),
        {"purchase_lines": LINE_KEY, "purchases": ORDER_KEY},
        stop_after,
        compact_every,
        {"purchase_lines": LINE_SCHEMA, "purchases": PURCHASE_SCHEMA},
    )


def current_sales_lines(spark: SparkSession, state_root: str) -> DataFrame:
    """One row per order line whose order has landed, with the latest line and order values.

    Lines whose order has not landed yet are held back by the inner join and
    appear once a batch brings their order.
    """
    log = ChangeLog(spark, state_root)
    lines = log.latest("purchase_lines", *LINE_KEY, schema=LINE_SCHEMA)
    orders = log.latest("purchases", *ORDER_KEY, schema=PURCHASE_SCHEMA).select(
        "order_id", F.col("order_status").alias("status_pedido"), purchase_date("order_purchase_timestamp").alias("data")
    )
    return lines.join(orders, "order_id").select(
        F.col("order_id").alias("id_pedido"),
        "order_item_id",
        F.col("product_id").alias("id_negocio_produto"),
        F.col("seller_id").alias("id_negocio_vendedor"),
        F.col("price").alias("preco"),
        F.col("freight_value").alias("valor_frete"),
        "status_pedido",
        "data",
    )


def date_rows_of(purchases: DataFrame) -> DataFrame:
    days = purchases.select(purchase_date("order_purchase_timestamp").alias("data")).dropna().distinct()
    return days.select("data", *date_parts("data"))


def extend_date_dimension(existing: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add the days of ``purchases`` missing from ``existing``; existing rows stay as they are."""
    new_days = date_rows_of(purchases).join(existing.select("data"), "data", "left_anti")
    return existing.unionByName(new_days.withColumn("id_tempo", surrogate_key("data")))


def date_dimension_merged_at(src: RetailSources, cutoff: str) -> DataFrame:
    """Dim_Tempo built from orders landed up to ``cutoff``, then extended by the later ones."""
    landed = F.col("loaded_at") <= F.lit(cutoff).cast("timestamp_ntz")
    first = date_rows_of(src.purchases.where(landed)).withColumn("id_tempo", surrogate_key("data"))
    return extend_date_dimension(first, src.purchases.where(~landed))


def customer_history(src: RetailSources) -> DataFrame:
    """Type-2 customer dimension: one row per address version of each person.

    A record's effective time is the earliest purchase time of its orders;
    records without a timed order are ignored.  Within a person, records are
    ordered by effective time (ties by prefix, city, state, nulls first) and a
    version starts wherever the address differs from the previous record's.
    The windows are partitioned by person, whose records are few.
    """
    first_order = (
        src.purchases.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_purchase_timestamp").alias("effective"))
    )
    records = (
        src.shoppers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")
        .distinct()
        .join(first_order, "customer_id")
    )
    address = ("customer_zip_code_prefix", "customer_city", "customer_state")
    ordered = Window.partitionBy("customer_unique_id").orderBy(
        "effective", *[F.col(c).asc_nulls_first() for c in address]
    )
    same_as_previous = None
    for c in address:
        e = F.col(c).eqNullSafe(F.lag(c).over(ordered))
        same_as_previous = e if same_as_previous is None else same_as_previous & e
    starts = records.withColumn(
        "__start", F.when(F.row_number().over(ordered) == 1, F.lit(1)).when(same_as_previous, F.lit(0)).otherwise(F.lit(1))
    ).where(F.col("__start") == 1)
    by_version = Window.partitionBy("customer_unique_id").orderBy("effective", *[F.col(c).asc_nulls_first() for c in address])
    versions = starts.select(
        F.col("customer_unique_id").alias("id_negocio_cliente"),
        F.row_number().over(by_version).cast("int").alias("versao"),
        F.col("customer_zip_code_prefix").alias("cep"),
        F.col("customer_city").alias("cidade_cliente"),
        F.col("customer_state").alias("estado_cliente"),
        F.col("effective").alias("valido_de"),
        F.lead("effective").over(by_version).alias("valido_ate"),
    )
    return versions.withColumn("atual", F.col("valido_ate").isNull())
