"""Order-level fact: one row per order, free of repeated lines and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import purchase_date
from starloom.operators.changelog import latest_rows
from starloom.plans.incremental import LINE_KEY, ORDER_KEY
from starloom.plans.measures import as_double, money_sum
from starloom.sources.tables import RetailSources


def fact_orders(src: RetailSources) -> DataFrame:
    """Each order's person, day, status, lines, sellers and totals.

    Orders and lines count as they landed last.  Orders without lines have
    zero totals; lines without an order appear nowhere.  A repeated source row
    changes nothing.
    """
    persons = src.shoppers.groupBy("customer_id").agg(F.min("customer_unique_id").alias("id_negocio_cliente"))
    snapshots = src.purchases.select("order_id", "customer_id", "order_status", "order_purchase_timestamp", "loaded_at")
    # persons first: what is then grouped by order stays where its lines arrive
    orders = latest_rows(snapshots.join(persons, "customer_id", "left").drop("customer_id"), *ORDER_KEY)
    lines = latest_rows(
        src.purchase_lines.select("order_id", "order_item_id", "seller_id", "price", "freight_value", "loaded_at"), *LINE_KEY
    )
    baskets = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("itens"),
        F.size(F.collect_set("seller_id")).cast("bigint").alias("vendedores"),
        as_double(money_sum("price")).alias("receita"),
        as_double(money_sum("freight_value")).alias("frete"),
    )
    zero, none = F.lit(0.0), F.lit(0).cast("bigint")
    return orders.join(baskets, "order_id", "left").select(
        F.col("order_id").alias("id_pedido"),
        "id_negocio_cliente",
        purchase_date("order_purchase_timestamp").alias("data"),
        F.col("order_status").alias("status_pedido"),
        F.coalesce("itens", none).alias("itens"),
        F.coalesce("vendedores", none).alias("vendedores"),
        F.coalesce("receita", zero).alias("receita"),
        F.coalesce("frete", zero).alias("frete"),
    )
