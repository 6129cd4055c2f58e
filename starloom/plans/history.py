"""Sales fact with each person's address as it was at the time of purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.asof import as_of_join
from starloom.operators.versions import TableVersions
from starloom.plans.incremental import customer_history
from starloom.plans.retail import build_retail_dimensions, date_key, line_side
from starloom.sources.tables import RetailSources

CUSTOMER_HISTORY, FACT_AT_PURCHASE = "Dim_Cliente_Historico", "Fato_Vendas_Historico"


def fact_at_purchase(src: RetailSources, history: DataFrame) -> DataFrame:
    """Rows of the sales fact, with the version of the customer that was valid when they bought.

    Versions are found per order, before orders meet their lines.  Rows
    without a purchase time have no version.
    """
    orders = src.purchases.select("order_id", "customer_id", "order_status", "order_purchase_timestamp").join(
        src.shoppers.select("customer_id", F.col("customer_unique_id").alias("id_negocio_cliente")), "customer_id"
    )
    versions = history.select("id_negocio_cliente", "valido_de", "versao", "cep", "cidade_cliente", "estado_cliente")
    dated = as_of_join(orders, versions, "id_negocio_cliente", "order_purchase_timestamp", "valido_de", ["versao"])
    lines = line_side(src, build_retail_dimensions(src))
    return lines.join(dated.withColumn("id_tempo", date_key()), "order_id").select(
        "id_produto",
        "id_negocio_cliente",
        "versao",
        "cep",
        "cidade_cliente",
        "estado_cliente",
        "id_vendedor",
        "id_tempo",
        F.col("order_id").alias("id_pedido"),
        "preco",
        "valor_frete",
        F.col("order_status").alias("status_pedido"),
    )


def publish_history(src: RetailSources, root: str) -> DataFrame:
    """Writes the customer history and the fact that refers to it, and switches readers to both at once; the fact."""
    star = TableVersions(src.purchases.sparkSession, root)
    history = star.write(CUSTOMER_HISTORY, customer_history(src))
    fact = star.write(FACT_AT_PURCHASE, fact_at_purchase(src, star.read(history)))
    star.publish({CUSTOMER_HISTORY: history, FACT_AT_PURCHASE: fact})
    return star.table(FACT_AT_PURCHASE)
