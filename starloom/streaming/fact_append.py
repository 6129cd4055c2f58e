"""Appending the sales fact from a stream of landed purchase lines.

Every line row that arrives becomes fact rows exactly as the batch fact
builds them: paired with its orders and shoppers rows and given product,
seller, customer and date keys from the (static) dimensions.  The static
side is written once to the work folder before the stream starts, so each
micro-batch joins against stored tables instead of recomputing the order
enrichment.

Each micro-batch runs as an ordinary batch plan (``foreachBatch``).  Staged
orders that it has no lines of are left out while they are read, instead of
being shuffled for every batch.
The rows of micro-batch ``b`` go to partition ``batch=b`` of the output,
overwritten if the batch is replayed, and the checkpoint records progress, so
stops, restarts and replays neither lose nor double rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.changelog import BATCH
from starloom.operators.key_filter import may_match
from starloom.plans.retail import FACT_COLUMNS, PRODUCT, SELLER, build_retail_dimensions, order_side
from starloom.sources.tables import RetailSources


def stage_lookups(src: RetailSources, work_path: str, customer_lookup: str = "person") -> dict[str, str]:
    """Write the static order side and key lookups the stream joins against."""
    dims = build_retail_dimensions(src)
    staged = {
        "orders": order_side(src, dims, customer_lookup, None),
        "products": dims[PRODUCT].select(F.col("id_negocio_produto").alias("__product"), "id_produto"),
        "sellers": dims[SELLER].select(F.col("id_negocio_vendedor").alias("__seller"), "id_vendedor"),
    }
    paths = {}
    for name, df in staged.items():
        paths[name] = f"{work_path.rstrip('/')}/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(paths[name])
    return paths


def fact_rows(lines: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Fact rows of ``lines`` against staged lookups: product and seller keys first, which are shorter than the ids, then orders."""
    out = lines.join(products, lines["product_id"] == products["__product"], "left").drop("product_id", "__product")
    out = out.join(sellers, out["seller_id"] == sellers["__seller"], "left").drop("seller_id", "__seller")
    out = out.join(may_match(orders, "order_id", lines), "order_id", "inner")
    return out.select(
        "id_produto",
        "id_cliente",
        "id_vendedor",
        "id_tempo",
        F.col("order_id").alias("id_pedido"),
        F.col("price").alias("preco"),
        F.col("freight_value").alias("valor_frete"),
        "status_pedido",
    ).select(*FACT_COLUMNS)


def _append(staged: dict[str, str], output_path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        orders, products, sellers = (spark.read.parquet(staged[n]) for n in ("orders", "products", "sellers"))
        rows = fact_rows(batch, orders, products, sellers).withColumn(BATCH, F.lit(batch_id).cast("long"))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(BATCH)
            .parquet(output_path)
        )

    return run


def start_fact_append(
    lines_stream: DataFrame, staged: dict[str, str], output_path: str, checkpoint_path: str
) -> StreamingQuery:
    """Start appending fact rows for every landed line; processes what has landed, then stops."""
    return (
        lines_stream.writeStream.foreachBatch(_append(staged, output_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def appended_fact(spark: SparkSession, output_path: str) -> DataFrame:
    """The fact rows appended so far."""
    return spark.read.parquet(output_path).select(*FACT_COLUMNS)
