"""Buying sessions of each person, kept while orders land.

A person's orders stay in one session as long as each follows the one before
within ``gap_days``.  An order counts if it lands within ``late_days`` of its
purchase; later ones are set aside.  So once landing has moved far enough past
a session's last purchase, nothing can join it any more: it is emitted, and its
orders are forgotten.

Every micro-batch publishes the finished sessions, the late rows and the orders
of open sessions as one new version (:class:`~starloom.operators.versions.TableVersions`),
which also names the batch.  A batch that is replayed after a stop finds its
own version and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.versions import TableParts, TableVersions

FINISHED, LATE, OPEN = "finished_sessions", "late_orders", "open_orders"


def sessions_of(orders: DataFrame, gap_days: int) -> DataFrame:
    """``orders`` (``person, at, order_id``) with the start and end of the session that each belongs to."""
    by_time = Window.partitionBy("person").orderBy("at")
    starts = F.lag("at").over(by_time).isNull() | (F.lag("at").over(by_time) < F.col("at") - F.expr(f"interval {gap_days} days"))
    numbered = orders.withColumn("starts", starts.cast("int")).withColumn("n", F.sum("starts").over(by_time))
    whole = Window.partitionBy("person", "n")
    return numbered.select(
        "person", "at", "order_id", F.min("at").over(whole).alias("inicio"), F.max("at").over(whole).alias("fim")
    )


def summed(orders: DataFrame) -> DataFrame:
    """One row per session of :func:`sessions_of`."""
    return orders.groupBy(F.col("person").alias("id_negocio_cliente"), "inicio", "fim").agg(F.count_distinct("order_id").alias("pedidos"))


def _take_in(people: DataFrame, root: str, gap_days: int, late_days: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        star = TableVersions(batch.sparkSession, root)
        last = star.current()
        done, seen = last.mark.split("|") if last else ("-1", "")
        if batch_id <= int(done):
            return
        newest = batch.agg(F.max("loaded_at").cast("string")).first()[0]
        seen = max(seen, newest or "")
        tables: dict[str, TableParts] = dict(last.tables) if last else {}
        landed = batch.where("order_purchase_timestamp is not null").join(people, "customer_id")
        landed = landed.select("person", F.col("order_purchase_timestamp").alias("at"), "order_id", "loaded_at")
        late = F.col("loaded_at") > F.col("at") + F.expr(f"interval {late_days} days")
        tables[LATE] = star.write(LATE, landed.where(late), tables.get(LATE))

        orders = landed.where(~late).drop("loaded_at")
        if OPEN in tables:
            orders = orders.unionByName(star.read(tables[OPEN]))
        # written once, so that what is finished and what stays open come from the same rows
        known = star.read(star.write("orders_in_sessions", sessions_of(orders.distinct(), gap_days)))
        finished = F.col("fim") < F.lit(seen).cast("timestamp_ntz") - F.expr(f"interval {gap_days + late_days} days")
        tables[FINISHED] = star.write(FINISHED, summed(known.where(finished)), tables.get(FINISHED))
        tables[OPEN] = star.write(OPEN, known.where(~finished).select("person", "at", "order_id"))
        star.publish(tables, f"{batch_id}|{seen}")

    return run


def start_sessions(
    purchases: DataFrame, shoppers: DataFrame, output_path: str, checkpoint_path: str, gap_days: int = 30, late_days: int = 3
) -> StreamingQuery:
    """Takes in the order snapshots that have landed, in the order of landing, then stops.

    Rows without a purchase time or a known customer are left out.
    """
    people = shoppers.select("customer_id", F.col("customer_unique_id").alias("person")).distinct()
    return (
        purchases.writeStream.foreachBatch(_take_in(people, output_path, gap_days, late_days))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def buying_sessions(spark: SparkSession, output_path: str, gap_days: int = 30) -> DataFrame:
    """All sessions so far, those that may still grow included."""
    star = TableVersions(spark, output_path)
    return star.table(FINISHED).unionByName(summed(sessions_of(star.table(OPEN), gap_days)))
