"""A feed of new and changed orders, for copies of the order-level fact elsewhere.

Each monthly load takes in the orders and lines that have landed since the last
one and works out anew only the orders that they belong to.  Only those are
written, and they replace their earlier rows in the fact; of all that has landed
before, only rows of such orders cross the network.  Landed rows are
kept beside the fact, so lines may wait there for their order.  The fact, the
feed and the landed rows switch at once (:mod:`starloom.operators.versions`),
and the switch records how far the load has come: a load that was stopped
starts over unseen, and a finished one is not taken in twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.key_filter import may_match
from starloom.operators.versions import TableParts, TableVersions, landed_between, union_of
from starloom.plans.orders import fact_orders
from starloom.sources.tables import RetailSources

FACT, FEED, ORDERS, LINES = "Fato_Pedidos", "order_changes", "order_rows", "line_rows"
#: Amounts that are no further apart count as equal.
TOLERANCE = 0.005


def _same(column: str) -> Column:
    now, before = F.col(column), F.col(f"before.{column}")
    same = now.eqNullSafe(before)
    return same | F.coalesce(F.abs(now - before) <= TOLERANCE, F.lit(False)) if column in ("receita", "frete") else same


def changes(rows: DataFrame, feed: DataFrame | None, year: int, month: int) -> DataFrame:
    """Of the orders in ``rows``, those that are not in ``feed`` or differ from their newest row there."""
    load = [F.lit(year).alias("ano_carga"), F.lit(month).alias("mes_carga")]
    if feed is None:
        return rows.select(*load, F.lit("novo").alias("tipo"), *rows.columns)
    newest = (
        may_match(feed, "id_pedido", rows)
        .groupBy(F.col("id_pedido").alias("__order"))
        .agg(F.max_by(F.struct(*rows.columns), F.struct("ano_carga", "mes_carga")).alias("before"))
    )
    same = F.lit(True)
    for column in rows.columns:
        same = same & _same(column)
    compared = rows.join(newest, F.col("id_pedido") == F.col("__order"), "left").where(F.col("before").isNull() | ~same)
    kind = F.when(F.col("before").isNull(), "novo").otherwise("alterado")
    return compared.select(*load, kind.alias("tipo"), *rows.columns)


def load_month(src: RetailSources, root: str, year: int, month: int, max_parts: int = 50) -> bool:
    """Takes in what has landed up to the end of a month; False if that load is finished already.

    After it, the fact under ``root`` equals :func:`~starloom.plans.orders.fact_orders` of all
    orders and lines landed by then, and the feed has one more row for each order that is new or
    changed.  A table of more than ``max_parts`` parts is put into one.
    """
    store = TableVersions(src.purchases.sparkSession, root)
    last = store.current()
    mark = datetime(year + month // 12, month % 12 + 1, 1).isoformat(sep=" ")
    if last and mark <= last.mark:
        return False
    tables: dict[str, TableParts] = dict(last.tables) if last else {}
    landed = {
        ORDERS: src.purchases.select("order_id", "customer_id", "order_status", "order_purchase_timestamp", "loaded_at"),
        LINES: src.purchase_lines.select("order_id", "order_item_id", "seller_id", "price", "freight_value", "loaded_at"),
    }
    new = {n: store.write(n, landed_between(rows, last and last.mark, mark)) for n, rows in landed.items()}
    touched = union_of(*(store.read(t).select("order_id") for t in new.values()))
    for name, part in new.items():
        tables[name] = TableParts(part.schema, (*(tables[name].parts if name in tables else ()), *part.parts))

    # an order that gets through by chance does so with all its rows, and comes out as it was
    orders, lines = (may_match(store.read(tables[n]), "order_id", touched) for n in (ORDERS, LINES))
    orders = orders.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        shoppers = may_match(src.shoppers, "customer_id", orders)
        fact = store.write(FACT, fact_orders(src.replace(purchases=orders, purchase_lines=lines, shoppers=shoppers)))
    finally:
        orders.unpersist()
    tables[FACT] = TableParts(fact.schema, (*(tables[FACT].parts if last else ()), *fact.parts), "id_pedido")
    feed = store.read(tables[FEED]) if last else None
    tables[FEED] = store.write(FEED, changes(store.read(fact), feed, year, month), tables.get(FEED))
    store.publish({n: store.folded(n, t) if len(t.parts) > max_parts else t for n, t in tables.items()}, mark)
    return True


def monthly_feed(src: RetailSources, root: str) -> DataFrame:
    """Runs every monthly load that is not finished, the earliest first; the whole feed."""
    landed = src.purchases.select("loaded_at").union(src.purchase_lines.select("loaded_at")).where("loaded_at is not null")
    months = landed.select(F.year("loaded_at").alias("y"), F.month("loaded_at").alias("m")).distinct().collect()
    for year, month in sorted(map(tuple, months)):
        load_month(src, root, year, month)
    return TableVersions(src.purchases.sparkSession, root).table(FEED)
