"""A published star that is kept current load by load.

A load takes in the orders and lines that have landed since the last one and
adds to the published tables what they change; nothing is built again from all
history.  The fact pairs lines with order rows, so with new rows it gains

    new lines × all order rows  +  earlier lines × new order rows

and loses nothing.  That needs the earlier rows of both sides, with their
dimension keys already looked up; they are kept as two tables beside the star.
Lines whose order has not landed wait among them.

Each load writes its additions, runs the gate on them and then switches readers
to the new version of all tables at once (:mod:`starloom.operators.versions`).
The switch also records how far the load has come, so a restart resumes after
the last finished load, and a finished load is not taken in twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import surrogate_key
from starloom.operators.dimension import build_dimensions
from starloom.operators.key_filter import may_match
from starloom.operators.quality import check_report, enforce
from starloom.operators.versions import TableParts, TableVersions, landed_between, union_of
from starloom.plans.gate import DIMENSION_KEYS, star_checks
from starloom.plans.incremental import date_rows_of
from starloom.plans.pipeline import normalized
from starloom.plans.retail import CUSTOMER, DATE, FACT, FACT_COLUMNS, RETAIL_DIMENSIONS, TABLE_NAMES, line_side, order_side
from starloom.sources.tables import RetailSources

#: Order rows and lines with their keys, kept for later loads.
ORDERS, LINES = "order_rows", "line_rows"


def _pairs(lines: DataFrame, orders: DataFrame, which: Column | None = None) -> DataFrame:
    pairs = lines.join(orders, "order_id")
    return (pairs if which is None else pairs.where(which)).withColumnRenamed("order_id", "id_pedido").select(*FACT_COLUMNS)


def _added_pairs(new_lines: DataFrame, new_orders: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """What the fact gains when new rows join the earlier ``lines`` and ``orders``, in one join.

    Earlier rows that no new row can match are left out while they are read.
    """
    lines, orders = may_match(lines, "order_id", new_orders), may_match(orders, "order_id", new_lines)
    all_lines = union_of(new_lines.withColumn("__new_line", F.lit(True)), lines.withColumn("__new_line", F.lit(False)))
    all_orders = union_of(new_orders.withColumn("__new_order", F.lit(True)), orders.withColumn("__new_order", F.lit(False)))
    return _pairs(all_lines, all_orders, F.col("__new_line") | F.col("__new_order"))


def load_landed(src: RetailSources, root: str, before: datetime, max_parts: int = 50) -> bool:
    """Takes in what has landed before ``before`` and not been taken in yet; False if there was nothing to do.

    After it, the six tables under ``root`` hold the rows that a full refresh
    (:func:`~starloom.plans.pipeline.refresh_star` on :func:`~starloom.plans.pipeline.normalized`
    sources) would publish from all orders and lines landed by then.  A failed check raises
    :class:`~starloom.operators.quality.QualityGateError` and leaves readers with the tables as they were.

    The other five sources count as they are at the first load.  A table of
    more than ``max_parts`` parts is put into one.
    """
    star = TableVersions(src.purchases.sparkSession, root)
    last = star.current()
    mark = before.isoformat(sep=" ")
    if last and mark <= last.mark:
        return False
    tables: dict[str, TableParts] = dict(last.tables) if last else {}
    new = normalized(
        src.replace(
            purchases=landed_between(src.purchases, last and last.mark, mark),
            purchase_lines=landed_between(src.purchase_lines, last and last.mark, mark),
        )
    )
    if last is None:
        fixed = [d for d in RETAIL_DIMENSIONS if d.name != DATE]
        for name, rows in build_dimensions(fixed, src).items():
            tables[name] = star.write(name, rows)
    dims = {name: star.read(tables[name]) for name in DIMENSION_KEYS if name in tables}

    days = date_rows_of(new.purchases).withColumn("id_tempo", surrogate_key("data"))
    if last:
        days = days.join(dims[DATE].select("data"), "data", "left_anti").select(*dims[DATE].columns)
    shoppers = may_match(src.shoppers, "customer_id", new.purchases)
    customers = may_match(dims[CUSTOMER], "id_negocio_cliente", shoppers, "customer_unique_id")
    additions = {
        DATE: days,
        ORDERS: order_side(new.replace(shoppers=shoppers), {**dims, CUSTOMER: customers}, "person", None),
        LINES: line_side(new, dims, None),
    }
    added = {name: star.write(name, rows) for name, rows in additions.items()}
    new_orders, new_lines = star.read(added[ORDERS]), star.read(added[LINES])
    earlier = (star.read(tables[LINES]), star.read(tables[ORDERS])) if last else None
    added[FACT] = star.write(FACT, _added_pairs(new_lines, new_orders, *earlier) if earlier else _pairs(new_lines, new_orders))
    for name, part in added.items():
        tables[name] = TableParts(part.schema, (*(tables[name].parts if name in tables else ()), *part.parts))

    # rows of earlier loads have passed; of the dimensions, only the calendar has grown
    changed = {n: k for n, k in DIMENSION_KEYS.items() if last is None or n == DATE}
    audited = {**{n: star.read(tables[n]) for n in DIMENSION_KEYS}, FACT: star.read(added[FACT])}
    enforce(check_report(audited, star_checks(dimension_keys=changed)).collect())
    star.publish({n: star.folded(n, t) if len(t.parts) > max_parts else t for n, t in tables.items()}, mark)
    return True


def yearly_loads(src: RetailSources, root: str) -> DataFrame:
    """One load per calendar year in which orders or lines have landed: rows of each table after each load."""
    years = src.purchases.select(F.year("loaded_at").alias("y")).union(src.purchase_lines.select(F.year("loaded_at"))).distinct()
    for year in sorted(r.y for r in years.collect() if r.y is not None):
        load_landed(src, root, datetime(year + 1, 1, 1))
    counts = TableVersions(src.purchases.sparkSession, root).row_counts().where(F.col("table_name").isin(*TABLE_NAMES))
    return counts.select((F.year(F.col("mark").cast("timestamp_ntz")) - 1).cast("int").alias("ano_carga"), "table_name", "row_count")
