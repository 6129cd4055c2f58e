"""Sales totals at every level of year, product category and customer state."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.plans.analytics import Star, _dim, _keyed
from starloom.plans.measures import as_double, money_sum
from starloom.plans.retail import CUSTOMER, DATE, FACT, PRODUCT
from starloom.sources.sinks import staged

AXES = ("ano", "categoria_produto", "estado_cliente")
SUBSETS = tuple(kept for size in range(len(AXES) + 1) for kept in combinations(AXES, size))


def _levels(cell: Column) -> Column:
    """A cell of all three axes as it appears at each of the eight levels."""
    return F.array(
        *(
            F.struct(F.lit(",".join(kept)).alias("eixos"), *((cell[a] if a in kept else F.lit(None).cast(t)).alias(a) for a, t in zip(AXES, ("int", "string", "string"))))
            for kept in SUBSETS
        )
    )


def sales_cube(star: Star) -> DataFrame:
    """Revenue, distinct orders and lines for each subset of the axes and each combination of their values.

    Rows without a product, customer or day key drop out at every level.  A
    null state is a value of its own, told apart from "all states" by
    ``eixos``, the names of the subset's axes.

    The fact is first reduced to a row per order and combination of values.  Orders are
    made distinct where each order's combinations meet, so the levels add
    counts instead of carrying order ids through eight distinct counts.
    """
    pre = (
        _keyed(star[FACT], "id_produto", "id_cliente", "id_tempo")
        .groupBy("id_produto", "id_cliente", "id_tempo", "id_pedido")
        .agg(money_sum("preco").alias("receita"), F.count(F.lit(1)).alias("linhas"))
        .join(_dim(star, PRODUCT, "id_produto", "categoria_produto"), "id_produto")
        .join(_dim(star, CUSTOMER, "id_cliente", "estado_cliente"), "id_cliente")
        .join(_dim(star, DATE, "id_tempo", "ano"), "id_tempo")
    )
    cell = F.struct(*AXES)
    per_order = staged(
        pre.groupBy("id_pedido", *AXES).agg(F.sum("receita").alias("receita"), F.sum("linhas").alias("linhas")), "order-cells"
    )
    cells = per_order.groupBy(*AXES).agg(F.sum("receita").alias("receita"), F.sum("linhas").alias("linhas"))
    totals = cells.select(F.explode(_levels(cell)).alias("at"), "receita", "linhas", F.lit(0).cast("bigint").alias("pedidos"))
    held = per_order.groupBy("id_pedido").agg(F.collect_set(cell).alias("cells"))
    levels = F.array_distinct(F.flatten(F.transform("cells", _levels)))
    orders = held.select(F.explode(levels).alias("at")).groupBy("at").agg(F.count(F.lit(1)).alias("pedidos"))
    none = F.lit(None)
    both = totals.unionByName(orders.select("at", none.cast("decimal(38,6)").alias("receita"), none.cast("bigint").alias("linhas"), "pedidos"))
    return both.groupBy("at").agg(F.sum("receita").alias("receita"), F.sum("pedidos").alias("pedidos"), F.sum("linhas").alias("linhas")).select(
        "at.eixos", *(f"at.{a}" for a in AXES), as_double("receita").alias("receita"), "pedidos", "linhas"
    )
