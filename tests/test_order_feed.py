import pytest
from pyspark.sql import functions as F
from starloom.plans import order_feed
from starloom.plans.orders import fact_orders

ORDER = "id_pedido string, id_negocio_cliente string, data date, status_pedido string, itens long, vendedores long, receita double, frete double"


def newest(feed):
    columns = [c for c in feed.columns if c not in ("ano_carga", "mes_carga", "tipo")]
    return feed.groupBy("id_pedido").agg(F.max_by(F.struct(*columns), F.struct("ano_carga", "mes_carga")).alias("r")).select("r.*")


def test_only_real_differences_are_changes(spark):
    nan = float("nan")
    old = [("a", None, None, "x", 1, 1, 10.0, nan), ("b", "p", None, "x", 1, 1, 10.0, 1.0), ("c", "p", None, None, 1, 1, nan, 1.0)]
    now = [("a", None, None, "x", 1, 1, 10.004, nan), ("b", "p", None, "x", 1, 1, 10.006, 1.0), ("c", "p", None, None, 1, 1, 2.0, 1.0), ("d", None, None, None, 0, 0, 0.0, 0.0)]
    feed = order_feed.changes(spark.createDataFrame(old, ORDER), None, 2024, 12)
    found = order_feed.changes(spark.createDataFrame(now, ORDER), feed, 2025, 1).collect()
    assert {(r.ano_carga, r.mes_carga, r.tipo, r.id_pedido) for r in found} == {(2025, 1, "alterado", "b"), (2025, 1, "alterado", "c"), (2025, 1, "novo", "d")}
