from datetime import datetime

import pytest
from starloom.plans import live_star

END = datetime(2026, 1, 1)


def test_new_pairs_leave_earlier_rows_without_a_partner_unread(spark, capsys):
    def lines(*rows):
        return spark.createDataFrame([(o, 1, 1, price, 0.0) for o, price in rows], "order_id string, id_produto long, id_vendedor long, preco double, valor_frete double")

    def orders(*rows):
        return spark.createDataFrame([(o, 1, 1, status) for o, status in rows], "order_id string, id_cliente long, id_tempo long, status_pedido string")

    new = lines(("a", 1.0), ("a", 1.0), ("n", 2.0)), orders(("n", "new"), ("w", "new"), ("w", "again"))
    earlier = lines(("a", 3.0), ("w", 4.0), ("z", 5.0)), orders(("a", "old"), ("z", "old"))
    pairs = live_star._added_pairs(*new, *earlier)
    found = sorted((r.id_pedido, r.preco, r.status_pedido) for r in pairs.collect())
    assert found == [("a", 1.0, "old"), ("a", 1.0, "old"), ("n", 2.0, "new"), ("w", 4.0, "again"), ("w", 4.0, "new")]
    pairs.explain()
    assert capsys.readouterr().out.count("LeftSemi") >= 2
