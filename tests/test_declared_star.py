"""A star from declarations: the wholesale model on small rows made up for the tests."""

import datetime as dt
import os

import pytest
from starloom.operators.star import build_declared_star
from starloom.plans.wholesale import FACT, WHOLESALE

DAY = dt.datetime(2024, 5, 6, 7, 8)
ROWS = {
    "customer": [(1, 1, "RETAIL"), (2, None, None)],
    "supplier": [(1, 9)],
    "part": [(1, "b", "t"), (2, None, "t")],
    "orders": [(1, 1, "F", DAY), (2, 7, None, None), (3, 2, "O", DAY)],
    # equal lines, an unknown supplier, an unknown part, a line without its order
    "lineitem": [(1, 1, 1, 2.0, 5.0), (1, 1, 1, 2.0, 5.0), (2, 2, 8, 1.0, None), (1, 5, 1, 1.0, 1.0), (6, 1, 1, 1.0, 1.0), (1, None, 1, 1.0, 1.0)],
    "nation": [(1, "N", 1)],
    "region": [(1, "R")],
}


def sources(spark, **other):
    return {n: spark.createDataFrame((ROWS | other)[n], ddl) for n, ddl in WHOLESALE.sources.items()}


def test_fact_keeps_equal_lines_and_leaves_unknown_keys_null(spark):
    star = build_declared_star(WHOLESALE, sources(spark))
    customers = {r.c_custkey: (r.id_cliente, r.nacao, r.regiao) for r in star["Dim_Cliente"].collect()}
    assert customers[1][1:] == ("N", "R") and customers[2][1:] == (None, None)
    day = star["Dim_Data"].collect()
    assert [r.data for r in day] == [DAY.date()]
    fact = sorted(star[FACT].collect(), key=lambda r: r.l_orderkey)
    assert [r.l_orderkey for r in fact] == [1, 1, 2] and fact[0] == fact[1]
    assert (fact[0].id_cliente, fact[0].id_data) == (customers[1][0], day[0].id_data)
    assert fact[2].id_peca and (fact[2].id_cliente, fact[2].id_fornecedor, fact[2].id_data) == (None, None, None)
