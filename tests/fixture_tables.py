"""The small edge-case tables of the test suite, written as made-up rows.

Every case named in a comment is planted on purpose: a repeated point, a
leading zero, a person with two addresses, unknown prefixes, an untranslated
category, twin order lines, a line whose order is missing, and so on.
"""

from __future__ import annotations

import datetime as dt

from starloom.sources.tables import RetailSources, schema_of

T = dt.datetime


def _landed(rows, at=T(2018, 6, 1)):
    return [r + (at,) for r in rows]


GEO = [
    (1001, -23.5, -46.5, "sao paulo", "SP"),  # repeated point
    (1001, -23.5, -46.5, "sao paulo", "SP"),
    (1001, -22.0, -45.0, "sao paulo", "SP"),
    (20000, -22.75, -43.25, "rio de janeiro", "RJ"),
    (30000, None, None, "belo horizonte", "MG"),  # no coordinates
    (None, -10.0, -50.0, "unknown", "XX"),  # no prefix
]
SHOPPERS = [
    ("c1", "u1", 1001, "sao paulo", "SP"),  # u1 has two addresses
    ("c2", "u1", 20000, "rio de janeiro", "RJ"),
    ("c3", "u2", 99999, "manaus", "AM"),  # unknown prefixes
    ("c4", "u2", 99998, "manaus", "AM"),
    ("c5", "u3", None, "curitiba", "PR"),  # no prefix
]
MERCHANTS = [("s1", 1001, "sao paulo", "SP"), ("s2", 88888, "recife", "PE")]
PRODUCTS = [
    ("p1", "cama_mesa_banho", 40, 300, 2),  # differs from the next only in dropped columns
    ("p1", "cama_mesa_banho", 41, 310, 2),
    ("p2", "impressoras_3d", 20, 100, 1),
    ("p3", "sem_traducao", 10, 50, 3),  # no translation
    ("p4", None, None, None, None),  # no category
]
NAMES = [("cama_mesa_banho", "bed_bath_table"), ("impressoras_3d", "3d_printers")]
PURCHASES = [
    ("o1", "c1", "delivered", T(2018, 1, 1, 10, 0, 0)),
    ("o2", "c3", "shipped", T(2018, 3, 31, 23, 59, 59)),  # quarter boundary
    ("o3", "c5", None, None),  # no status, no time
    ("o4", "c9", "delivered", T(2018, 4, 1, 0, 0, 0)),  # unknown customer
    ("o5", "c4", "canceled", T(2018, 1, 1, 18, 0, 0)),  # no lines
]
LINES = [
    ("o1", 1, "p1", "s1", 100.0, 10.0),
    ("o2", 1, "p2", "s2", 50.0, 5.0),  # twin lines
    ("o2", 2, "p2", "s2", 50.0, 5.0),
    ("o3", 1, "p4", "s9", 0.0, -1.0),  # unknown seller, zero price, negative freight
    ("o4", 1, "p3", "s1", 70.0, 7.0),
    ("o9", 1, "p1", "s1", 30.0, 3.0),  # no order
]


def edge_sources(spark, purchases=None, lines=None) -> RetailSources:
    def df(name, rows, landed=False):
        return spark.createDataFrame(_landed(rows) if landed else rows, schema_of(name, with_landing=landed))

    return RetailSources(
        shoppers=df("shoppers", SHOPPERS),
        merchants=df("merchants", MERCHANTS),
        products=df("products", PRODUCTS),
        purchases=df("purchases", purchases or PURCHASES, landed=True),
        purchase_lines=df("purchase_lines", lines or LINES, landed=True),
        category_names=df("category_names", NAMES),
        geo_points=df("geo_points", GEO),
    )
