import datetime as dt

from starloom.plans import analytics as A
from tests.fixture_tables import edge_sources

T = dt.datetime(2021, 5, 5)


def _star(spark):
    # Made-up sellers: sb and sa tie on revenue, sc only has lines without a price.
    merchants = spark.createDataFrame(
        [("sa", 1001, "x", "SP"), ("sb", 1001, "x", "SP"), ("sc", 1001, "x", "SP"), ("sd", 1001, "x", "SP")],
        "seller_id string, seller_zip_code_prefix int, seller_city string, seller_state string",
    )
    purchases = spark.createDataFrame(
        [("o1", "c1", "delivered", T, T), ("o2", "c1", "delivered", T, T)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, loaded_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [
            ("o1", 1, "p1", "sb", 50.0, 1.0, T),
            ("o1", 2, "p2", "sa", 50.0, 1.0, T),
            ("o2", 1, "p3", "sc", None, 1.0, T),
            ("o2", 2, "p1", "sd", 80.0, 1.0, T),
            ("o2", 3, "p2", "sd", 1.0, 1.0, T),
        ],
        "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double, loaded_at timestamp_ntz",
    )
    return A.exact_star(edge_sources(spark).replace(merchants=merchants, purchases=purchases, purchase_lines=lines))


def test_top_sellers_ties_and_nulls(spark):
    rows = A.top_sellers_by_revenue(_star(spark)).collect()
    assert [(r.posicao, r.id_negocio_vendedor, r.receita, r.pedidos) for r in rows] == [
        (1, "sd", 81.0, 1),
        (2, "sa", 50.0, 1),
        (3, "sb", 50.0, 1),
        (4, "sc", None, 1),
    ]


def test_category_pairs_in_code_point_order(spark):
    rows = A.category_pairs_in_orders(_star(spark)).collect()
    got = {(r.categoria_a, r.categoria_b): r.pedidos for r in rows}
    # o1: Bed Bath Table + 3D Printers; o2: N/A + Bed Bath Table + 3D Printers.
    assert got == {("3D Printers", "Bed Bath Table"): 2, ("3D Printers", "N/A"): 1, ("Bed Bath Table", "N/A"): 1}
