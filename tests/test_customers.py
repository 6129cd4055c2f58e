import datetime as dt

from starloom.plans import audits
from tests.fixture_tables import edge_sources

T = dt.datetime


def _src(spark):
    # Made-up orders: u1 (records c1, c2) buys in January and March, with a repeated snapshot;
    # u2 buys once in February; an order without a time counts for orders but not for cohorts.
    purchases = spark.createDataFrame(
        [
            ("a", "c1", "created", T(2021, 1, 5), T(2021, 1, 5)),
            ("a", "c1", "delivered", T(2021, 1, 5), T(2021, 1, 9)),
            ("b", "c2", "delivered", T(2021, 3, 2), T(2021, 3, 3)),
            ("c", "c3", "delivered", T(2021, 2, 7), T(2021, 2, 8)),
            ("d", "c1", None, None, T(2021, 4, 1)),
        ],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, loaded_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [
            ("a", 1, "p1", "s1", 1.0, 1.0, T(2021, 1, 5)),
            ("a", 1, "p1", "s1", 1.0, 1.0, T(2021, 1, 6)),  # re-sent line
            ("a", 2, "p2", "s1", 1.0, 1.0, T(2021, 1, 5)),
            ("b", 1, "p1", "s1", 1.0, 1.0, T(2021, 3, 2)),
            ("zz", 1, "p1", "s1", 1.0, 1.0, T(2021, 3, 2)),  # no order
        ],
        "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double, loaded_at timestamp_ntz",
    )
    return edge_sources(spark).replace(purchases=purchases, purchase_lines=lines)


def test_cohorts(spark):
    got = {(str(r.coorte), r.meses): r.pessoas for r in audits.first_purchase_cohorts(_src(spark)).collect()}
    assert got == {("2021-01-01", 0): 1, ("2021-01-01", 2): 1, ("2021-02-01", 0): 1}


def test_repeat_buyers(spark):
    rows = audits.repeat_buyers(_src(spark)).collect()
    assert [(r.customer_unique_id, r.pedidos, r.primeira_compra, r.ultima_compra) for r in rows] == [
        ("u1", 3, T(2021, 1, 5), T(2021, 3, 2))
    ]


def test_basket_sizes(spark):
    got = {r.itens: r.pedidos for r in audits.basket_size_distribution(_src(spark)).collect()}
    assert got == {2: 1, 1: 1}
