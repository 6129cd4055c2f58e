import datetime as dt

from starloom.plans import analytics as A
from tests.fixture_tables import edge_sources

T = dt.datetime
D = dt.date


def _star(spark):
    # Made-up orders of one shopper on scattered days, one line each.
    days = [T(2021, 1, 1), T(2021, 1, 3), T(2021, 1, 10), T(2021, 3, 15)]
    purchases = spark.createDataFrame(
        [(f"o{i}", "c1", "delivered", d, d) for i, d in enumerate(days)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, loaded_at timestamp_ntz",
    )
    lines = spark.createDataFrame(
        [(f"o{i}", 1, "p2", "s1", float(10 * (i + 1)), 1.0, d) for i, d in enumerate(days)],
        "order_id string, order_item_id int, product_id string, seller_id string, price double, freight_value double, loaded_at timestamp_ntz",
    )
    return A.exact_star(edge_sources(spark).replace(purchases=purchases, purchase_lines=lines))


def test_rolling_seven_days_over_gaps(spark):
    got = {r.data: (r.receita_dia, r.receita_7d) for r in A.daily_revenue_rolling_7d(_star(spark)).collect()}
    assert got == {
        D(2021, 1, 1): (10.0, 10.0),
        D(2021, 1, 3): (20.0, 30.0),
        D(2021, 1, 10): (30.0, 30.0),
        D(2021, 3, 15): (40.0, 40.0),
    }


def test_growth_needs_the_calendar_month_before(spark):
    got = {(r.ano, r.mes): (r.receita, r.receita_anterior, r.crescimento_pct) for r in A.monthly_revenue_growth(_star(spark)).collect()}
    assert got == {(2021, 1): (60.0, None, None), (2021, 3): (40.0, None, None)}
