import datetime as dt

from starloom.plans.incremental import customer_history, date_dimension_merged_at
from starloom.plans.retail import build_retail_dimensions
from tests.fixture_tables import edge_sources

T = dt.datetime


def test_scd2_versions(spark):
    src = edge_sources(spark)
    # Made-up records of one person moving twice, back to the first address, plus a verbatim repeat.
    shoppers = spark.createDataFrame(
        [
            ("a1", "p", 1, "x", "S"),
            ("a1", "p", 1, "x", "S"),
            ("a2", "p", 1, "x", "S"),
            ("a3", "p", 2, "y", "S"),
            ("a4", "p", 1, "x", "S"),
            ("a5", "p", 3, "z", "S"),
        ],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix int, customer_city string, customer_state string",
    )
    purchases = spark.createDataFrame(
        [
            ("o1", "a1", "delivered", T(2020, 1, 1), T(2020, 1, 2)),
            ("o2", "a2", "delivered", T(2020, 2, 1), T(2020, 2, 2)),
            ("o3", "a3", "delivered", T(2020, 3, 1), T(2020, 3, 2)),
            ("o4", "a4", "delivered", T(2020, 4, 1), T(2020, 4, 2)),
            ("o5", "a5", None, None, T(2020, 5, 2)),
        ],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, loaded_at timestamp_ntz",
    )
    rows = customer_history(src.replace(shoppers=shoppers, purchases=purchases)).orderBy("versao").collect()
    assert [(r.versao, r.cep, r.valido_de, r.valido_ate, r.atual) for r in rows] == [
        (1, 1, T(2020, 1, 1), T(2020, 3, 1), False),
        (2, 2, T(2020, 3, 1), T(2020, 4, 1), False),
        (3, 1, T(2020, 4, 1), None, True),
    ]


def test_date_merge_keeps_keys(spark):
    src = edge_sources(spark)
    full = {r.data: r for r in build_retail_dimensions(src)["Dim_Tempo"].collect()}
    for cutoff in ("2000-01-01 00:00:00", "2018-06-01 00:00:00", "2030-01-01 00:00:00"):
        merged = {r.data: r for r in date_dimension_merged_at(src, cutoff).collect()}
        assert merged == full
