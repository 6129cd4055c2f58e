import datetime as dt

from starloom.plans import audits
from tests.fixture_tables import edge_sources

T = dt.datetime(2020, 1, 1)


def _with_statuses(spark, statuses):
    # Made-up order rows carrying awkward status spellings.
    rows = [(f"o{i}", "c1", s, T, T) for i, s in enumerate(statuses)]
    purchases = spark.createDataFrame(
        rows, "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, loaded_at timestamp_ntz"
    )
    return edge_sources(spark).replace(purchases=purchases)


def test_status_spellings(spark):
    src = _with_statuses(spark, ["\tDelivered ", " shipped", "shipped", None, "returned", "em_transito", "shipped"])
    got = {r.order_status: (r.rows, r.normalized, r.accepted_raw, r.accepted_normalized) for r in audits.status_values(src).collect()}
    assert got == {
        "\tDelivered ": (1, "delivered", False, True),
        " shipped": (1, "shipped", False, True),
        "shipped": (2, "shipped", True, True),
        None: (1, None, False, False),
        "returned": (1, "returned", False, False),
        "em_transito": (1, "em_transito", False, False),
    }
    outside = {r.order_status: r.violations for r in audits.unaccepted_statuses(src).collect()}
    assert outside == {"\tDelivered ": 1, " shipped": 1, "returned": 1, "em_transito": 1}


def test_geo_coverage_gaps_on_fixture(spark):
    got = {r.party: (r.records, r.null_prefix, r.unknown_prefix, r.placed) for r in audits.geo_coverage_gaps(edge_sources(spark)).collect()}
    assert got == {"customer": (5, 1, 2, 2), "seller": (2, 0, 1, 1)}


def test_raw_checks_count_fixture_faults(spark):
    rows = {r.seq: r.violations for r in audits.raw_source_checks(edge_sources(spark)).collect()}
    # 1 null prefix; line o9 has no order; order o4 has no shopper; seller s9 is unknown; one negative freight.
    assert rows[1] == 1 and rows[5] == 1 and rows[6] == 1 and rows[8] == 1 and rows[11] == 1
    assert rows[2] == rows[3] == rows[4] == rows[7] == rows[9] == rows[10] == 0
