from starloom.plans.quarantine import annotate_lines, quarantine_lines
from tests.fixture_tables import LINES, edge_sources


def test_reasons_in_rule_order(spark):
    # Made-up extra line breaking every rule it can at once.
    lines = LINES + [("o7", 1, "p8", "s8", None, -2.0)]
    src = edge_sources(spark, lines=lines)
    got = {(r.order_id, r.order_item_id): r.reasons for r in annotate_lines(src).collect()}
    assert got[("o3", 1)] == ["unknown_seller", "negative_freight"]
    assert got[("o9", 1)] == ["orphan_order"]
    assert got[("o7", 1)] == ["orphan_order", "unknown_product", "unknown_seller", "null_price", "negative_freight"]
    assert got[("o1", 1)] == [] and got[("o4", 1)] == []


def test_every_line_lands_in_one_table(spark, workdir):
    src = edge_sources(spark)
    out = quarantine_lines(src, f"{workdir}/ok", f"{workdir}/bad").collect()
    accepted = spark.read.parquet(f"{workdir}/ok").count()
    held = spark.read.parquet(f"{workdir}/bad").count()
    assert accepted + held == len(out) == len(LINES)
    assert held == sum(1 for r in out if r.quarantined) == 2
