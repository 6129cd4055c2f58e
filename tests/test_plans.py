"""Plan shapes: star questions stay in the JVM, read only needed columns, never cross-join."""

import pytest

from starloom import jobs
from tests.conftest import data_dir

STAR_QUERIES = [
    "revenue_by_category_year",
    "revenue_by_state_month",
    "top_sellers_by_revenue",
    "daily_revenue_rolling_7d",
    "category_pairs_in_orders",
    "fanout_inflation",
    "quality_gate",
    "raw_source_checks",
    "check_referential_integrity",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", STAR_QUERIES)
def test_no_python_udf_or_cartesian_product(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.revenue_by_category_year(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "purchase_lines.parquet" in line and "ReadSchema" in line]
    assert scans and all("freight_value" not in s for s in scans)


def test_pushdown_of_filters(spark):
    plan = _plan(jobs.orphan_purchase_lines(spark, data_dir("sf0.001")))
    assert "PushedFilters" in plan


@pytest.mark.parametrize(
    "name", ["revenue_by_category_year", "fact_sales", "fact_sales_exact", "daily_revenue_rolling_7d", "monthly_revenue_growth"]
)
def test_no_ordered_window(spark, name):
    """Rolling and month-over-month figures come from joins and aggregates, not ordered windows."""
    assert "Window" not in _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))


def _scans(df) -> int:
    return _plan(df).count("FileScan parquet")


def test_checks_read_each_table_once(spark):
    folder = data_dir("sf0.001")
    assert _scans(jobs.check_not_null(spark, folder)) == 7
    assert _scans(jobs.check_non_negative(spark, folder)) == 1


def test_gate_builds_the_fact_once(spark):
    folder = data_dir("sf0.001")
    for gate in (jobs.quality_gate, jobs.quality_gate_all_foreign_keys):
        scans = [line for line in _plan(gate(spark, folder)).splitlines() if "FileScan parquet" in line and "purchase_lines.parquet" in line]
        assert len(scans) == 1


def test_no_shuffle_on_the_date_key(spark):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        for name in ("orders_by_quarter_status", "average_ticket_by_weekday", "measure_drift_by_month"):
            assert "SortMergeJoin [id_tempo" not in _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set(limit, before)


def test_adaptive_execution_splits_a_hot_seller(spark):
    """With partitions as large against the threshold as on real data, the hot key's partition is read in parts."""
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.files.maxPartitionBytes": "200000",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        fact = jobs.fact_sales_exact(spark, data_dir("sf0.1"))
        fact.collect()
        assert "skew=true" in _plan(fact)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
