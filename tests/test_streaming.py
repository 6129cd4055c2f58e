import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom import jobs
from starloom.plans.retail import build_fact, build_retail_dimensions
from starloom.streaming import fact_append, first_arrival, order_status
from starloom.streaming.landed import drain, landed_stream
from tests.conftest import data_dir
from tests.landing_helper import cut_points, land


def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def src(spark):
    return jobs.sources(spark, data_dir("sf0.001"))


def _landed_twice(df, workdir):
    """Land the first half of the batches, then the rest (a stop and restart in between)."""
    cuts = cut_points(df, 4)
    path = f"{workdir}/landing"
    early = df.where(F.col("loaded_at") <= F.lit(cuts[1]).cast("timestamp_ntz"))
    late = df.where(F.col("loaded_at") > F.lit(cuts[1]).cast("timestamp_ntz"))
    return path, (lambda: land(early, path, cuts[:1])), (lambda: land(late, path, cuts[2:], first_batch=3))


@pytest.mark.parametrize("files_per_trigger", [1, 3])
def test_dedup_first_arrival_with_restart(spark, src, workdir, files_per_trigger):
    path, first, rest = _landed_twice(src.purchase_lines, workdir)
    out, ckpt = f"{workdir}/out", f"{workdir}/ckpt"
    first()
    drain(first_arrival.start_dedup(landed_stream(spark, path, "purchase_lines", files_per_trigger), out, ckpt))
    rest()
    drain(first_arrival.start_dedup(landed_stream(spark, path, "purchase_lines", files_per_trigger), out, ckpt))
    w = Window.partitionBy("order_id", "order_item_id").orderBy("loaded_at")
    expected = src.purchase_lines.withColumn("r", F.row_number().over(w)).where("r = 1").drop("r")
    assert _same(first_arrival.passed_lines(spark, out), expected)


def test_replayed_batch_changes_nothing(spark, src, workdir):
    """A batch that is processed again after a stop overwrites its own output."""
    path, first, rest = _landed_twice(src.purchase_lines, workdir)
    first()
    rest()
    out = f"{workdir}/out"
    drain(first_arrival.start_dedup(landed_stream(spark, path, "purchase_lines"), out, f"{workdir}/ckpt"))
    before = [tuple(r) for r in first_arrival.passed_lines(spark, out).collect()]
    drain(first_arrival.start_dedup(landed_stream(spark, path, "purchase_lines"), out, f"{workdir}/ckpt-lost"))
    after = [tuple(r) for r in first_arrival.passed_lines(spark, out).collect()]
    assert len(before) == len(after) and set(before) == set(after)


def test_fact_append_equals_batch_fact(spark, src, workdir):
    path, first, rest = _landed_twice(src.purchase_lines, workdir)
    staged = fact_append.stage_lookups(src, f"{workdir}/lookups")
    out, ckpt = f"{workdir}/out", f"{workdir}/ckpt"
    first()
    drain(fact_append.start_fact_append(landed_stream(spark, path, "purchase_lines"), staged, out, ckpt))
    rest()
    drain(fact_append.start_fact_append(landed_stream(spark, path, "purchase_lines"), staged, out, ckpt))
    assert _same(fact_append.appended_fact(spark, out), build_fact(src, build_retail_dimensions(src), "person"))


def test_a_batch_takes_only_its_own_orders_from_the_staged_ones(spark, capsys):
    lines = spark.createDataFrame([("a", "p", "s", 1.0, 0.5), ("x", "p", "s", 2.0, 0.5)], "order_id string, product_id string, seller_id string, price double, freight_value double")
    orders = spark.createDataFrame([("a", 1, 2, "new"), ("a", 3, 2, "new"), ("b", 1, 2, "new")], "order_id string, id_cliente long, id_tempo long, status_pedido string")
    products = spark.createDataFrame([("p", 7), ("p", 8)], "__product string, id_produto long")
    sellers = spark.createDataFrame([("other", 9)], "__seller string, id_vendedor long")
    rows = fact_append.fact_rows(lines, orders, products, sellers)
    assert sorted(map(tuple, rows.collect())) == [(p, c, None, 2, "a", 1.0, 0.5, "new") for p in (7, 8) for c in (1, 3)]
    rows.explain()
    assert "LeftSemi" in capsys.readouterr().out
