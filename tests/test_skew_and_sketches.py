import math

from pyspark.sql import functions as F

from starloom import jobs
from starloom.operators.skew import find_hot_keys, salted_join
from starloom.plans import analytics as A
from starloom.plans.retail import build_fact, build_retail_dimensions
from tests.conftest import data_dir


def _skewed(spark):
    # Made-up rows: key 'hot' holds a third of them.
    big = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 500).cast("string")).alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("7", 3), ("nobody", 4)], "key string, w int")
    return big, small


def test_salted_join_equals_plain_join(spark):
    big, small = _skewed(spark)
    hot = find_hot_keys(big, ["k"], partitions=8)
    assert [k for k, _ in hot["k"]] == ["hot"]
    plain = big.join(small, big.k == small.key, "left")
    salted = salted_join(big, small, "k", "key", "left", hot["k"])
    assert salted.count() == plain.count() == 30000 + 10000
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_balanced_fact_equals_plain_fact(spark):
    src = jobs.sources(spark, data_dir("sf0.01"))
    dims = build_retail_dimensions(src)
    for lookup in ("person", "exact"):
        a = build_fact(src, dims, lookup, balance_hot_keys=True)
        b = build_fact(src, dims, lookup, balance_hot_keys=False)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_distinct_buyers(spark):
    folder = data_dir("sf0.01")
    est = {(r.ano, r.mes): r.compradores for r in jobs.approx_distinct_buyers_by_month(spark, folder).collect()}
    src = jobs.sources(spark, folder)
    pairs = src.purchases.where("order_purchase_timestamp IS NOT NULL").join(src.shoppers, "customer_id")
    exact = pairs.groupBy(F.year("order_purchase_timestamp").alias("ano"), F.month("order_purchase_timestamp").alias("mes")).agg(
        F.count_distinct("customer_unique_id").alias("n")
    )
    exact = {(r.ano, r.mes): r.n for r in exact.collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert est[k] == n if n < 100 else abs(est[k] - n) <= 0.05 * n


def test_approx_unique_keys(spark):
    folder = data_dir("sf0.01")
    r = jobs.approx_unique_key_check(spark, folder).first()
    lines = jobs.sources(spark, folder).purchase_lines
    exact = lines.select("order_id", "order_item_id").distinct().count()
    assert r.linhas == lines.count() and abs(r.chaves - exact) <= 0.02 * exact and r.excedente == r.linhas - r.chaves


def test_approx_top_products(spark):
    folder = data_dir("sf0.01")
    lines = jobs.sources(spark, folder).purchase_lines
    n = lines.count()
    exact = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r.product_id: r.linhas_estimadas for r in jobs.approx_top_products(spark, folder).collect()}
    assert {p for p, c in exact.items() if c > 0.01 * n} <= set(got)
    assert all(exact[p] > 0.009 * n and abs(exact[p] - c) <= 0.001 * n for p, c in got.items())


def test_approx_quantiles_rank_error(spark):
    folder = data_dir("sf0.01")
    star = A.exact_star(jobs.sources(spark, folder))
    got = A.approx_price_quantiles_by_category(star).collect()
    fact = star["Fato_Vendas"].join(star["Dim_Produto"], "id_produto").where("preco IS NOT NULL AND NOT isnan(preco)")
    values = {}
    for r in fact.select("categoria_produto", "preco").collect():
        values.setdefault(r.categoria_produto, []).append(r.preco)
    assert {r.categoria_produto for r in got} == set(values)
    for r in got:
        v = sorted(values[r.categoria_produto])
        assert r.linhas == len(v)
        tol = max(1, math.floor(0.01 * len(v)))
        for q, val in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == val]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_exact_lookup_conserves_pairings(spark):
    """Each (line, order row, shopper row) pairing yields one row per product and seller match."""
    src = jobs.sources(spark, data_dir("sf0.01"))
    dims = build_retail_dimensions(src)
    fact = build_fact(src, dims, "exact")
    prod = dims["Dim_Produto"].groupBy(F.col("id_negocio_produto").alias("product_id")).agg(F.count(F.lit(1)).alias("np"))
    sell = dims["Dim_Vendedor"].groupBy(F.col("id_negocio_vendedor").alias("seller_id")).agg(F.count(F.lit(1)).alias("ns"))
    pairings = (
        src.purchase_lines.join(src.purchases.select("order_id", "customer_id"), "order_id")
        .join(src.shoppers.select("customer_id"), "customer_id")
        .join(prod, "product_id", "left")
        .join(sell, "seller_id", "left")
    )
    expected = pairings.agg(F.sum(F.coalesce("np", F.lit(1)) * F.coalesce("ns", F.lit(1)))).first()[0]
    assert fact.count() == expected
    assert fact.where("id_cliente IS NULL").count() == 0


def test_salted_exchange_in_plan(spark):
    src = jobs.sources(spark, data_dir("sf0.01"))
    fact = build_fact(src, build_retail_dimensions(src), "exact", balance_hot_keys=True)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(product_id" in plan and "__salt" in plan
