import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom.operators.fractions import rows_below, score
from starloom.plans.analytics import exact_star
from starloom.plans.forecast import category_revenue_forecast
from starloom.plans.retail import DATE, FACT, PRODUCT
from tests.conftest import data_dir

LAST = dt.date(2024, 12, 28)


def made_up_star(spark, weeks, amount):
    """Two products sold once a week, each on its own day."""
    days = [LAST - dt.timedelta(days=i) for i in range(7 * weeks)]
    sales = [(p, i, float(amount(p, -(i // 7)))) for p in (1, 2) for i in range(len(days)) if i % 7 == p]
    return {
        DATE: spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id_tempo long, data date"),
        PRODUCT: spark.createDataFrame([(1, "A"), (2, "B")], "id_produto long, categoria_produto string"),
        FACT: spark.createDataFrame(sales, "id_produto long, id_tempo long, preco double"),
    }


@pytest.mark.parametrize("weeks", [5, 40, 120])
def test_steady_revenue_is_forecast_as_it_is(spark, weeks):
    rows = category_revenue_forecast(made_up_star(spark, weeks, lambda p, w: 100 * p)).collect()
    assert len(rows) == 16
    for r in rows:
        assert r.receita_prevista == pytest.approx(100 if r.categoria_produto == "A" else 200, rel=0.1)
        assert (r.receita_real is None) == (r.semana > 0)
        assert r.inicio == LAST + dt.timedelta(days=7 * r.semana - 6)


def test_a_yearly_peak_is_expected_again(spark):
    star = made_up_star(spark, 120, lambda p, w: 300 if w in (-50, -102) else 100)
    got = {r.semana: r.receita_prevista for r in category_revenue_forecast(star).where("categoria_produto = 'A'").collect()}
    assert got[2] > 2 * got[1]


def test_forecast_of_known_weeks_ignores_them(spark):
    star = exact_star(jobs.sources(spark, data_dir("sf0.001")))
    last = star[DATE].agg(F.max("data")).first()[0]
    recent = star[DATE].where(F.col("data") > last - dt.timedelta(days=28)).select("id_tempo", F.lit(True).alias("recent"))
    fact = star[FACT].join(recent, "id_tempo", "left").withColumn("preco", F.when(F.col("recent"), F.col("preco") * 7 + 1).otherwise(F.col("preco")))
    a, b = (
        {(r.categoria_produto, r.semana): r for r in category_revenue_forecast(s).collect()} for s in (star, {**star, FACT: fact.drop("recent")})
    )
    assert a.keys() == b.keys() and len(a) % 8 == 0
    for (category, week), row in a.items():
        assert row.receita_prevista is not None
        if week <= 0:
            assert row.receita_prevista == b[category, week].receita_prevista


def test_rows_below_and_scores(spark):
    values = [None, float("nan"), -1.5, 0.0, 0.0, 7.25] * 3 + [float(i % 40) for i in range(300)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    order = [(0, 0) if v is None else (2, 0) if v != v else (1, v) for v in values]
    want = defaultdict(set)
    for key in order:
        b = sum(o < key for o in order)
        want[str(key)] = (b, 1 + 5 * b // len(order))
    for ranges in (2, 64):
        for r in rows_below(df, "v", ranges).collect():
            key = (0, 0) if r.value is None else (2, 0) if r.value != r.value else (1, r.value)
            assert r.below == want[str(key)][0]
    for r in df.select("v", score(df, "v").alias("s")).collect():
        key = (0, 0) if r.v is None else (2, 0) if r.v != r.v else (1, r.v)
        assert r.s == want[str(key)][1]
    empty = df.limit(0)
    assert empty.select(score(empty, "v")).collect() == []
