import pytest
from pyspark.sql import functions as F
from starloom.plans import analytics as A
from starloom.plans.retail import FACT, build_fact, build_retail_dimensions
from tests.fixture_tables import  edge_sources


@pytest.fixture(scope="module")
def star(spark):
    src = edge_sources(spark)
    dims = build_retail_dimensions(src)
    return src, dims


def test_dimension_rows(star):
    _, dims = star
    geo = {r[0]: (r[1], r[2]) for r in dims["Dim_Geolocalizacao"].collect()}
    assert geo == {1001: (-23.0, -46.0), 20000: (-22.75, -43.25), 30000: (None, None), None: (-10.0, -50.0)}
    customers = dims["Dim_Cliente"].collect()
    assert sorted(r.id_negocio_cliente for r in customers) == ["u1", "u1", "u2", "u3"]
    assert {r.id_negocio_cliente for r in customers if r.id_geolocalizacao is None} == {"u2", "u3"}
    sellers = {r.id_negocio_vendedor: r.id_geolocalizacao for r in dims["Dim_Vendedor"].collect()}
    assert sellers["s2"] is None and sellers["s1"] is not None
    labels = {r.id_negocio_produto: r.categoria_produto for r in dims["Dim_Produto"].collect()}
    assert labels == {"p1": "Bed Bath Table", "p2": "3D Printers", "p3": "N/A", "p4": "N/A"}
    days = sorted((str(r.data), r.nome_dia_semana, r.trimestre) for r in dims["Dim_Tempo"].collect())
    assert days == [("2018-01-01", "Mon", 1), ("2018-03-31", "Sat", 1), ("2018-04-01", "Sun", 2)]
    for name, df in dims.items():
        key = df.columns[-1]
        assert df.select(key).distinct().count() == df.count()
        assert df.where(F.col(key).isNull()).count() == 0


@pytest.mark.parametrize("balance", [False, True])
def test_fact_default_fans_out(spark, star, balance):
    src, dims = star
    fact = build_fact(src, dims, "person", balance_hot_keys=balance)
    rows = fact.collect()
    assert len(rows) == 5
    assert sorted(r.id_pedido for r in rows) == ["o1", "o1", "o2", "o2", "o3"]
    assert sum(r.preco for r in rows) == 300.0
    o3 = [r for r in rows if r.id_pedido == "o3"][0]
    assert o3.id_vendedor is None and o3.id_tempo is None


@pytest.mark.parametrize("balance", [False, True])
def test_fact_exact_lookup(spark, star, balance):
    src, dims = star
    rows = build_fact(src, dims, "exact", balance_hot_keys=balance).collect()
    assert len(rows) == 4 and sum(r.preco for r in rows) == 200.0
    keys = {r.id_cliente for r in dims["Dim_Cliente"].collect()}
    assert all(r.id_cliente in keys for r in rows)


def _gate(spark, **changes):
    src = edge_sources(spark, **changes)
    dims = build_retail_dimensions(src)
    return {**dims, FACT: build_fact(src, dims, "person")}


def test_flagship_on_fixture(spark, star):
    src, dims = star
    out = A.revenue_by_category_year({**dims, FACT: build_fact(src, dims, "exact")}).collect()
    got = sorted((r.categoria_produto, r.ano, r.receita, r.linhas) for r in out)
    assert got == [("3D Printers", 2018, 100.0, 2), ("Bed Bath Table", 2018, 100.0, 1)]
