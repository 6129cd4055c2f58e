from starloom.plans.cities import city_spelling_merge
from tests.fixture_tables import edge_sources


def test_planted_spellings_merge_and_other_cities_do_not(spark):
    """Made-up spellings: a chain of misspellings, near-equal names without a common prefix, a null state."""
    rows = [
        *[(100, "São Paulo", "SP")] * 3,
        *[(100, " SAO  PAULO ", "SP")] * 2,
        (200, "sao paulo", "SP"),
        (200, "são paulo", "SP"),  # decomposed accent
        (100, "sao paul", "SP"),  # one letter less
        (300, "sao paul", "SP"),
        (300, "sao pauli", "SP"),  # one letter more than the last
        (300, "sao pedro", "SP"),
        (400, "santa fe", "SP"),
        (401, "santa fé", "RJ"),
        (402, "santa fa", "SP"),  # near-equal, but nowhere with a common prefix
        (None, "santa fo", "SP"),
        (None, "santa fe", "SP"),
        (500, "ipe", None),
        (500, "ipê", None),
        (500, "ipes", None),
        (500, "ipes", ""),
    ]
    points = [(p, 0.0, 0.0, c, s) for p, c, s in rows]
    src = edge_sources(spark)
    src = src.replace(shoppers=src.shoppers.limit(0), merchants=src.merchants.limit(0), geo_points=spark.createDataFrame(points, src.geo_points.schema))
    got = {(r.estado, r.cidade): (r.linhas, r.cidade_unica) for r in city_spelling_merge(src).collect()}
    assert len(got) == len({(s, c) for _, c, s in rows})
    merged = {c for (s, c), (_, one) in got.items() if s == "SP" and one == "São Paulo"}
    assert merged == {"São Paulo", " SAO  PAULO ", "sao paulo", "são paulo", "sao paul", "sao pauli"}
    assert got["SP", "sao pedro"] == (1, "sao pedro")
    assert got["SP", "santa fe"] == (2, "santa fe") and got["SP", "santa fa"] == (1, "santa fa")
    assert got["SP", "santa fo"] == (1, "santa fo") and got["RJ", "santa fé"] == (1, "santa fé")
    assert {got[None, c][1] for c in ("ipe", "ipê", "ipes")} == {"ipe"} and got["", "ipes"] == (1, "ipes")
