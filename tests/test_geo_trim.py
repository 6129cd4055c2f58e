import math

from starloom.operators.geo_trim import trim_outliers

SCHEMA = "geolocation_zip_code_prefix int, geolocation_lat float, geolocation_lng float, geolocation_city string, geolocation_state string"


def test_outliers_are_trimmed_until_stable(spark):
    # Made-up points: prefix 1 has one outlier 330 km off a cluster, prefix 2 two points 300 km
    # apart (a step would drop both, so it is not taken), prefix 3 a single point.
    rows = [(1, -23.5, -46.5, "c", "S")] * 19 + [(1, -20.5, -46.5, "c", "S")]
    rows += [(2, -20.0, -40.0, "c", "S"), (2, -22.7, -40.0, "c", "S"), (3, 1.0, 1.0, "c", "S"), (None, 0.0, 0.0, "c", "S"), (4, None, 2.0, "c", "S")]
    out = {r.prefix: r for r in trim_outliers(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(out) == {1, 2, 3}
    one = out[1]
    assert (one.pontos, one.descartados, one.passos) == (19, 1, 2)
    assert math.isclose(one.latitude, -23.5, rel_tol=1e-12) and math.isclose(one.longitude, -46.5, rel_tol=1e-12)
    two = out[2]
    assert (two.pontos, two.descartados, two.passos) == (2, 0, 0)
    assert (out[3].pontos, out[3].descartados, out[3].passos) == (1, 0, 1)


def _brute_force(points):
    import numpy as np

    def hav(a, b, c, d):
        p1, p2 = np.radians(a), np.radians(c)
        x = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(d) - np.radians(b)) / 2) ** 2
        return 2 * 6371.0 * np.arcsin(np.minimum(1.0, np.sqrt(x)))

    out = {}
    for prefix, grp in points.groupby("geolocation_zip_code_prefix"):
        lat = grp.geolocation_lat.astype("float64").to_numpy()
        lng = grp.geolocation_lng.astype("float64").to_numpy()
        kept, steps = np.ones(len(lat), bool), 0
        while True:
            far = kept & (hav(lat, lng, lat[kept].mean(), lng[kept].mean()) > 50)
            if far.sum() == kept.sum():
                break
            steps += 1
            if not far.any():
                break
            kept &= ~far
        out[int(prefix)] = (lat[kept].mean(), lng[kept].mean(), int(kept.sum()), int((~kept).sum()), steps)
    return out


def test_matches_brute_force_on_odd_sample(spark):
    import pandas as pd

    from tests.conftest import data_dir

    path = f"{data_dir('odd')}/geo_points.parquet"
    points = pd.read_parquet(path).dropna(subset=["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"])
    want = _brute_force(points)
    got = {r.prefix: r for r in trim_outliers(spark.read.parquet(path)).collect()}
    assert set(got) == set(want)
    assert sum(w[3] for w in want.values()) > 0
    for prefix, (lat, lng, kept, dropped, steps) in want.items():
        r = got[prefix]
        assert (r.pontos, r.descartados, r.passos) == (kept, dropped, steps)
        assert math.isclose(r.latitude, lat, rel_tol=1e-9) and math.isclose(r.longitude, lng, rel_tol=1e-9)
