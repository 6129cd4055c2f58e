import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions.keys import surrogate_key
from starloom.functions.labels import category_label


def test_keys_separate_nulls_and_separators(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a|b", "c"), ("a", "b|c"), ("", None), (None, "")], "x string, y string")
    keys = [r.k for r in df.select(surrogate_key("x", "y").alias("k")).collect()]
    assert len(set(keys)) == 6 and all(k is not None and k >= 0 for k in keys)


def test_keys_ignore_partitioning(spark):
    df = spark.range(5000).select((F.col("id") % 97).cast("string").alias("a"), (F.col("id") % 13).alias("b")).distinct()
    one = {(r.a, r.b): r.k for r in df.coalesce(1).select("a", "b", surrogate_key("a", "b").alias("k")).collect()}
    many = {(r.a, r.b): r.k for r in df.repartition(17).select("a", "b", surrogate_key("a", "b").alias("k")).collect()}
    assert one == many


def test_keys_match_duckdb_formula(spark):
    rows = [("São Paulo", 1001), ("x", None), (None, 7), ("café", 0)]
    got = [r.k for r in spark.createDataFrame(rows, "s string, n int").select(surrogate_key("s", "n").alias("k")).collect()]
    con = duckdb.connect()
    want = []
    for s, n in rows:
        enc = "|".join("~" if v is None else f"{len(str(v))}:{v}" for v in (s, n))
        want.append(con.execute("SELECT ('0x' || substr(md5(?), 1, 15))::BIGINT", [enc]).fetchone()[0])
    assert got == want


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="abcdexyz_'-3 ", min_size=1, max_size=20))
def test_label_equals_python_title_on_ascii(spark, text):
    got = spark.createDataFrame([(text,)], "s string").select(category_label("s").alias("l")).first().l
    assert got == text.replace("_", " ").title()


def test_label_examples(spark):
    rows = [("3d_print_parts",), ("men's_apparel",), ("e-readers",), (None,), ("",), ("ÉCOLE_élan",)]
    got = [r.l for r in spark.createDataFrame(rows, "s string").select(category_label("s").alias("l")).collect()]
    assert got == ["3D Print Parts", "Men'S Apparel", "E-Readers", "N/A", "N/A", "École Élan"]
