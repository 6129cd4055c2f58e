"""The star of a wholesaler's orders, declared for :mod:`starloom.operators.star`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.dimension import DimensionSpec
from starloom.operators.quality import accepted_values, non_negative, referential_integrity
from starloom.operators.star import Lookup, Side, Sources, StarSpec

CUSTOMER, SUPPLIER, PART, DATE, FACT = "Dim_Cliente", "Dim_Fornecedor", "Dim_Peca", "Dim_Data", "Fato_Itens"


def _with_nation(src: Sources, table: str, nation_key: str) -> DataFrame:
    """A table's rows with the names of their nation and its region, null if unknown."""
    places = src["nation"].join(src["region"], F.col("n_regionkey") == F.col("r_regionkey"), "left")
    places = places.select("n_nationkey", F.col("n_name").alias("nacao"), F.col("r_name").alias("regiao"))
    return src[table].join(places, F.col(nation_key) == F.col("n_nationkey"), "left")


def _customers(src: Sources, built: object) -> DataFrame:
    return _with_nation(src, "customer", "c_nationkey").select("c_custkey", "c_mktsegment", "nacao", "regiao")


def _suppliers(src: Sources, built: object) -> DataFrame:
    return _with_nation(src, "supplier", "s_nationkey").select("s_suppkey", "nacao", "regiao")


def _days(src: Sources, built: object) -> DataFrame:
    return src["orders"].select(F.to_date("o_orderdate").alias("data")).dropna()


WHOLESALE = StarSpec(
    sources={
        "customer": "c_custkey BIGINT, c_nationkey INT, c_mktsegment STRING",
        "supplier": "s_suppkey BIGINT, s_nationkey INT",
        "part": "p_partkey BIGINT, p_brand STRING, p_type STRING",
        "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_orderdate TIMESTAMP_NTZ",
        "lineitem": "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_quantity DOUBLE, l_extendedprice DOUBLE",
        "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
        "region": "r_regionkey INT, r_name STRING",
    },
    dimensions=(
        DimensionSpec(CUSTOMER, "id_cliente", ("c_custkey", "c_mktsegment", "nacao", "regiao"), _customers),
        DimensionSpec(SUPPLIER, "id_fornecedor", ("s_suppkey", "nacao", "regiao"), _suppliers),
        DimensionSpec(PART, "id_peca", ("p_partkey", "p_brand", "p_type"), lambda src, built: src["part"].select("p_partkey", "p_brand", "p_type")),
        DimensionSpec(DATE, "id_data", ("data",), _days),
    ),
    fact=FACT,
    headers=Side(
        lambda src: src["orders"].withColumn("data", F.to_date("o_orderdate")),
        "o_orderkey",
        (Lookup(CUSTOMER, "o_custkey", "c_custkey"), Lookup(DATE, "data")),
    ),
    lines=Side(
        lambda src: src["lineitem"],
        "l_orderkey",
        (Lookup(PART, "l_partkey", "p_partkey", required=True), Lookup(SUPPLIER, "l_suppkey", "s_suppkey")),
    ),
    columns=("l_orderkey", "l_quantity", "l_extendedprice", "o_orderstatus"),
    measures=("l_quantity", "l_extendedprice"),
    checks=(
        referential_integrity(FACT, "id_peca", PART, "id_peca"),
        accepted_values(FACT, "o_orderstatus", ("F", "O", "P")),
        non_negative(FACT, "l_extendedprice"),
    ),
)
