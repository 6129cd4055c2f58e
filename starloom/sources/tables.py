"""Declared source tables of the retail model and how to load them.

Every source has a fixed schema that is applied on read; nothing is inferred.
Rows that land over time (purchases and their lines) carry an extra
``loaded_at`` column.  Keys are not enforced: ids may repeat and references may
dangle, which the dimension builders and the quality checks expect.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared column names and types of the seven sources, in file order.
# ``lenght`` is the spelling of the source system.
SOURCE_SCHEMAS: dict[str, str] = {
    "shoppers": (
        "customer_id STRING, customer_unique_id STRING, customer_zip_code_prefix INT, "
        "customer_city STRING, customer_state STRING"
    ),
    "merchants": "seller_id STRING, seller_zip_code_prefix INT, seller_city STRING, seller_state STRING",
    "products": (
        "product_id STRING, product_category_name STRING, product_name_lenght INT, "
        "product_description_lenght INT, product_photos_qty INT"
    ),
    "purchases": (
        "order_id STRING, customer_id STRING, order_status STRING, order_purchase_timestamp TIMESTAMP_NTZ"
    ),
    "purchase_lines": (
        "order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, "
        "price DOUBLE, freight_value DOUBLE"
    ),
    "category_names": "product_category_name STRING, product_category_name_english STRING",
    "geo_points": (
        "geolocation_zip_code_prefix INT, geolocation_lat FLOAT, geolocation_lng FLOAT, "
        "geolocation_city STRING, geolocation_state STRING"
    ),
}

# Sources whose rows arrive over time and carry the landing time.
LANDED_COLUMN = "loaded_at"
LANDED_TABLES = ("purchases", "purchase_lines")

# Order statuses the quality gate accepts, compared exactly.
ACCEPTED_ORDER_STATUS = (
    "delivered",
    "shipped",
    "canceled",
    "invoiced",
    "processing",
    "unavailable",
    "approved",
    "created",
)


def schema_of(name: str, with_landing: bool = False) -> StructType:
    ddl = SOURCE_SCHEMAS[name]
    if with_landing:
        ddl += f", {LANDED_COLUMN} TIMESTAMP_NTZ"
    return StructType.fromDDL(ddl)


@dataclass(frozen=True)
class RetailSources:
    """The seven source tables of one load."""

    shoppers: DataFrame
    merchants: DataFrame
    products: DataFrame
    purchases: DataFrame
    purchase_lines: DataFrame
    category_names: DataFrame
    geo_points: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}

    def replace(self, **tables: DataFrame) -> RetailSources:
        return RetailSources(**{**self.as_dict(), **tables})


def read_parquet_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``name`` from Parquet with its declared schema (no schema inference job).

    Landed tables are read with ``loaded_at``.
    """
    schema = schema_of(name, with_landing=name in LANDED_TABLES)
    return spark.read.schema(schema).parquet(path)


def load_parquet_sources(spark: SparkSession, folder: str, names: dict[str, str] | None = None) -> RetailSources:
    """Load the seven sources from ``<folder>/<file>.parquet``.

    ``names`` maps a source to its file name when it differs from the source name.
    """
    names = names or {}
    tables = {
        n: read_parquet_table(spark, f"{folder.rstrip('/')}/{names.get(n, n)}.parquet", n)
        for n in SOURCE_SCHEMAS
    }
    return RetailSources(**tables)


def load_sources(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> RetailSources:
    """Load each source from its own path; a missing path is an error.

    ``fmt`` is ``parquet`` or ``csv`` (CSV files with a header, bound by
    position to the declared schema as :func:`starloom.sources.csv.read_csv_declared`
    does).  Landed tables are read with their trailing ``loaded_at`` column.
    """
    from starloom.sources.csv import read_csv_declared

    missing = [n for n in SOURCE_SCHEMAS if n not in paths]
    if missing:
        raise ValueError(f"no path given for sources: {', '.join(missing)}")
    tables = {}
    for n in SOURCE_SCHEMAS:
        if fmt == "parquet":
            tables[n] = read_parquet_table(spark, paths[n], n)
        elif fmt == "csv":
            tables[n] = read_csv_declared(spark, paths[n], schema_of(n, with_landing=n in LANDED_TABLES))
        else:
            raise ValueError(f"unsupported source format {fmt!r}")
    return RetailSources(**tables)
