"""The retail sales star: five dimensions and the sales fact.

::

    geo_points ─► Dim_Geolocalizacao ─┬─(+ shoppers)──► Dim_Cliente ──┐
                                      └─(+ merchants)─► Dim_Vendedor ─┤
    products + category_names ────────────────────────► Dim_Produto ──┼─► Fato_Vendas
    purchases ────────────────────────────────────────► Dim_Tempo ────┤
    purchase_lines ⋈ purchases ⋈ shoppers ────────────────────────────┘

Plan of the fact, written for data far larger than memory:

* Orders meet shoppers first (order level, one shuffle on ``customer_id``),
  then the lines meet the enriched orders once (one shuffle on ``order_id``),
  so the line-level data crosses the network for the order join only once.
* Keys that are a pure function of what the row already holds are derived,
  not looked up: the date key from the purchase day (every purchase day is in
  Dim_Tempo) and, in the exact customer lookup, the customer key from the
  shopper record's own grain (every record's grain is in Dim_Cliente).
* Product, seller and (in the default lookup) person keys are looked up by
  joins, because a business key may match several dimension rows.  Those
  joins are the line-level ones without a later use of their partitioning, so
  adaptive execution may split a hot key over several tasks: one seller may
  hold a tenth of all lines.  (:mod:`starloom.operators.skew` does the same
  where adaptive execution is off.)
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import date_parts, purchase_date
from starloom.functions.keys import surrogate_key
from starloom.functions.labels import category_label
from starloom.operators.dimension import DimensionSpec, build_dimensions
from starloom.operators.skew import HotKeys, find_hot_keys, salted_join
from starloom.sources.tables import RetailSources

GEO, CUSTOMER, PRODUCT, SELLER, DATE, FACT = (
    "Dim_Geolocalizacao",
    "Dim_Cliente",
    "Dim_Produto",
    "Dim_Vendedor",
    "Dim_Tempo",
    "Fato_Vendas",
)
DIMENSION_NAMES = (GEO, CUSTOMER, PRODUCT, SELLER, DATE)
TABLE_NAMES = DIMENSION_NAMES + (FACT,)

FACT_COLUMNS = (
    "id_produto",
    "id_cliente",
    "id_vendedor",
    "id_tempo",
    "id_pedido",
    "preco",
    "valor_frete",
    "status_pedido",
)


# ---------------------------------------------------------------------------
# Dimension rows


def geography_rows(src: RetailSources, built: Mapping[str, DataFrame]) -> DataFrame:
    """Mean point per postal prefix; a null prefix is a group of its own.

    32-bit coordinates are widened to double before averaging; repeated points
    weigh more and outliers stay.  City and state are dropped.
    """
    return src.geo_points.groupBy("geolocation_zip_code_prefix").agg(
        F.avg(F.col("geolocation_lat").cast("double")).alias("latitude"),
        F.avg(F.col("geolocation_lng").cast("double")).alias("longitude"),
    )


def with_geo_key(df: DataFrame, prefix_col: str, geo: DataFrame) -> DataFrame:
    """Attach ``id_geolocalizacao`` of the prefix; a null or unknown prefix gives null.

    The geography dimension grows with the covered map, not with sales, so
    adaptive execution normally broadcasts it; a larger one falls back to a
    shuffle join.
    """
    lookup = geo.select(F.col("geolocation_zip_code_prefix").alias("__geo_prefix"), "id_geolocalizacao")
    return df.join(lookup, df[prefix_col] == lookup["__geo_prefix"], "left").drop("__geo_prefix")


CUSTOMER_GRAIN = ("id_negocio_cliente", "cidade_cliente", "estado_cliente", "id_geolocalizacao")
SELLER_GRAIN = ("id_negocio_vendedor", "cidade_vendedor", "estado_vendedor", "id_geolocalizacao")
PRODUCT_GRAIN = ("id_negocio_produto", "categoria_produto", "product_photos_qty")


def customer_records(src: RetailSources, geo: DataFrame) -> DataFrame:
    """Every shoppers row with its customer grain (person and address) and geo key."""
    return with_geo_key(src.shoppers, "customer_zip_code_prefix", geo).select(
        "customer_id",
        F.col("customer_unique_id").alias("id_negocio_cliente"),
        F.col("customer_city").alias("cidade_cliente"),
        F.col("customer_state").alias("estado_cliente"),
        "id_geolocalizacao",
    )


def customer_rows(src: RetailSources, built: Mapping[str, DataFrame]) -> DataFrame:
    return customer_records(src, built[GEO]).select(*CUSTOMER_GRAIN)


def seller_rows(src: RetailSources, built: Mapping[str, DataFrame]) -> DataFrame:
    return with_geo_key(src.merchants, "seller_zip_code_prefix", built[GEO]).select(
        F.col("seller_id").alias("id_negocio_vendedor"),
        F.col("seller_city").alias("cidade_vendedor"),
        F.col("seller_state").alias("estado_vendedor"),
        "id_geolocalizacao",
    )


def product_rows(src: RetailSources, built: Mapping[str, DataFrame]) -> DataFrame:
    """Product, English category label and photo count.

    The translation list has one row per local category and does not grow
    with sales; Spark broadcasts it after estimating its size.  Matching is
    exact (case and spaces count); no match, a null category or an empty
    English name is ``N/A``.
    """
    names = src.category_names.select("product_category_name", "product_category_name_english")
    return src.products.join(names, "product_category_name", "left").select(
        F.col("product_id").alias("id_negocio_produto"),
        category_label("product_category_name_english").alias("categoria_produto"),
        "product_photos_qty",
    )


def date_rows(src: RetailSources, built: Mapping[str, DataFrame]) -> DataFrame:
    """One row per non-null purchase day of any order, with calendar attributes."""
    days = src.purchases.select(purchase_date("order_purchase_timestamp").alias("data")).dropna().distinct()
    return days.select("data", *date_parts("data"))


RETAIL_DIMENSIONS = (
    DimensionSpec(GEO, "id_geolocalizacao", ("geolocation_zip_code_prefix",), geography_rows, deduplicate=False),
    DimensionSpec(CUSTOMER, "id_cliente", CUSTOMER_GRAIN, customer_rows, depends_on=(GEO,)),
    DimensionSpec(PRODUCT, "id_produto", PRODUCT_GRAIN, product_rows),
    DimensionSpec(SELLER, "id_vendedor", SELLER_GRAIN, seller_rows, depends_on=(GEO,)),
    DimensionSpec(DATE, "id_tempo", ("data",), date_rows, deduplicate=False),
)


def build_retail_dimensions(src: RetailSources) -> dict[str, DataFrame]:
    """The five dimensions, geography first."""
    return build_dimensions(RETAIL_DIMENSIONS, src)


# ---------------------------------------------------------------------------
# Fact


def date_key(ts: str = "order_purchase_timestamp") -> F.Column:
    """Key of the Dim_Tempo row of a purchase time's day; null for a null time."""
    day = purchase_date(ts)
    return F.when(day.isNotNull(), surrogate_key(day))


def customer_key() -> F.Column:
    """Key of the Dim_Cliente row with a record's own grain."""
    return surrogate_key(*CUSTOMER_GRAIN)


def line_hot_keys(src: RetailSources) -> HotKeys:
    """Products and sellers that hold more than one task's share of lines."""
    return find_hot_keys(src.purchase_lines, ["product_id", "seller_id"])


def person_hot_keys(src: RetailSources) -> HotKeys:
    """Persons whose records are frequent enough to unbalance a join."""
    return find_hot_keys(src.shoppers, ["customer_unique_id"])


def order_side(
    src: RetailSources,
    dims: Mapping[str, DataFrame],
    customer_lookup: str,
    person_hot: HotKeys | None,
) -> DataFrame:
    """Orders paired with their shoppers rows, with customer and date keys."""
    orders = src.purchases.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    if customer_lookup == "exact":
        records = customer_records(src, dims[GEO]).select("customer_id", customer_key().alias("id_cliente"))
        paired = orders.join(records, "customer_id", "inner")
    elif customer_lookup == "person":
        # keys first: they are shorter than what orders would carry to the persons
        persons = src.shoppers.select("customer_id", "customer_unique_id")
        lookup = dims[CUSTOMER].select(F.col("id_negocio_cliente").alias("__person"), "id_cliente")
        hot = (person_hot or {}).get("customer_unique_id")
        records = salted_join(persons, lookup, "customer_unique_id", "__person", "left", hot=hot)
        paired = orders.join(records.select("customer_id", "id_cliente"), "customer_id", "inner")
    else:
        raise ValueError("customer_lookup is 'person' or 'exact'")
    return paired.select(
        "order_id",
        "id_cliente",
        date_key().alias("id_tempo"),
        F.col("order_status").alias("status_pedido"),
    )


def line_side(
    src: RetailSources, dims: Mapping[str, DataFrame], line_hot: HotKeys | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Order lines with every matching product key and seller key (left lookups), and the source columns ``keep``."""
    hot = line_hot or {}
    lines = src.purchase_lines
    salt = [c for c in ("order_id", "order_item_id", "loaded_at", "price") if c in lines.columns]
    products = dims[PRODUCT].select(F.col("id_negocio_produto").alias("__product"), "id_produto")
    sellers = dims[SELLER].select(F.col("id_negocio_vendedor").alias("__seller"), "id_vendedor")
    out = salted_join(lines, products, "product_id", "__product", "left", hot.get("product_id"), salt)
    out = salted_join(out, sellers, "seller_id", "__seller", "left", hot.get("seller_id"), salt)
    return out.select(
        "order_id",
        "id_produto",
        "id_vendedor",
        F.col("price").alias("preco"),
        F.col("freight_value").alias("valor_frete"),
        *keep,
    )


def build_fact(
    src: RetailSources,
    dims: Mapping[str, DataFrame],
    customer_lookup: str = "person",
    balance_hot_keys: bool = False,
    line_hot: HotKeys | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fato_Vendas: one row per pairing of line, order row, shopper row and matches.

    ``customer_lookup='person'`` matches Dim_Cliente on the person alone, as
    the source model does: a person with k addresses gets each line k times.
    ``customer_lookup='exact'`` takes the row of the shopper record's own
    address, so each pairing gets exactly one customer key.  Lookups without
    a match give null keys; nothing is deduplicated or aggregated and the line
    number is dropped, so equal rows are legitimate.

    Adaptive execution splits the partitions of hot products, sellers and
    persons.  Where it is off, ``balance_hot_keys`` does so by a pass over the
    lines (and the shoppers) that finds the hot keys first; ``line_hot`` passes
    hot products and sellers found earlier.  ``keep`` adds columns of the lines.
    """
    if line_hot is None and balance_hot_keys:
        line_hot = line_hot_keys(src)
    person_hot = person_hot_keys(src) if balance_hot_keys and customer_lookup == "person" else None
    orders = order_side(src, dims, customer_lookup, person_hot)
    lines = line_side(src, dims, line_hot, keep)
    fact = lines.join(orders, "order_id", "inner")
    return fact.select(
        "id_produto",
        "id_cliente",
        "id_vendedor",
        "id_tempo",
        F.col("order_id").alias("id_pedido"),
        "preco",
        "valor_frete",
        "status_pedido",
        *keep,
    )


def build_star(
    src: RetailSources,
    customer_lookup: str = "person",
    balance_hot_keys: bool = False,
    dimensions: Sequence[DimensionSpec] = RETAIL_DIMENSIONS,
) -> dict[str, DataFrame]:
    """The declared dimensions and the fact, in build order; the fact needs the five retail ones."""
    dims = build_dimensions(dimensions, src)
    return {**dims, FACT: build_fact(src, dims, customer_lookup, balance_hot_keys)}
