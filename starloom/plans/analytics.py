"""Questions answered from the retail star.

Unless a function says otherwise, the base is Fato_Vendas built with the
exact customer lookup; every needed key must reach its dimension row (inner
joins), so a row whose needed key is null drops out.

Plans pre-aggregate the fact by the surrogate keys they need before joining
dimensions back, so the joins see one row per key combination instead of one
per sale, and a hot product or seller no longer means a hot join partition.
Money is summed exactly (:mod:`starloom.plans.measures`).  Only Dim_Tempo is
broadcast by hint: it has one row per purchase day, so the calendar bounds
it.  Adaptive execution measures the other sides after their shuffle and
broadcasts small ones, falling back to a sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.calendar import month_index
from starloom.functions.geo import haversine_km
from starloom.plans.measures import as_double, money_sum, ratio
from starloom.plans.retail import CUSTOMER, DATE, FACT, GEO, PRODUCT, SELLER, build_fact, build_retail_dimensions
from starloom.sources.tables import RetailSources

Star = Mapping[str, DataFrame]


def exact_star(src: RetailSources, balance_hot_keys: bool = False) -> dict[str, DataFrame]:
    dims = build_retail_dimensions(src)
    return {**dims, FACT: build_fact(src, dims, "exact", balance_hot_keys)}


def default_star(src: RetailSources, balance_hot_keys: bool = False) -> dict[str, DataFrame]:
    dims = build_retail_dimensions(src)
    return {**dims, FACT: build_fact(src, dims, "person", balance_hot_keys)}


def _dim(star: Star, name: str, key: str, *cols: str) -> DataFrame:
    """Key and attributes of a dimension; the calendar, one row per day, goes to every task."""
    rows = star[name].select(key, *cols)
    return F.broadcast(rows) if name == DATE else rows


def _keyed(fact: DataFrame, *keys: str) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return fact.where(cond) if cond is not None else fact


# ---------------------------------------------------------------------------
# Revenue rollups


def revenue_by_category_year(star: Star) -> DataFrame:
    """Revenue and lines per product category label and year."""
    pre = (
        _keyed(star[FACT], "id_produto", "id_tempo")
        .groupBy("id_produto", "id_tempo")
        .agg(money_sum("preco").alias("receita"), F.count(F.lit(1)).alias("linhas"))
    )
    joined = pre.join(_dim(star, PRODUCT, "id_produto", "categoria_produto"), "id_produto").join(
        _dim(star, DATE, "id_tempo", "ano"), "id_tempo"
    )
    return joined.groupBy("categoria_produto", "ano").agg(
        as_double(F.sum("receita")).alias("receita"), F.sum("linhas").cast("bigint").alias("linhas")
    )


def fanout_inflation(default_fact: DataFrame, exact_fact: DataFrame) -> DataFrame:
    """Lines and revenue of the default lookup against the exact lookup.

    Both facts are reduced to one tagged row each and folded into one row by a
    single global aggregate.
    """
    tagged = default_fact.select(F.lit(True).alias("is_default"), "preco").unionByName(
        exact_fact.select(F.lit(False).alias("is_default"), "preco")
    )
    d, e = F.col("is_default"), ~F.col("is_default")
    out = tagged.agg(
        F.count_if(d).alias("rows_default"),
        F.count_if(e).alias("rows_exact"),
        as_double(money_sum(F.when(d, F.col("preco")))).alias("revenue_default"),
        as_double(money_sum(F.when(e, F.col("preco")))).alias("revenue_exact"),
    )
    return out.select(
        "*",
        ratio(F.col("revenue_default") - F.col("revenue_exact"), F.col("revenue_exact"), 100.0).alias("inflation_pct"),
    )


def revenue_by_state_month(star: Star) -> DataFrame:
    """Revenue, freight, distinct orders and lines per customer state and month."""
    pre = (
        _keyed(star[FACT], "id_cliente", "id_tempo")
        .groupBy("id_cliente", "id_tempo", "id_pedido")
        .agg(
            money_sum("preco").alias("receita"),
            money_sum("valor_frete").alias("frete"),
            F.count(F.lit(1)).alias("linhas"),
        )
    )
    joined = pre.join(_dim(star, CUSTOMER, "id_cliente", "estado_cliente"), "id_cliente").join(
        _dim(star, DATE, "id_tempo", "ano", "mes"), "id_tempo"
    )
    return joined.groupBy("estado_cliente", "ano", "mes").agg(
        as_double(F.sum("receita")).alias("receita"),
        as_double(F.sum("frete")).alias("frete"),
        F.count_distinct("id_pedido").alias("pedidos"),
        F.sum("linhas").cast("bigint").alias("linhas"),
    )


def _seller_orders(star: Star) -> DataFrame:
    """Revenue and lines per (seller, order), the grain seller questions need."""
    pre = (
        _keyed(star[FACT], "id_vendedor")
        .groupBy("id_vendedor", "id_pedido")
        .agg(money_sum("preco").alias("receita"), F.count(F.lit(1)).alias("linhas"))
    )
    return pre.join(_dim(star, SELLER, "id_vendedor", "id_negocio_vendedor"), "id_vendedor")


def top_sellers_by_revenue(star: Star, top: int = 10) -> DataFrame:
    """The ``top`` sellers by revenue, ties by seller id; null revenue ranks last."""
    per_seller = _seller_orders(star).groupBy("id_negocio_vendedor").agg(
        as_double(F.sum("receita")).alias("receita"), F.count_distinct("id_pedido").alias("pedidos")
    )
    ranked = per_seller.orderBy(F.col("receita").desc_nulls_last(), F.col("id_negocio_vendedor").asc()).limit(top)
    w = Window.orderBy(F.col("receita").desc_nulls_last(), F.col("id_negocio_vendedor").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("posicao"), "id_negocio_vendedor", "receita", "pedidos"
    )


def seller_customer_state_flows(star: Star) -> DataFrame:
    """Revenue and lines from each seller state to each customer state."""
    pre = (
        _keyed(star[FACT], "id_vendedor", "id_cliente")
        .groupBy("id_vendedor", "id_cliente")
        .agg(money_sum("preco").alias("receita"), F.count(F.lit(1)).alias("linhas"))
    )
    joined = pre.join(_dim(star, SELLER, "id_vendedor", "estado_vendedor"), "id_vendedor").join(
        _dim(star, CUSTOMER, "id_cliente", "estado_cliente"), "id_cliente"
    )
    return joined.groupBy("estado_vendedor", "estado_cliente").agg(
        as_double(F.sum("receita")).alias("receita"), F.sum("linhas").cast("bigint").alias("linhas")
    )


def _date_orders(star: Star, *date_cols: str) -> DataFrame:
    pre = (
        _keyed(star[FACT], "id_tempo")
        .groupBy("id_tempo", "id_pedido")
        .agg(money_sum("preco").alias("receita"), F.count(F.lit(1)).alias("linhas"))
    )
    return pre.join(_dim(star, DATE, "id_tempo", *date_cols), "id_tempo")


def average_ticket_by_weekday(star: Star) -> DataFrame:
    """Distinct orders, revenue and revenue per order for each weekday."""
    out = _date_orders(star, "nome_dia_semana").groupBy("nome_dia_semana").agg(
        F.count_distinct("id_pedido").alias("pedidos"), as_double(F.sum("receita")).alias("receita")
    )
    return out.select("nome_dia_semana", "pedidos", "receita", (F.col("receita") / F.col("pedidos")).alias("ticket_medio"))


def orders_by_quarter_status(star: Star) -> DataFrame:
    """Distinct orders and lines per year, quarter and status as stored."""
    pre = (
        _keyed(star[FACT], "id_tempo")
        .groupBy("id_tempo", "status_pedido", "id_pedido")
        .agg(F.count(F.lit(1)).alias("linhas"))
    )
    joined = pre.join(_dim(star, DATE, "id_tempo", "ano", "trimestre"), "id_tempo")
    return joined.groupBy("ano", "trimestre", "status_pedido").agg(
        F.count_distinct("id_pedido").alias("pedidos"), F.sum("linhas").cast("bigint").alias("linhas")
    )


def daily_revenue_rolling_7d(star: Star) -> DataFrame:
    """Revenue per Dim_Tempo day and over the trailing seven calendar days.

    Each day's total is spread to the six following days and summed per
    target day, so no ordered window over the whole calendar is needed.
    """
    daily = (
        _keyed(star[FACT], "id_tempo")
        .groupBy("id_tempo")
        .agg(money_sum("preco").alias("receita"))
        .join(_dim(star, DATE, "id_tempo", "data"), "id_tempo")
        .select("data", F.coalesce(F.col("receita"), F.lit(0).cast("decimal(38,6)")).alias("receita"))
    )
    spread = daily.select("data", "receita", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("k")).select(
        F.date_add("data", F.col("k")).alias("data"), "receita"
    )
    window_sum = spread.groupBy("data").agg(F.sum("receita").alias("r7"))
    days = star[DATE].select("data")
    return (
        days.join(daily, "data", "left")
        .join(window_sum, "data", "left")
        .select(
            "data",
            as_double(F.coalesce("receita", F.lit(0).cast("decimal(38,6)"))).alias("receita_dia"),
            as_double(F.coalesce("r7", F.lit(0).cast("decimal(38,6)"))).alias("receita_7d"),
        )
    )


def _monthly_revenue(star: Star) -> DataFrame:
    pre = _keyed(star[FACT], "id_tempo").groupBy("id_tempo").agg(money_sum("preco").alias("receita"))
    return (
        pre.join(_dim(star, DATE, "id_tempo", "ano", "mes"), "id_tempo")
        .groupBy("ano", "mes")
        .agg(as_double(F.sum("receita")).alias("receita"))
    )


def monthly_revenue_growth(star: Star) -> DataFrame:
    """Monthly revenue against the calendar month before (a self-join on month index)."""
    monthly = _monthly_revenue(star).withColumn("m", month_index(F.col("ano"), F.col("mes")))
    prev = monthly.select((F.col("m") + 1).alias("m"), F.col("receita").alias("receita_anterior"))
    return monthly.join(prev, "m", "left").select(
        "ano",
        "mes",
        "receita",
        "receita_anterior",
        ratio(F.col("receita") - F.col("receita_anterior"), F.col("receita_anterior"), 100.0).alias("crescimento_pct"),
    )


def category_share_by_state(star: Star) -> DataFrame:
    """Each category's share of revenue within its customer state."""
    pre = (
        _keyed(star[FACT], "id_cliente", "id_produto")
        .groupBy("id_cliente", "id_produto")
        .agg(money_sum("preco").alias("receita"))
    )
    joined = pre.join(_dim(star, CUSTOMER, "id_cliente", "estado_cliente"), "id_cliente").join(
        _dim(star, PRODUCT, "id_produto", "categoria_produto"), "id_produto"
    )
    groups = joined.groupBy("estado_cliente", "categoria_produto").agg(F.sum("receita").alias("receita"))
    # One row per (state, category) after aggregation, so the per-state window is small.
    total = F.sum("receita").over(Window.partitionBy("estado_cliente"))
    return groups.select(
        "estado_cliente",
        "categoria_produto",
        as_double("receita").alias("receita"),
        ratio(as_double("receita"), as_double(total), 100.0).alias("share_pct"),
    )


def seller_customer_distance(star: Star) -> DataFrame:
    """Mean and largest seller-to-customer distance of sold lines per customer state."""
    pre = (
        _keyed(star[FACT], "id_vendedor", "id_cliente")
        .groupBy("id_vendedor", "id_cliente")
        .agg(F.count(F.lit(1)).alias("linhas"))
    )
    geo = star[GEO].select("id_geolocalizacao", "latitude", "longitude")
    sellers = (
        star[SELLER]
        .join(geo, "id_geolocalizacao")
        .select("id_vendedor", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lng"))
    )
    customers = (
        star[CUSTOMER]
        .join(geo, "id_geolocalizacao")
        .select("id_cliente", "estado_cliente", F.col("latitude").alias("c_lat"), F.col("longitude").alias("c_lng"))
    )
    pairs = pre.join(sellers, "id_vendedor").join(customers, "id_cliente")
    pairs = pairs.where(
        F.col("s_lat").isNotNull() & F.col("s_lng").isNotNull() & F.col("c_lat").isNotNull() & F.col("c_lng").isNotNull()
    ).withColumn("km", haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng")))
    return pairs.groupBy("estado_cliente").agg(
        F.sum("linhas").cast("bigint").alias("linhas"),
        (F.sum(F.col("km") * F.col("linhas")) / F.sum("linhas")).alias("distancia_media_km"),
        F.max("km").alias("distancia_max_km"),
    )


def freight_ratio_by_category(star: Star) -> DataFrame:
    """Freight relative to price per product category."""
    pre = (
        _keyed(star[FACT], "id_produto")
        .groupBy("id_produto")
        .agg(money_sum("preco").alias("receita"), money_sum("valor_frete").alias("frete"), F.count(F.lit(1)).alias("linhas"))
    )
    out = (
        pre.join(_dim(star, PRODUCT, "id_produto", "categoria_produto"), "id_produto")
        .groupBy("categoria_produto")
        .agg(
            as_double(F.sum("receita")).alias("receita"),
            as_double(F.sum("frete")).alias("frete"),
            F.sum("linhas").cast("bigint").alias("linhas"),
        )
    )
    return out.select("categoria_produto", "receita", "frete", ratio(F.col("frete"), F.col("receita")).alias("razao_frete"), "linhas")


def seller_activity_span(star: Star) -> DataFrame:
    """Each seller's first and last sale day, active days and distinct orders."""
    pre = _keyed(star[FACT], "id_vendedor", "id_tempo").select("id_vendedor", "id_tempo", "id_pedido").distinct()
    joined = pre.join(_dim(star, SELLER, "id_vendedor", "id_negocio_vendedor"), "id_vendedor").join(
        _dim(star, DATE, "id_tempo", "data"), "id_tempo"
    )
    return joined.groupBy("id_negocio_vendedor").agg(
        F.min("data").alias("primeira_venda"),
        F.max("data").alias("ultima_venda"),
        F.count_distinct("data").alias("dias_ativos"),
        F.count_distinct("id_pedido").alias("pedidos"),
    )


def category_pairs_in_orders(star: Star) -> DataFrame:
    """Pairs of category labels bought together, with the orders holding both.

    Each order is reduced to its sorted set of distinct labels (bounded by the
    category list, which does not grow with sales); identical sets are counted
    together with map-side combining, and only then are the pairs of each
    distinct set expanded and summed.
    """
    labels = (
        _keyed(star[FACT], "id_produto")
        .select("id_pedido", "id_produto")
        .distinct()
        .join(_dim(star, PRODUCT, "id_produto", "categoria_produto"), "id_produto")
        .select("id_pedido", "categoria_produto")
        .distinct()
    )
    baskets = labels.groupBy("id_pedido").agg(F.array_sort(F.collect_set("categoria_produto")).alias("cats"))
    sets = baskets.where(F.size("cats") >= 2).groupBy("cats").agg(F.count(F.lit(1)).alias("pedidos"))
    idx = sets.select("cats", "pedidos", F.explode(F.sequence(F.lit(0), F.size("cats") - 2)).alias("i"))
    pairs = idx.select(
        "cats",
        "pedidos",
        F.col("i"),
        F.explode(F.sequence(F.col("i") + 1, F.size("cats") - 1)).alias("j"),
    ).select(
        F.element_at("cats", F.col("i") + 1).alias("categoria_a"),
        F.element_at("cats", F.col("j") + 1).alias("categoria_b"),
        "pedidos",
    )
    return pairs.groupBy("categoria_a", "categoria_b").agg(F.sum("pedidos").cast("bigint").alias("pedidos"))


PRICE_BANDS = ((0.0, 50.0, "0-50"), (50.0, 100.0, "50-100"), (100.0, 200.0, "100-200"), (200.0, 500.0, "200-500"))


def price_band(c: str = "preco") -> F.Column:
    p = F.col(c)
    expr = F.when(p.isNull() | F.isnan(p), F.lit("null")).when(p < 0, F.lit("negative"))
    for lo, hi, name in PRICE_BANDS:
        expr = expr.when((p >= lo) & (p < hi), F.lit(name))
    return expr.otherwise(F.lit("500+"))


def price_bands_by_category(star: Star) -> DataFrame:
    """Lines per product category and fixed price band."""
    pre = (
        _keyed(star[FACT], "id_produto")
        .groupBy("id_produto", price_band().alias("faixa"))
        .agg(F.count(F.lit(1)).alias("linhas"))
    )
    return (
        pre.join(_dim(star, PRODUCT, "id_produto", "categoria_produto"), "id_produto")
        .groupBy("categoria_produto", "faixa")
        .agg(F.sum("linhas").cast("bigint").alias("linhas"))
    )


def customer_lifetime_value(star: Star) -> DataFrame:
    """Each person's spend, distinct orders, spend per order and first and last day."""
    pre = (
        _keyed(star[FACT], "id_cliente", "id_tempo")
        .groupBy("id_cliente", "id_tempo", "id_pedido")
        .agg(money_sum("preco").alias("receita"))
    )
    joined = pre.join(_dim(star, CUSTOMER, "id_cliente", "id_negocio_cliente"), "id_cliente").join(
        _dim(star, DATE, "id_tempo", "data"), "id_tempo"
    )
    out = joined.groupBy("id_negocio_cliente").agg(
        as_double(F.sum("receita")).alias("receita"),
        F.count_distinct("id_pedido").alias("pedidos"),
        F.min("data").alias("primeira_data"),
        F.max("data").alias("ultima_data"),
    )
    return out.select(
        "id_negocio_cliente",
        "receita",
        "pedidos",
        (F.col("receita") / F.col("pedidos")).alias("ticket_medio"),
        "primeira_data",
        "ultima_data",
    )


def approx_price_quantiles_by_category(star: Star, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile price per category.

    ``percentile_approx`` keeps a mergeable quantile summary per task; the
    rank error is at most ``linhas / accuracy``.
    """
    p = F.col("preco")
    valued = _keyed(star[FACT], "id_produto").where(p.isNotNull() & ~F.isnan(p))
    joined = valued.select("id_produto", "preco").join(_dim(star, PRODUCT, "id_produto", "categoria_produto"), "id_produto")
    q = F.percentile_approx("preco", [0.5, 0.9, 0.99], accuracy)
    out = joined.groupBy("categoria_produto").agg(F.count(F.lit(1)).alias("linhas"), q.alias("q"))
    return out.select(
        "categoria_produto",
        "linhas",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def measure_drift_by_month(star: Star) -> DataFrame:
    """Monthly price statistics of the fact and the mean's change against the previous month present.

    Rows only need a date key; the per-month statistics come from one
    aggregation with partial aggregates.  The comparison with the previous
    month runs on the monthly result, one row per calendar month, so its
    ordered window is bounded by the calendar, not by sales.
    """
    fact = _keyed(star[FACT], "id_tempo").select("id_tempo", F.col("preco").cast("double").alias("p"))
    monthly = (
        fact.join(_dim(star, DATE, "id_tempo", "ano", "mes"), "id_tempo")
        .groupBy("ano", "mes")
        .agg(
            F.count("p").alias("count"),
            F.avg("p").alias("mean"),
            F.stddev_samp("p").alias("stddev"),
            F.min("p").alias("min"),
            F.max("p").alias("max"),
        )
    )
    prev = F.lag("mean").over(Window.orderBy("ano", "mes"))
    return monthly.select(
        "ano", "mes", "count", "mean", "stddev", "min", "max", ratio(F.col("mean") - prev, prev, 100.0).alias("mean_change_pct")
    )


def seller_delivery_footprint(star: Star) -> DataFrame:
    """Per seller state: revenue, revenue delivered within the state, and the share sent elsewhere.

    A line counts as within the state when the customer's state equals the
    seller's (null states never match).  Rows need both the seller and the
    customer key.
    """
    pre = (
        _keyed(star[FACT], "id_vendedor", "id_cliente")
        .groupBy("id_vendedor", "id_cliente")
        .agg(money_sum("preco").alias("receita"), F.count(F.lit(1)).alias("linhas"))
    )
    joined = pre.join(_dim(star, SELLER, "id_vendedor", "estado_vendedor"), "id_vendedor").join(
        _dim(star, CUSTOMER, "id_cliente", "estado_cliente"), "id_cliente"
    )
    local = F.col("estado_vendedor") == F.col("estado_cliente")
    out = joined.groupBy("estado_vendedor").agg(
        as_double(F.sum("receita")).alias("receita"),
        as_double(F.coalesce(F.sum(F.when(local, F.col("receita"))), F.lit(0).cast("decimal(38,6)"))).alias("receita_no_estado"),
        F.sum("linhas").cast("bigint").alias("linhas"),
    )
    return out.select(
        "estado_vendedor",
        "receita",
        "receita_no_estado",
        ratio(F.col("receita") - F.col("receita_no_estado"), F.col("receita"), 100.0).alias("fora_do_estado_pct"),
        "linhas",
    )
