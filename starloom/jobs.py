"""Runnable jobs: each takes a SparkSession and a folder of source tables.

The folder holds the seven sources as ``<name>.parquet`` (see
:mod:`starloom.sources.tables`).  Every job returns a lazy DataFrame over the
whole tables, except those that write (they say so), which run their writes
and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.geo_trim import trim_outliers
from starloom.operators.star import publish_declared_star, read_sources
from starloom.plans import analytics as A
from starloom.plans import audits as Q
from starloom.plans import buyers as B
from starloom.plans import cities as CT
from starloom.plans import customers as C
from starloom.plans import gate as G
from starloom.plans import history as H
from starloom.plans import incremental as I
from starloom.plans import learning as L
from starloom.plans import live_star as LS
from starloom.plans import load_profiles as LP
from starloom.plans import nearby as N
from starloom.plans import order_feed as OF
from starloom.plans import orders as O
from starloom.plans import pipeline as P
from starloom.plans import quarantine as QL
from starloom.plans.cube import sales_cube as sales_cube_of
from starloom.plans.forecast import category_revenue_forecast as forecast
from starloom.plans.retail import (
    CUSTOMER,
    DATE,
    FACT,
    GEO,
    PRODUCT,
    RETAIL_DIMENSIONS,
    SELLER,
    build_fact,
    build_retail_dimensions,
)
from starloom.plans.wholesale import WHOLESALE
from starloom.session import scratch_path
from starloom.sources.tables import RetailSources, load_parquet_sources


def sources(spark: SparkSession, source_dir: str) -> RetailSources:
    """The seven source tables of the folder, read with their declared schemas."""
    return load_parquet_sources(spark, source_dir)


def _exact(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The star with the exact customer lookup."""
    return A.exact_star(sources(spark, source_dir))


def _default(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The star with the source system's customer lookup."""
    return A.default_star(sources(spark, source_dir))


# Dimensions and facts


def dim_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dim_Geolocalizacao: mean point per postal prefix, with its key."""
    return build_retail_dimensions(sources(spark, source_dir))[GEO]


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dim_Cliente: distinct person-and-address rows with their geography key."""
    return build_retail_dimensions(sources(spark, source_dir))[CUSTOMER]


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dim_Produto: product, English category label and photo count."""
    return build_retail_dimensions(sources(spark, source_dir))[PRODUCT]


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dim_Vendedor: distinct seller-and-address rows with their geography key."""
    return build_retail_dimensions(sources(spark, source_dir))[SELLER]


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dim_Tempo: one row per purchase day with calendar attributes."""
    return build_retail_dimensions(sources(spark, source_dir))[DATE]


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fato_Vendas with the source system's customer lookup (person only, fan-out kept)."""
    src = sources(spark, source_dir)
    return build_fact(src, build_retail_dimensions(src), "person")


def fact_sales_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fato_Vendas with the exact customer lookup (the order's own customer record)."""
    src = sources(spark, source_dir)
    return build_fact(src, build_retail_dimensions(src), "exact")


# Star analytics


def revenue_by_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines per category label and year: the star's flagship question."""
    return A.revenue_by_category_year(_exact(spark, source_dir))


def revenue_by_category_year_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flagship question on the default-lookup fact, fan-out included."""
    return A.revenue_by_category_year(_default(spark, source_dir))


def fanout_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much the default customer lookup inflates lines and revenue against the exact one."""
    src = sources(spark, source_dir)
    dims = build_retail_dimensions(src)
    return A.fanout_inflation(build_fact(src, dims, "person"), build_fact(src, dims, "exact"))


def revenue_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, freight, distinct orders and lines per customer state and month."""
    return A.revenue_by_state_month(_exact(spark, source_dir))


def top_sellers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten sellers with the highest revenue."""
    return A.top_sellers_by_revenue(_exact(spark, source_dir))


def seller_customer_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines from each seller state to each customer state."""
    return A.seller_customer_state_flows(_exact(spark, source_dir))


def average_ticket_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and revenue per order for each weekday."""
    return A.average_ticket_by_weekday(_exact(spark, source_dir))


def orders_by_quarter_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders and lines per year, quarter and stored status."""
    return A.orders_by_quarter_status(_exact(spark, source_dir))


def daily_revenue_rolling_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per day and over the trailing seven calendar days."""
    return A.daily_revenue_rolling_7d(_exact(spark, source_dir))


def monthly_revenue_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue against the calendar month before."""
    return A.monthly_revenue_growth(_exact(spark, source_dir))


def category_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of revenue within its customer state."""
    return A.category_share_by_state(_exact(spark, source_dir))


def seller_customer_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and largest seller-to-customer distance of sold lines per customer state."""
    return A.seller_customer_distance(_exact(spark, source_dir))


def freight_ratio_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight relative to price per category."""
    return A.freight_ratio_by_category(_exact(spark, source_dir))


def seller_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each seller's first and last sale day, active days and orders."""
    return A.seller_activity_span(_exact(spark, source_dir))


def category_pairs_in_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of categories bought in the same order, with the orders holding both."""
    return A.category_pairs_in_orders(_exact(spark, source_dir))


def price_bands_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per category and fixed price band."""
    return A.price_bands_by_category(_exact(spark, source_dir))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's spend, orders, spend per order and first and last day."""
    return A.customer_lifetime_value(_exact(spark, source_dir))


def approx_price_quantiles_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile price per category, within a rank error."""
    return A.approx_price_quantiles_by_category(_exact(spark, source_dir))


# Quality gate and profile


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 13-check report of the star's gate (product integrity only).

    The report itself never fails; :func:`starloom.operators.quality.enforce`
    (run by the pipeline) raises at its first failed check.
    """
    return G.star_gate_report(_default(spark, source_dir))


def quality_gate_all_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gate report with integrity checked for all four fact keys (16 checks)."""
    return G.star_gate_report(_default(spark, source_dir), all_foreign_keys=True)


def profile_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of price and freight on the fact."""
    return G.measure_profile(_default(spark, source_dir)[FACT])


def measure_drift_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly price statistics and the mean's change against the previous month present."""
    return A.measure_drift_by_month(_default(spark, source_dir))


# Source audits


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls in every column of every source."""
    return Q.null_counts(sources(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus rows per implied key of each source."""
    return Q.key_uniqueness(sources(spark, source_dir))


def check_referential_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose reference is null or finds no parent, per source reference."""
    return Q.dangling_references(sources(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order statuses outside the accepted list, with their row counts."""
    return Q.unaccepted_statuses(sources(spark, source_dir))


def check_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative prices and freight values of purchase lines."""
    return Q.negative_measures(sources(spark, source_dir))


def raw_source_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The gate's check kinds over the raw sources, reported without failing."""
    return Q.raw_source_checks(sources(spark, source_dir))


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows repeated verbatim in each source."""
    return Q.duplicate_rows(sources(spark, source_dir))


def status_value_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored status spelling and the accepted value it means once cleaned."""
    return Q.status_values(sources(spark, source_dir))


def untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Local categories without an English name, which end up labelled N/A."""
    return Q.untranslated_categories(sources(spark, source_dir))


def product_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids recorded with conflicting attributes."""
    return Q.product_conflicts(sources(spark, source_dir))


def geo_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and seller records whose postal prefix is missing or unknown."""
    return Q.geo_coverage_gaps(sources(spark, source_dir))


def multi_address_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons recorded with more than one address."""
    return Q.multi_address_customers(sources(spark, source_dir))


def orphan_purchase_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase lines whose order is unknown, which the fact drops."""
    return Q.orphan_purchase_lines(sources(spark, source_dir))


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late order rows land after their purchase, per purchase month."""
    return Q.late_arrivals(sources(spark, source_dir))


def distinct_buyers_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buying persons and orders per purchase year, exactly."""
    return Q.distinct_buyers_by_year(sources(spark, source_dir))


def repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Persons with two or more orders, with first and last purchase time."""
    return Q.repeat_buyers(sources(spark, source_dir))


def first_purchase_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention of the persons who first bought in each month."""
    return Q.first_purchase_cohorts(sources(spark, source_dir))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders by number of distinct lines."""
    return Q.basket_size_distribution(sources(spark, source_dir))


def category_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Display labels of the English category names."""
    return Q.category_labels(sources(spark, source_dir))


def approx_distinct_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buying persons per month, estimated with an HLL sketch."""
    return Q.approx_distinct_buyers_by_month(sources(spark, source_dir))


def approx_unique_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct order-line keys, to decide whether an exact check is needed."""
    return Q.approx_unique_key_check(sources(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products holding over one percent of all lines, with approximate counts."""
    return Q.approx_top_products(sources(spark, source_dir))


# Publishing


def star_schema_refresh(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Full refresh: build, gate, profile and publish the six star tables.

    Tables and profile go under ``output_path`` (by default a new folder in
    the session's shared checkpoint folder).  When the gate fails, nothing is
    written and ``QualityGateError`` names the first failed check.
    """
    out = output_path or scratch_path(spark, "star")
    return P.refresh_star(sources(spark, source_dir), f"{out}/tables", f"{out}/profile")


def refresh_star_normalized(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Full refresh after cleaning order statuses and dropping lines of unknown products (writes)."""
    out = output_path or scratch_path(spark, "star")
    return P.refresh_star(P.normalized(sources(spark, source_dir)), f"{out}/tables", f"{out}/profile")


def star_tables_write_readback(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Publish the six tables (overwriting), read each back and compare (writes)."""
    out = output_path or scratch_path(spark, "published")
    return P.publish_and_read_back(sources(spark, source_dir), out)


def profile_report_json(spark: SparkSession, source_dir: str, profile_path: str | None = None) -> DataFrame:
    """Write the measure profile as JSON Lines and read it back (writes)."""
    out = profile_path or scratch_path(spark, "profile")
    return P.write_profile_report(sources(spark, source_dir), out)


def build_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and distinct keys of every registered dimension, built geography first."""
    return P.dimension_summary(build_retail_dimensions(sources(spark, source_dir)))


# Incremental dimensions

DEFAULT_DATE_CUTOFF = "2023-07-01 00:00:00"


def dim_date_incremental_merge(spark: SparkSession, source_dir: str, cutoff: str = DEFAULT_DATE_CUTOFF) -> DataFrame:
    """Dim_Tempo from orders landed by ``cutoff``, extended with later days; old keys kept."""
    return I.date_dimension_merged_at(sources(spark, source_dir), cutoff)


def dim_customer_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of each person's delivery address."""
    return I.customer_history(sources(spark, source_dir))


# Geography and learning


def geo_center_outlier_trim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Robust centre per postal prefix, dropping points over 50 km from the mean until stable."""
    return trim_outliers(sources(spark, source_dir).geo_points)


def freight_value_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out error of a freight model against predicting the mean freight."""
    return L.freight_value_regression(sources(spark, source_dir))


def order_cancellation_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out AUC and accuracy of a model flagging orders that end canceled or unavailable."""
    return L.order_cancellation_classifier(sources(spark, source_dir))


def purchase_lines_quarantine(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Split purchase lines into an accepted and a quarantine table (writes); all lines with reasons."""
    out = output_path or scratch_path(spark, "quarantine")
    return QL.quarantine_lines(sources(spark, source_dir), f"{out}/accepted", f"{out}/quarantine")


def seller_delivery_footprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per seller state, revenue delivered inside the state and the share shipped to other states."""
    return A.seller_delivery_footprint(_exact(spark, source_dir))


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order: person, day, current status, basket size and totals."""
    return O.fact_orders(sources(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales totals and all subtotals by year, product category and customer state (stages a table)."""
    return sales_cube_of(_exact(spark, source_dir))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every person's scores for recency, frequency and spend (stages a table)."""
    return C.customer_rfm_scores(_exact(spark, source_dir))


def star_incremental_load(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """The star published year by year of landing (writes): rows of each table after each load."""
    return LS.yearly_loads(sources(spark, source_dir), output_path or scratch_path(spark, "live-star"))


def refresh_star_added_dimension(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Full refresh of the cleaned sources with order statuses as a sixth dimension (writes); keys of each table."""
    out = output_path or scratch_path(spark, "star")
    dimensions = (*RETAIL_DIMENSIONS, P.STATUS_DIMENSION)
    P.refresh_star(P.normalized(sources(spark, source_dir)), f"{out}/tables", f"{out}/profile", dimensions=dimensions)
    return P.published_keys(spark, f"{out}/tables", dimensions)


def category_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's weekly revenue, forecast four weeks ahead and tested on the last four (stages a table)."""
    return forecast(_exact(spark, source_dir))


def measure_drift_between_loads(spark: SparkSession, source_dir: str, profile_path: str | None = None) -> DataFrame:
    """How far each monthly load's prices and freights lie from the load before (writes the loads' profiles)."""
    return LP.measure_drift_between_loads(sources(spark, source_dir), profile_path or scratch_path(spark, "load-profiles"))


def fact_sales_point_in_time(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """The sales fact with each person's address at the time of purchase (writes it and the customer history)."""
    return H.publish_history(sources(spark, source_dir), output_path or scratch_path(spark, "history"))


def sellers_near_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sellers within 50 km of every postal prefix with customers."""
    return N.sellers_near_customers(build_retail_dimensions(sources(spark, source_dir)))


def distinct_buyers_any_period(spark: SparkSession, source_dir: str, summary_path: str | None = None) -> DataFrame:
    """Estimated distinct buyers of the week, month and year up to each day (writes the summaries it reads them from)."""
    return B.distinct_buyers_any_period(sources(spark, source_dir), summary_path or scratch_path(spark, "buyers"))


def city_spelling_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spelling of every city with the one to use instead (stages tables)."""
    return CT.city_spelling_merge(sources(spark, source_dir))


def star_from_declarations(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """The star of a wholesaler's orders, from declarations alone (writes): rows and null keys of each table."""
    out = output_path or scratch_path(spark, "wholesale")
    return publish_declared_star(WHOLESALE, read_sources(spark, WHOLESALE, source_dir), f"{out}/tables", f"{out}/profile")


def order_change_feed(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """The orders that each monthly load adds or changes (writes the order fact, the feed and what they need)."""
    return OF.monthly_feed(sources(spark, source_dir), output_path or scratch_path(spark, "order-feed"))
