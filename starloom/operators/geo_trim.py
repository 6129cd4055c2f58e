"""Robust centre per postal prefix by repeated outlier trimming.

Per prefix, start from its points with both coordinates (repeats count).  A
step computes the mean of the kept points and drops every kept point farther
than ``radius_km`` from it; steps repeat until one drops nothing.  A step
that would drop every remaining point is not taken: the prefix stops before
it with its points unchanged.

The loop runs on Spark as a sequence of aggregations over all prefixes at
once.  Equal points of a prefix are folded into one weighted point first
(they are always kept or dropped together).  Each step joins points with the
per-prefix means, which are one row per prefix; the state is checkpointed to
the session's shared checkpoint folder every step, so the lineage stays one
step long and a lost executor recomputes at most one step.  The loop ends
when no prefix is still active; every active step drops at least one point,
so it ends after at most as many steps as the largest prefix has points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.geo import haversine_km
from starloom.session import checkpoint_root


def _means(points: DataFrame) -> DataFrame:
    kept = points.where("kept")
    return kept.groupBy("prefix").agg(
        (F.sum(F.col("lat") * F.col("n")) / F.sum("n")).alias("m_lat"),
        (F.sum(F.col("lng") * F.col("n")) / F.sum("n")).alias("m_lng"),
        F.sum("n").alias("kept_n"),
    )


def trim_outliers(
    geo_points: DataFrame,
    radius_km: float = 50.0,
    prefix_col: str = "geolocation_zip_code_prefix",
    lat_col: str = "geolocation_lat",
    lng_col: str = "geolocation_lng",
) -> DataFrame:
    """``prefix, latitude, longitude, pontos, descartados, passos`` per prefix with a point."""
    checkpoint_root(geo_points.sparkSession)
    points = (
        geo_points.where(F.col(prefix_col).isNotNull() & F.col(lat_col).isNotNull() & F.col(lng_col).isNotNull())
        .groupBy(
            F.col(prefix_col).alias("prefix"),
            F.col(lat_col).cast("double").alias("lat"),
            F.col(lng_col).cast("double").alias("lng"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("kept", F.lit(True))
    ).checkpoint()
    status = points.select("prefix").distinct().select("prefix", F.lit(True).alias("active"), F.lit(0).alias("passos"))
    status = status.checkpoint()

    while status.where("active").limit(1).count() > 0:
        active = status.where("active").select("prefix")
        live = points.join(active, "prefix", "left_semi")
        means = _means(live)
        flagged = live.join(means, "prefix").withColumn(
            "far", F.col("kept") & (haversine_km(F.col("lat"), F.col("lng"), F.col("m_lat"), F.col("m_lng")) > radius_km)
        )
        decision = (
            flagged.groupBy("prefix")
            .agg(F.sum(F.when(F.col("far"), F.col("n")).otherwise(0)).alias("far_n"), F.max("kept_n").alias("kept_n"))
            .select(
                "prefix",
                F.when(F.col("far_n") == 0, F.lit("done"))
                .when(F.col("far_n") >= F.col("kept_n"), F.lit("stop"))
                .otherwise(F.lit("drop"))
                .alias("decision"),
            )
        )
        dropping = decision.where(F.col("decision") == "drop").select("prefix", F.lit(True).alias("dropping"))
        updated_live = (
            flagged.join(dropping, "prefix", "left")
            .withColumn("kept", F.col("kept") & ~(F.coalesce(F.col("dropping"), F.lit(False)) & F.col("far")))
            .select("prefix", "lat", "lng", "n", "kept")
        )
        resting = points.join(active, "prefix", "left_anti")
        points = resting.unionByName(updated_live).checkpoint()
        status = (
            status.join(decision, "prefix", "left")
            .select(
                "prefix",
                F.when(F.col("decision").isNull(), F.col("active")).otherwise(F.col("decision") == "drop").alias("active"),
                (F.col("passos") + F.when(F.col("decision").isin("done", "drop"), 1).otherwise(0)).alias("passos"),
            )
            .checkpoint()
        )

    final = points.groupBy("prefix").agg(
        (F.sum(F.when(F.col("kept"), F.col("lat") * F.col("n"))) / F.sum(F.when(F.col("kept"), F.col("n")))).alias("latitude"),
        (F.sum(F.when(F.col("kept"), F.col("lng") * F.col("n"))) / F.sum(F.when(F.col("kept"), F.col("n")))).alias("longitude"),
        F.sum(F.when(F.col("kept"), F.col("n")).otherwise(0)).cast("bigint").alias("pontos"),
        F.sum(F.when(~F.col("kept"), F.col("n")).otherwise(0)).cast("bigint").alias("descartados"),
    )
    return final.join(status.select("prefix", F.col("passos").cast("int").alias("passos")), "prefix")
