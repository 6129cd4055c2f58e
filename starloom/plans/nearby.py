"""Sellers within reach of each customer postal prefix."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.geo import EARTH_RADIUS_KM, haversine_km
from starloom.plans.analytics import Star
from starloom.plans.retail import CUSTOMER, GEO, SELLER


def _cell(lat: str, lng: str, km: float) -> tuple[Column, ...]:
    """The cube of side ``km`` that holds a point of the sphere.

    In space there is neither a date line nor a pole: points within ``km`` of
    each other along the ground lie in the same cube or in neighbouring ones.
    """
    y, x = F.radians(lat), F.radians(lng)
    place = (F.cos(y) * F.cos(x), F.cos(y) * F.sin(x), F.sin(y))
    return tuple(F.floor(c * (EARTH_RADIUS_KM / km)) for c in place)


def pairs_within(left: DataFrame, right: DataFrame, km: float) -> DataFrame:
    """All pairs of points at most ``km`` apart, with ``distancia_km``.

    ``left`` has ``lat`` and ``lng``, ``right`` has ``to_lat`` and ``to_lng``.  The
    right points are repeated for the 27 cubes around them, so the join is an equality.
    """
    around = F.explode(F.array(*(F.struct(*(F.lit(d).alias(n) for d, n in zip(step, "xyz"))) for step in product((-1, 0, 1), repeat=3))))
    near = right.withColumn("cube", F.struct(*(c.alias(n) for c, n in zip(_cell("to_lat", "to_lng", km), "xyz")))).withColumn("step", around)
    near = near.withColumn("cube", F.struct(*((F.col(f"cube.{n}") + F.col(f"step.{n}")).alias(n) for n in "xyz"))).drop("step")
    placed = left.withColumn("cube", F.struct(*(c.alias(n) for c, n in zip(_cell("lat", "lng", km), "xyz"))))
    distance = haversine_km(F.col("lat"), F.col("lng"), F.col("to_lat"), F.col("to_lng"))
    return placed.join(near, "cube").withColumn("distancia_km", distance).where(F.col("distancia_km") <= km).drop("cube")


def sellers_near_customers(star: Star, km: float = 50.0) -> DataFrame:
    """Per postal prefix with customers the sellers at most ``km`` away, nearest point, and the persons there.

    Distances are computed once per pair of prefixes, not per pair of seller and person.
    """
    points = star[GEO].where("latitude is not null and longitude is not null").select(
        "id_geolocalizacao", F.col("geolocation_zip_code_prefix").alias("cep"), F.col("latitude").alias("lat"), F.col("longitude").alias("lng")
    )
    persons = star[CUSTOMER].groupBy("id_geolocalizacao").agg(F.count_distinct("id_negocio_cliente").alias("pessoas"))
    sellers = star[SELLER].select("id_geolocalizacao", "id_negocio_vendedor").distinct()
    places = points.join(sellers.select("id_geolocalizacao").distinct(), "id_geolocalizacao").select(
        F.col("id_geolocalizacao").alias("place"), F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng")
    )
    near = pairs_within(points.join(persons, "id_geolocalizacao"), places, km)
    return (
        near.join(sellers.withColumnRenamed("id_geolocalizacao", "place"), "place")
        .groupBy("cep", "id_negocio_vendedor")
        .agg(F.min("distancia_km").alias("distancia_km"), F.max("pessoas").alias("pessoas"))
    )
