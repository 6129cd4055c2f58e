"""One spelling for each city across customers, sellers and geography."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.versions import union_of
from starloom.sources.sinks import staged
from starloom.sources.tables import RetailSources
from starloom.workers import ship_by_value

ship_by_value(__name__)


def clean_name(name: str) -> str:
    """Composed characters, single spaces, none at the ends."""
    return " ".join(unicodedata.normalize("NFC", name).split())


def fold_name(name: str) -> str:
    """Lower case without accents."""
    return "".join(c for c in unicodedata.normalize("NFD", name.lower()) if not unicodedata.category(c).startswith("M"))


def with_folded_names(spellings: DataFrame) -> DataFrame:
    """Adds ``limpa`` and ``dobrada`` to a table of distinct spellings; Spark has no Unicode normal forms of its own."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["limpa"] = batch["cidade"].map(clean_name)
            batch["dobrada"] = batch["limpa"].map(fold_name)
            yield batch

    return spellings.mapInPandas(run, "cidade string, limpa string, dobrada string")


def one_edit_apart(places: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of places in one state and postal prefix whose names differ by one character more, less or other.

    ``places`` has ``place``, ``estado``, ``prefixo`` and ``dobrada``.  Such names share a form with at
    most one character left out, so they meet in an equality join on it.
    """
    name, size = F.col("dobrada"), F.char_length("dobrada")
    shorter = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, size)))
    forms = F.array_distinct(F.concat(F.array(name), F.when(size > 0, shorter).otherwise(F.array().cast("array<string>"))))
    # a null state is one state
    key = F.struct(F.coalesce("estado", F.lit("")).alias("estado"), F.col("estado").isNull().alias("none"), "prefixo", "form")
    keyed = places.withColumn("form", F.explode(forms)).select("place", "dobrada", key.alias("key"))
    other = keyed.select(F.col("place").alias("b"), F.col("dobrada").alias("name_b"), "key")
    near = keyed.withColumnRenamed("place", "a").join(other, "key").where("a < b")
    return near.where(F.levenshtein("dobrada", "name_b") == 1).select("a", "b").distinct()


def joined_places(links: DataFrame) -> DataFrame:
    """``place, city``: the smallest place that links lead to, for every linked place.

    Each step hands the smallest name known one link further and is written
    down; there are as many as the longest chain of misspellings has links.
    """
    both = staged(links.union(links.select("b", "a")), "city-links")
    known = staged(both.groupBy(F.col("a").alias("place")).agg(F.min(F.least("a", "b")).alias("city")), "cities")
    while True:
        heard = both.join(known, F.col("b") == F.col("place")).groupBy("a").agg(F.min("city").alias("heard"))
        step = known.join(heard, F.col("a") == F.col("place"))
        known = staged(step.select("place", F.least("city", "heard").alias("city"), (F.col("heard") < F.col("city")).alias("moved")), "cities")
        if known.where("moved").isEmpty():
            return known.select("place", "city")
        known = known.drop("moved")


def _place() -> Column:
    """State and folded name in one text; a null state has no equals sign."""
    return F.concat(F.coalesce(F.concat(F.lit("="), F.col("estado")), F.lit("")), F.lit("\n"), F.col("dobrada"))


def city_spelling_merge(src: RetailSources) -> DataFrame:
    """Per state and city as stored the rows that have it and the one spelling to use.

    Spellings that differ in case, accents or white space are one place.  Places
    of one state one edit apart are one city if some postal prefix occurs with both; near-equal
    names alone never are.  The most frequent cleaned spelling wins, then the first by code points.
    """
    rows = union_of(
        src.shoppers.selectExpr("customer_zip_code_prefix prefixo", "customer_city cidade", "customer_state estado"),
        src.merchants.selectExpr("seller_zip_code_prefix", "seller_city", "seller_state").toDF("prefixo", "cidade", "estado"),
        src.geo_points.selectExpr("geolocation_zip_code_prefix", "geolocation_city", "geolocation_state").toDF("prefixo", "cidade", "estado"),
    )
    counted = staged(rows.where("cidade is not null").groupBy("prefixo", "cidade", "estado").agg(F.count(F.lit(1)).alias("linhas")), "city-rows")
    names = staged(with_folded_names(counted.select("cidade").distinct()), "city-names")
    named = counted.join(names, "cidade").withColumn("place", _place())
    cities = joined_places(one_edit_apart(named.where("prefixo is not null").select("place", "estado", "prefixo", "dobrada").distinct()))
    whole = named.join(cities, "place", "left").withColumn("city", F.coalesce("city", "place"))
    spelled = whole.groupBy("city", "limpa").agg(F.sum("linhas").alias("n"))
    best = spelled.groupBy("city").agg(F.min_by("limpa", F.struct(-F.col("n"), "limpa")).alias("cidade_unica"))
    stored = whole.groupBy("city", "estado", "cidade").agg(F.sum("linhas").alias("linhas"))
    return stored.join(best, "city").select("estado", "cidade", "linhas", "cidade_unica")
