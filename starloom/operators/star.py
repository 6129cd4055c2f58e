"""A star schema from declarations alone: dimensions, one fact, checks and measures.

The fact joins lines with the headers they belong to, such as items with their
orders.  Each side looks up its own dimension keys, so keys that depend on the
header are found once per header, and the lines cross the network for it once.
Headers without lines and lines without a header are left out; equal lines stay.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.keys import surrogate_key
from starloom.operators.dimension import DimensionSpec, build_dimensions
from starloom.operators.profile import summary_table
from starloom.operators.quality import Check, check_report, enforce, not_null, unique
from starloom.operators.versions import union_of
from starloom.sources.sinks import table_path, write_json_lines, write_tables

Sources = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Lookup:
    """How a side of the fact finds the key of a dimension.

    ``column`` is matched with the dimension's column ``match``, which should
    hold no value twice.  Without ``match``, ``column`` is the dimension's whole
    grain and the key is computed from it, without a join.  A value that is not
    found gives a null key, or drops the row if the lookup is ``required``.
    """

    dimension: str
    column: str
    match: str | None = None
    required: bool = False


@dataclass(frozen=True)
class Side:
    """Rows of the fact's headers or lines, with the column ``on`` that joins the two."""

    rows: Callable[[Sources], DataFrame]
    on: str
    lookups: tuple[Lookup, ...] = ()


@dataclass(frozen=True)
class StarSpec:
    """Declaration of a star.

    ``sources`` gives the schema of each source table, of the columns that are
    used.  ``columns`` are the fact's columns beside its keys.  ``checks`` come
    after those of the dimension keys, which every star has.
    """

    sources: Mapping[str, str]
    dimensions: tuple[DimensionSpec, ...]
    fact: str
    headers: Side
    lines: Side
    columns: tuple[str, ...]
    measures: tuple[str, ...]
    checks: tuple[Check, ...] = ()

    @property
    def fact_keys(self) -> list[str]:
        keys = {d.name: d.key for d in self.dimensions}
        return [keys[look.dimension] for look in (*self.lines.lookups, *self.headers.lookups)]

    @property
    def all_checks(self) -> list[Check]:
        return [c(d.name, d.key) for d in self.dimensions for c in (not_null, unique)] + list(self.checks)


def read_sources(spark: SparkSession, spec: StarSpec, folder: str) -> dict[str, DataFrame]:
    """The declared tables from ``<folder>/<name>.parquet``."""
    return {n: spark.read.schema(ddl).parquet(table_path(folder, f"{n}.parquet")) for n, ddl in spec.sources.items()}


def _with_keys(side: Side, sources: Sources, dims: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    out = side.rows(sources)
    for look in side.lookups:
        key = keys[look.dimension]
        if look.match is None:
            out = out.withColumn(key, F.when(F.col(look.column).isNotNull(), surrogate_key(look.column)))
            out = out.where(F.col(key).isNotNull()) if look.required else out
        else:
            found = dims[look.dimension].select(F.col(look.match).alias("__match"), key)
            out = out.join(found, F.col(look.column) == F.col("__match"), "inner" if look.required else "left").drop("__match")
    return out


def build_declared_star(spec: StarSpec, sources: Sources) -> dict[str, DataFrame]:
    """The dimensions and the fact of ``spec``, by name."""
    dims = build_dimensions(spec.dimensions, sources)
    keys = {d.name: d.key for d in spec.dimensions}
    lines, headers = (_with_keys(side, sources, dims, keys) for side in (spec.lines, spec.headers))
    headers = headers.withColumnRenamed(spec.headers.on, "__header")
    fact = lines.join(headers, F.col(spec.lines.on) == F.col("__header"))
    return {**dims, spec.fact: fact.select(*spec.fact_keys, *spec.columns)}


def publish_declared_star(spec: StarSpec, sources: Sources, output_path: str, profile_path: str) -> DataFrame:
    """Build the star, check it, and only then write the profile of its measures and all tables.

    Returns per table ``table_name``, ``row_count`` and ``chaves_nulas``, the
    null keys in the fact.  A failed check raises
    :class:`~starloom.operators.quality.QualityGateError` before anything is written.
    """
    star = {n: df.persist(StorageLevel.MEMORY_AND_DISK) for n, df in build_declared_star(spec, sources).items()}
    try:
        enforce(check_report(star, spec.all_checks).collect())
        write_json_lines(summary_table(star[spec.fact], spec.measures), table_path(profile_path, f"{spec.fact}_profile"))
        written = write_tables(star, output_path)
    finally:
        for df in star.values():
            df.unpersist()
    spark = star[spec.fact].sparkSession
    counts = []
    for name, path in written.items():
        nulls = [F.count_if(F.col(k).isNull()) for k in spec.fact_keys] if name == spec.fact else []
        total = sum(nulls, F.lit(0)).cast("bigint")
        row = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"), total.alias("chaves_nulas"))
        counts.append(row.select(F.lit(name).alias("table_name"), "row_count", "chaves_nulas"))
    return union_of(*counts)
