"""Generic dimension builder.

A dimension is declared by its name, key column, grain and a function that
produces its descriptive rows from the sources and the dimensions built before
it.  The builder deduplicates the rows (nulls equal), then appends a stable
surrogate key computed from the grain (:mod:`starloom.functions.keys`), so the
key is the last column.  Declarations name their dependencies, so any number
of dimensions can be registered and are built in dependency order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.functions.keys import surrogate_key

RowsBuilder = Callable[[object, Mapping[str, DataFrame]], DataFrame]


@dataclass(frozen=True)
class DimensionSpec:
    """Declaration of one dimension.

    ``grain`` lists the columns whose values identify a row; the key is
    computed from them.  ``rows(sources, built)`` returns the descriptive
    columns in output order.  ``deduplicate`` is False when ``rows`` already
    yields one row per grain (for example an aggregate per grain).
    """

    name: str
    key: str
    grain: tuple[str, ...]
    rows: RowsBuilder
    depends_on: tuple[str, ...] = ()
    deduplicate: bool = True


def build_dimension(rows: DataFrame, grain: Sequence[str], key: str, deduplicate: bool = True) -> DataFrame:
    """Distinct ``rows`` with a surrogate key over ``grain`` as the last column."""
    out = rows.distinct() if deduplicate else rows
    return out.withColumn(key, surrogate_key(*grain))


def dependency_order(specs: Sequence[DimensionSpec]) -> list[DimensionSpec]:
    """Specs sorted so that every dimension follows those it depends on.

    Ties keep declaration order.  Unknown dependencies and cycles are errors.
    """
    by_name = {s.name: s for s in specs}
    for s in specs:
        for d in s.depends_on:
            if d not in by_name:
                raise ValueError(f"{s.name} depends on undeclared dimension {d}")
    ordered: list[DimensionSpec] = []
    done: set[str] = set()
    pending = list(specs)
    while pending:
        ready = [s for s in pending if all(d in done for d in s.depends_on)]
        if not ready:
            raise ValueError("dimension dependencies form a cycle: " + ", ".join(s.name for s in pending))
        first = ready[0]
        ordered.append(first)
        done.add(first.name)
        pending.remove(first)
    return ordered


def build_dimensions(specs: Sequence[DimensionSpec], sources: object) -> dict[str, DataFrame]:
    """Build every declared dimension, in dependency order, into a name -> table map."""
    built: dict[str, DataFrame] = {}
    for spec in dependency_order(specs):
        rows = spec.rows(sources, built)
        built[spec.name] = build_dimension(rows, spec.grain, spec.key, spec.deduplicate)
    return built
