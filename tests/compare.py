"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

SOURCE_TABLES = ("shoppers", "merchants", "products", "purchases", "purchase_lines", "category_names", "geo_points")
WHOLESALE_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "nation", "region")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    wholesale = [t for t in WHOLESALE_TABLES if os.path.exists(f"{folder}/{t}.parquet")]
    for t in (*SOURCE_TABLES, *wholesale):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _hashable(v):
    if isinstance(v, (list, tuple)):
        return tuple(_hashable(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else round(v, 3)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def same_rows(spark_df, sql: str, folder: str, rel: float | None = None) -> tuple[bool, str]:
    """Compare as multisets; floats exactly unless ``rel`` gives a tolerance."""
    cols, expected = duckdb_rows(sql, folder)
    if list(spark_df.columns) != cols:
        return False, f"columns differ: spark {spark_df.columns} vs sql {cols}"
    got = [_hashable(r) for r in spark_df.collect()]
    expected = [_hashable(r) for r in expected]
    if rel is None:
        a, b = Counter(got), Counter(expected)
        if a == b:
            return True, f"{len(got)} rows"
        return False, (
            f"spark {len(got)} rows, sql {len(expected)} rows; "
            f"only spark {list((a - b).elements())[:5]}; only sql {list((b - a).elements())[:5]}"
        )
    if len(got) != len(expected):
        return False, f"spark {len(got)} rows, sql {len(expected)} rows"
    for x, y in zip(sorted(got, key=_sort_key), sorted(expected, key=_sort_key)):
        if not all(_close(u, v, rel) for u, v in zip(x, y)):
            return False, f"first difference: spark {x} vs sql {y}"
    return True, f"{len(got)} rows"
