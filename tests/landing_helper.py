"""Writes source rows as landed batch folders (``batch=<n>``), oldest first."""

from __future__ import annotations

from pyspark.sql import functions as F


def land(df, path: str, cuts: list, first_batch: int = 1) -> list[int]:
    """Split ``df`` at the landing times in ``cuts`` and write each part as its own batch."""
    bounds = [None, *cuts, None]
    written = []
    for i in range(len(bounds) - 1):
        part = df
        if bounds[i] is not None:
            part = part.where(F.col("loaded_at") > F.lit(bounds[i]).cast("timestamp_ntz"))
        if bounds[i + 1] is not None:
            part = part.where(F.col("loaded_at") <= F.lit(bounds[i + 1]).cast("timestamp_ntz"))
        b = first_batch + i
        part.orderBy("loaded_at").coalesce(1).write.mode("overwrite").parquet(f"{path}/batch={b}")
        written.append(b)
    return written


def cut_points(df, parts: int) -> list:
    """Landing times splitting ``df`` into ``parts`` ranges of about equal row counts."""
    qs = [i / parts for i in range(1, parts)]
    rows = df.select("loaded_at").orderBy("loaded_at").collect()
    return [rows[int(q * len(rows))].loaded_at for q in qs]
