"""Intermediate tables in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table and reads it back.

    This cuts its lineage, survives lost executors, and lets the planner see
    the real size when it chooses joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
