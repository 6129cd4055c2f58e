"""Reading landed batches as a stream, and running a stream until drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.tables import schema_of


def landed_stream(spark: SparkSession, path: str, table: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed Parquet files of ``table`` under ``path`` as a stream, oldest files first.

    The declared schema (with ``loaded_at``) is applied; ``files_per_trigger``
    sets the micro-batch size.
    """
    return (
        spark.readStream.schema(schema_of(table, with_landing=True))
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {failure}")
