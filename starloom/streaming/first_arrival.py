"""Dropping re-sent and repeated purchase lines from the landed stream.

Each order line (order id, line number) passes once: the first row landed for
it.  A micro-batch is reduced to its first row per key; keys that earlier
batches have written are dropped, and the rest becomes partition ``batch=<n>``
of the output.  The output is thus also the memory of seen keys: it survives
restarts, and a replayed batch overwrites its own partition.

Every micro-batch scans the two key columns of the output.  The keys that it
shares with the batch are found first; they are no more than the batch holds,
and only they are compared with its rows.  Fewer, larger batches scan less.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.changelog import BATCH
from starloom.sources.tables import schema_of

LINE_KEY = ["order_id", "order_item_id"]


def _same_key(left: DataFrame, right: DataFrame) -> Column:
    """Equal line keys; a null part equals a null part."""
    order, item = (left[k].eqNullSafe(right[f"seen_{k}"]) for k in LINE_KEY)
    return order & item


def first_rows(lines: DataFrame) -> DataFrame:
    """The first-landed row of each order line."""
    first = lines.groupBy(*LINE_KEY).agg(F.min_by(F.struct(*lines.columns), "loaded_at").alias("first"))
    return first.select("first.*")


def _passed(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema(schema_of("purchase_lines", with_landing=True).add(BATCH, "long")).parquet(output_path)


def _written_before(spark: SparkSession, output_path: str, batch_id: int) -> DataFrame:
    """Keys of the lines that earlier batches passed on."""
    rows = _passed(spark, output_path).where(F.col(BATCH) < batch_id)
    return rows.select(*(F.col(k).alias(f"seen_{k}") for k in LINE_KEY))


def _pass_new(output_path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        first = first_rows(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            new = first
            if batch_id > 0:
                written = _written_before(batch.sparkSession, output_path, batch_id)
                seen = written.join(first.select(*LINE_KEY), _same_key(first, written), "left_semi")
                new = first.join(seen, _same_key(first, seen), "left_anti")
            (
                new.withColumn(BATCH, F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH)
                .parquet(output_path)
            )
        finally:
            first.unpersist()

    return run


def start_dedup(lines_stream: DataFrame, output_path: str, checkpoint_path: str) -> StreamingQuery:
    """Pass on the first arrivals among what has landed, then stop."""
    return (
        lines_stream.writeStream.foreachBatch(_pass_new(output_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def passed_lines(spark: SparkSession, output_path: str) -> DataFrame:
    """The lines passed on so far."""
    return _passed(spark, output_path).drop(BATCH)
