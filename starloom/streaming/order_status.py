"""Orders currently in each status, from a stream of order snapshots.

Each micro-batch is reduced to the latest snapshot per order and written as
partition ``batch=<n>`` of the output, which a replayed batch overwrites.  The
current snapshot of an order is the latest over all partitions, so neither
replays, restarts nor the cut of the batches change the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.changelog import BATCH, latest_rows

SNAPSHOT_COLUMNS = ["order_id", "order_status", "loaded_at"]
SNAPSHOT_SCHEMA = "order_id string, order_status string, loaded_at timestamp_ntz"


def _keep_latest(output_path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        latest = latest_rows(batch.select(*SNAPSHOT_COLUMNS), ["order_id"], "loaded_at")
        (
            latest.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(output_path)
        )

    return run


def start_status_counts(snapshots: DataFrame, output_path: str, checkpoint_path: str) -> StreamingQuery:
    """Collect the latest snapshot per order from what has landed, then stop."""
    return (
        snapshots.writeStream.foreachBatch(_keep_latest(output_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def status_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Orders per current status, over all snapshots collected so far."""
    current = latest_rows(spark.read.schema(SNAPSHOT_SCHEMA).parquet(output_path), ["order_id"], "loaded_at")
    return current.groupBy("order_status").agg(F.count(F.lit(1)).alias("pedidos"))
