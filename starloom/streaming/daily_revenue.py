"""Daily revenue by purchase date from the landed line stream, with a lateness cut-off.

A line's purchase date is the day of its order's latest snapshot (static).
A line is on time when it lands at most ``late_days`` days after the end of
that day; the rule looks at the row alone, so the split never depends on
how landing was cut into micro-batches.

Every micro-batch (``foreachBatch``, checkpointed) writes the following under
the output folder, each keyed by the micro-batch id so that a replayed batch
overwrites its own output instead of adding to it:

* ``lines``: the batch's classified lines, partitioned by purchase month and
  batch;
* ``seen`` and ``marks``: the days the batch touched and the latest landing
  time seen so far (small);
* ``closed``: the totals of every day that is past its cut-off and was not
  emitted before.  Each day is emitted once; its on-time figures are final
  then, and lines of it that land later are late.  Only the closing days'
  month partitions are read to total them.

:func:`daily_totals` gives the totals of every day over all landed lines,
:func:`closed_days` the totals as they were emitted when each day closed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.calendar import purchase_date
from starloom.operators.changelog import latest_rows
from starloom.plans.measures import MONEY, as_double, money
from starloom.sources.tables import RetailSources

LINES_SCHEMA = "data date, price double, on_time boolean, loaded_at timestamp_ntz, month date, batch long"
MARKS_SCHEMA = "landed_until timestamp_ntz, batch long"
SEEN_SCHEMA = "data date, batch long"
CLOSED_SCHEMA = "data date, receita double, linhas bigint, linhas_atrasadas bigint, batch long"


def order_days(src: RetailSources) -> DataFrame:
    """Purchase day of each order's latest snapshot (orders without a time drop out)."""
    latest = latest_rows(src.purchases.select("order_id", "order_purchase_timestamp", "loaded_at"), ["order_id"], "loaded_at")
    return latest.select("order_id", purchase_date("order_purchase_timestamp").alias("data")).where("data IS NOT NULL")


def cutoff(day: F.Column, late_days: int) -> F.Column:
    """The last on-time landing moment: the end of ``day`` plus ``late_days`` days."""
    return F.date_add(day, late_days + 1).cast("timestamp_ntz")


def classify(lines: DataFrame, days: DataFrame, late_days: int = 3) -> DataFrame:
    joined = lines.select("order_id", "price", "loaded_at").join(days, "order_id")
    return joined.select(
        "data", "price", (F.col("loaded_at") <= cutoff(F.col("data"), late_days)).alias("on_time"), "loaded_at"
    )


def _totals(rows: DataFrame) -> DataFrame:
    on = F.col("on_time")
    out = rows.groupBy("data").agg(
        F.sum(F.when(on, money("price"))).alias("r"),
        F.count_if(on).alias("linhas"),
        F.count_if(~on).alias("linhas_atrasadas"),
    )
    return out.select("data", as_double(F.coalesce("r", F.lit(0).cast(MONEY))).alias("receita"), "linhas", "linhas_atrasadas")


def _overwrite(df: DataFrame, path: str, *partitions: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as missing:
        if "PATH_NOT_FOUND" in str(missing) or "does not exist" in str(missing):
            return spark.createDataFrame([], schema)
        raise


def _process(days: DataFrame, output_path: str, late_days: int):
    lines_path, seen_path, marks_path, closed_path = (
        f"{output_path}/{n}" for n in ("lines", "seen", "marks", "closed")
    )

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = classify(batch, days, late_days).withColumns(
            {"month": F.trunc("data", "month"), "batch": F.lit(batch_id).cast("long")}
        )
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _overwrite(rows, lines_path, "month", "batch")
            _overwrite(rows.select("data", "batch").distinct(), seen_path, "batch")
            landed = rows.agg(F.max("loaded_at")).first()[0]
        finally:
            rows.unpersist()
        before = _read(spark, marks_path, MARKS_SCHEMA).where(F.col("batch") < batch_id).agg(F.max("landed_until")).first()[0]
        now = max((t for t in (before, landed) if t is not None), default=None)
        _overwrite(spark.createDataFrame([(now, batch_id)], MARKS_SCHEMA), marks_path, "batch")
        if now is None:
            return
        emitted = _read(spark, closed_path, CLOSED_SCHEMA).where(F.col("batch") < batch_id).select("data")
        seen = _read(spark, seen_path, SEEN_SCHEMA).where(F.col("batch") <= batch_id).select("data").distinct()
        closing = [
            r.data
            for r in seen.where(cutoff(F.col("data"), late_days) < F.lit(now)).join(emitted, "data", "left_anti").collect()
        ]
        if closing:
            months = sorted({d.replace(day=1) for d in closing})
            landed_lines = _read(spark, lines_path, LINES_SCHEMA).where(
                F.col("month").isin(months) & F.col("data").isin(closing) & (F.col("batch") <= batch_id)
            )
            totals = _totals(landed_lines).withColumn("batch", F.lit(batch_id).cast("long"))
            _overwrite(totals, closed_path, "batch")

    return run


def start_daily_revenue(
    lines_stream: DataFrame, days_path: str, output_path: str, checkpoint_path: str, late_days: int = 3
) -> StreamingQuery:
    """Classify landed lines and emit each day's totals when its window closes."""
    days = lines_stream.sparkSession.read.parquet(days_path)
    return (
        lines_stream.writeStream.foreachBatch(_process(days, output_path.rstrip("/"), late_days))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def daily_totals(spark: SparkSession, output_path: str) -> DataFrame:
    """Per purchase date over all landed lines: on-time revenue (exact, 0 if none), on-time and late lines."""
    return _totals(_read(spark, f"{output_path.rstrip('/')}/lines", LINES_SCHEMA))


def closed_days(spark: SparkSession, output_path: str) -> DataFrame:
    """Totals of each day as emitted when its window closed (late lines counted up to then)."""
    return _read(spark, f"{output_path.rstrip('/')}/closed", CLOSED_SCHEMA).drop("batch")
