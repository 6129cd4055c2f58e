"""Preparation of a training corpus: from raw documents to packed sequences of token ids.

Each stage takes the documents that its predecessor kept and returns them with
the same columns; the last returns the pieces of the packed sequences.
``labels`` and ``benchmark`` are read from the folder of the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import importance, jobs, line_dedup, packing, simhash, tiling
from starloom.session import scratch_path


def select_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that resemble good labelled text; those without an id are told apart by their text."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.lit("no id"), "text"))
    chosen = importance.resample(docs.withColumn("doc_id", key), jobs.quality_labels(spark, folder)).select(F.col("doc_id").alias("__chosen"))
    return docs.join(chosen, key == F.col("__chosen"), "left_semi")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes out lines that many documents share; ``n_chars`` follows the text."""
    own = {c: f"own {c}" for c in ("n_lines", "n_dropped") if c in docs.columns}  # the counts take these names
    kept = line_dedup.drop_repeated_lines(docs.withColumnsRenamed(own)).drop("n_lines", "n_dropped")
    kept = kept.withColumnsRenamed({new: old for old, new in own.items()})
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return tiling.without_benchmark_passages(docs, jobs.table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into sequences of token ids."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", drop_shared_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's output is written to the shared scratch folder."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
