"""Runnable corpus jobs: each takes a SparkSession and a folder of source tables.

The folder holds ``documents(doc_id, text, lang, source, n_chars)``,
``labels(doc_id, quality, toxic)``, ``benchmark(item_id, text)`` and
``pages(page_id, url, html)`` as ``<name>.parquet``.  Every job covers whole
tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    host_rules,
    importance,
    lexical_search,
    license_scan,
    line_dedup,
    packing,
    passage_dedup,
    ppm,
    simhash,
    tiling,
    token_alignment,
    token_files,
    url_rules,
)
from starloom.session import scratch_path

#: Hosts and paths whose pages are allowed or blocked whatever their URL looks like.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: str):
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256).alias("kept_sha256")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that five or more documents share are dropped from all but the last; digest of what is left."""
    kept = line_dedup.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256("text"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a byte model of six sevenths of them, with a unigram model beside it."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    return ppm.score(table(spark, folder, "documents"), ~held_out)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum of each."""
    out = scratch_path(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), out)
    return token_files.read_token_files(spark, out).select(
        "doc_id",
        "start",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of 4096 token ids: one row per piece."""
    return packing.pack(table(spark, folder, "documents"), with_ids=False)


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, label)``: 1 for labelled documents of good quality that are not toxic."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    return table(spark, folder, "labels").select("doc_id", good.cast("int").alias("label"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that a sample by likeness to good labelled text keeps, with their weights."""
    return importance.resample(table(spark, folder, "documents"), quality_labels(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page URL, by curated rules and by token combinations of pages whose text looks bad."""
    pages = table(spark, folder, "pages")
    labelled = pages.select("url", url_rules.looks_bad(F.col("html")).alias("bad"))
    curated = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages.select("page_id", "url"), curated, labelled)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words that an earlier document holds are removed; digest of what is left."""
    kept = passage_dedup.drop_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256("text"))


def document_and_host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and the verdict of its own and its source's rules."""
    judged = host_rules.judge(table(spark, folder, "documents"))
    return judged.select("doc_id", *host_rules.MEASURES, "base_failed", "kept", "host_rate")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it is covered."""
    return tiling.find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item by their words."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document, and how common the links between their tokens are; groups as a digest."""
    aligned = token_alignment.align(table(spark, folder, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return token_alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or carries a notice of."""
    return license_scan.scan(table(spark, folder, "documents"))
