"""Queries that run each corpus operator on a dataset's full tables with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, octet_length, sha2, size

from wreckoner.llm import (
    decontamination,
    language_id,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    warc,
)
from wreckoner.llm.frames import in_fold
from wreckoner.sources.scratch import new_scratch_path
from wreckoner.sources.tables import read_table, read_tables


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and outcome under the base and current policies."""
    metrics = quality_rules.build_quality_metrics(
        read_table(spark, folder, "documents")
    )
    return quality_rules.apply_policy(metrics).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (quality_rules.BASE_POLICY.failures() != 0).alias("base_failed"),
        "kept",
        "failure_bits",
    )


def archived_pages(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write pages to deduplicated WARC files, then read them back and return one row per page."""
    output_path = output_path or new_scratch_path(spark, "archives")
    warc.write_deduplicated(
        warc.pages_to_captures(read_table(spark, folder, "pages")), output_path
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, output_path, payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and its component's minimum id (Hamming distance <= 4)."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that match an earlier line exactly or within a small edit distance."""
    return line_dedup.remove_repeated_lines(
        read_table(spark, folder, "documents")
    ).drop("row")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality, holding out a third of the labels from training."""
    docs, labels = read_tables(spark, folder, "documents", "labels")
    is_held_out = in_fold(3, 1)
    train_labels = labels.filter(~is_held_out).select(
        "doc_id", col("quality").alias("label")
    )
    return quality_classifier.score(
        docs, quality_classifier.train(docs, train_labels)
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate passages of 50+ bytes; return removal counts and a hash of each cleaned text."""
    deduplicated = substring_dedup.remove_repeated_passages(
        read_table(spark, folder, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    chunks = packing.tokenize_and_chunk(read_table(spark, folder, "documents"))
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with substituted values."""
    docs, benchmark = read_tables(spark, folder, "documents", "benchmark")
    return decontamination.find_leaks(docs, benchmark).drop("text_key")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = in_fold(4, 2)
    predictions = language_id.predict_languages(
        docs, language_id.train(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
