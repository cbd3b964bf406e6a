"""DataFrame helpers for selecting documents, materializing intermediates and joining results.

Documents are identified by a composite key of ``doc_id`` and ``text_key``, a hash of the text, so
results join to the correct row even when ids are null or duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, xxhash64

from wreckoner.operators.skew import estimate_size_bytes, null_safe_join
from wreckoner.sources.scratch import materialize, low_disk_mode

DOCUMENT_KEYS = ["doc_id", "text_key"]

_SMALL_INPUT_BYTES = 32 * 2**20


def null_as_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame across all cores if it has fewer input files than cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(rows) <= _SMALL_INPUT_BYTES
        and 0 < len(rows.inputFiles()) < parallelism
    ):
        return rows.repartition(parallelism)
    return rows


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and ``extra_cols``, and add ``text_key``."""
    texts = docs.select(
        col("doc_id").cast("long"), null_as_empty("text").alias("text"), *extra_cols
    )
    return repartition_if_small(texts).withColumn("text_key", xxhash64("text"))


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory and free the upstream shuffle files."""
    with low_disk_mode(rows.sparkSession):
        return materialize(rows, label)


def join_document_results(
    rows: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to ``results``, which has at most one row per document.

    Results that cover a large fraction of the documents grow with the corpus, so they are never
    broadcast. A shuffle hash join avoids sorting the texts.
    """
    return null_safe_join(
        rows, store(results, "findings").hint("shuffle_hash"), DOCUMENT_KEYS, how
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on the document key, preserving all columns."""
    same_id = col("docs.doc_id").eqNullSafe(col("rejected.doc_id"))
    same_text = xxhash64(null_as_empty("docs.text")) == col("rejected.text_key")
    rejected_keys = store(rejected.select(*DOCUMENT_KEYS).distinct(), "rejected")
    return docs.alias("docs").join(
        rejected_keys.alias("rejected"), same_id & same_text, "left_anti"
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % num_folds`` equals ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
