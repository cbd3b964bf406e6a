"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes all of ``docs``. Every stage except the last
preserves its input columns, regardless of their names. See each stage's operator for how it handles
nulls, empty texts, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists, length, split, when

from wreckoner.llm import decontamination, language_id, line_dedup, packing, simhash
from wreckoner.llm.frames import store
from wreckoner.session import build_session
from wreckoner.sources.scratch import discard_intermediates
from wreckoner.sources.tables import read_table, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop those in unknown languages."""
    return language_id.filter_by_language_score(docs, language_id.train(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and recompute ``n_chars``.

    A document that loses all of its comparable lines is treated as a duplicate and dropped.
    """
    is_unchanged = col("n_removed") == 0
    has_comparable_line = exists(
        split("text", "\n"), lambda line: line_dedup.is_comparable_line(line)
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        line_dedup.remove_repeated_lines(docs)
        .filter(is_unchanged | has_comparable_line)
        .select(when(is_unchanged, col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the dataset's ``benchmark`` table."""
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return packing.pack(packing.tokenize_and_chunk(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """``spark-submit corpus_pipeline.py FOLDER OUTPUT`` writes the table ``sequences``."""
    parser = argparse.ArgumentParser(
        description="Pack a corpus into training sequences."
    )
    parser.add_argument("folder", help="folder with the tables documents and benchmark")
    parser.add_argument("output", help="folder to write the sequences to")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    try:
        sequences = packing.assemble_sequences(run(spark, args.folder))
        write_table(sequences, args.output, "sequences")
    finally:
        discard_intermediates(spark)


if __name__ == "__main__":
    main()
