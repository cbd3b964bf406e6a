"""Test that pipeline stages apply their filters, retain clean documents and handle edge cases."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, random_text
from tests.support import assert_rows

# Synthetic footer and benchmark item.
FOOTER = "Sign up to our letter and never miss a story again"
BENCHMARK_ITEM = random_text(50, 20)


def write_dataset(spark, dataset_dir, rows):
    docs = documents(
        spark, rows, lang=[None if i % 5 == 4 else "en" for i in range(len(rows))]
    )
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    pq.write_table(docs.toArrow(), dataset_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        dataset_dir / "benchmark.parquet",
    )
    return str(dataset_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    # Split into two lines, this near-duplicate passes line deduplication and must be caught by SimHash.
    rewrapped = random_text(5, 3_000).replace(
        f"{random_text(5, 1_500)} ", f"{random_text(5, 1_500)}\n"
    )
    rows = [
        (1, f"{random_text(1, 50)}\n{FOOTER}"),
        (2, f"{random_text(2, 50)}\n{FOOTER}!"),
        (3, "12 + 30 = 42"),
        (4, f"{random_text(1, 50)}\n* * *\n{FOOTER}"),
        (5, random_text(5, 3_000)),
        (6, f"{rewrapped} appendix"),
        (7, f"{random_text(7, 50)} {BENCHMARK_ITEM} {random_text(8, 50)}"),
        (8, f"{random_text(5, 3_000)} appendix"),
        *EDGE_CASE_DOCUMENTS,
    ]
    dataset_dir = write_dataset(spark, tmp_path, rows)
    stage_dfs = [spark.read.parquet(f"{dataset_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], dataset_dir).write.parquet(f"{dataset_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{dataset_dir}/{name}"))

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    retained_ids = [
        {row.doc_id for row in df.collect()} & set(range(9)) for df in stage_dfs
    ]
    assert retained_ids[1] == {1, 2, 4, 5, 6, 7, 8}
    assert retained_ids[2:] == [{1, 2, 5, 6, 7}, {1, 2, 5, 7}, {1, 2, 5}, {1, 2, 5}]
    clean_rows = stage_dfs[-2].collect()
    expected = [rows[0], (2, random_text(2, 50)), rows[4]]
    expected += [EDGE_CASE_DOCUMENTS[i] for i in (3, 5, 6, 9, 10)]
    assert_rows(stage_dfs[-2].select("doc_id", "text"), expected)
    assert all(
        row.n_chars == len(row.text) and row.text_key == "own text_key"
        for row in clean_rows
    )
    assert stage_dfs[-1].filter("piece = 0").count() == len(clean_rows)


def test_main_writes_no_sequences_for_empty_input(spark, tmp_path, monkeypatch):
    dataset_dir = write_dataset(spark, tmp_path, [])
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", dataset_dir, dataset_dir])
    corpus_pipeline.main()
    assert spark.read.parquet(f"{dataset_dir}/sequences.parquet").count() == 0
