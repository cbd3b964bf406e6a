"""Score document quality with the ``byte_cnn`` model.

The model is trained on a bounded sample of labelled documents. Scoring is then a single pass over
the corpus without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from wreckoner.llm.arrays import Batches, flatten_bytes, split_batches_by_bytes
from wreckoner.llm.byte_cnn import Network, fit, predict_proba
from wreckoner.llm.frames import DOCUMENT_KEYS, store, select_texts

_PORTION_BYTES = 4 * 2**20


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample up to ``max_rows`` full texts with their ``label``, totalling at most ``max_bytes``.

    Documents are sampled by a hash of their id. Labels other than 0 or 1 are ignored, and
    documents with conflicting labels are excluded.
    """
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sort_keys = [xxhash64("doc_id"), *DOCUMENT_KEYS]
    sampled_labels = (
        valid_labels.orderBy(*sort_keys[:2]).limit(max_rows).select("doc_id", "label")
    )
    texts = select_texts(docs).join(broadcast(sampled_labels), "doc_id").distinct()
    texts = store(texts.withColumn("size", octet_length("text")), "training-texts")

    # The unpartitioned window processes at most max_rows rows, without the text column.
    sizes = (
        texts.filter(col("size") <= max_bytes)
        .drop("text")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )
    within_budget = sizes.withColumn(
        "so_far", F.sum("size").over(Window.orderBy(*sort_keys))
    )
    within_budget = within_budget.filter(col("so_far") <= max_bytes).select(
        *DOCUMENT_KEYS
    )
    sample = texts.join(broadcast(within_budget), DOCUMENT_KEYS).toArrow()
    return sample.sort_by([(key, "ascending") for key in DOCUMENT_KEYS])


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8_000,
    max_bytes: int = 32 * 2**20,
    steps: int = 1_000,
    seed: int = 0,
) -> Network:
    """Fit a model to ``labels`` (``doc_id``, ``label``) on a sample from ``sample_training_data``.

    Text is the only input feature. If there are no usable labels, the model scores every text 0.5.
    """
    sample = sample_training_data(docs, labels, max_rows, max_bytes)
    return fit(*flatten_bytes(sample["text"]), sample["label"].to_pylist(), steps, seed)


def score(docs: DataFrame, model: Network) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for each row of ``docs``.

    Texts are never truncated, and null text is scored as empty. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _PORTION_BYTES):
            scores = predict_proba(model, *flatten_bytes(batch["text"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return (
        select_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(score_partition, "doc_id long, score double")
    )
