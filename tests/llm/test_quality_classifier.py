"""Test the quality classifier's gradients, full-text coverage and accuracy on held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, random_text, supplied
from tests.support import data_dir
from wreckoner.llm import byte_cnn, quality_classifier
from wreckoner.llm.arrays import flatten_bytes, enumerate_counts
from wreckoner.llm.queries import quality_scores


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(0)
    weights = byte_cnn.init_network(rng)
    return byte_cnn.Network(
        *(tensor + rng.normal(0, 0.1, tensor.shape) for tensor in weights)
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    codes = rng.integers(257, size=(6, byte_cnn.CHUNK_BYTES))
    labels = np.array([0, 1, 1])
    loss, gradient = byte_cnn.compute_loss_and_gradient(network, codes, labels)
    for name, weights in network._asdict().items():
        delta = rng.normal(0, 1e-8, weights.shape)
        perturbed_network = network._replace(**{name: weights + delta})
        perturbed_loss, _ = byte_cnn.compute_loss_and_gradient(
            perturbed_network, codes, labels
        )
        assert perturbed_loss - loss == pytest.approx(
            (getattr(gradient, name) * delta).sum(), rel=1e-3
        )


@pytest.mark.parametrize("length", [1, 255, 256, 257, 480, 481, 5_000])
def test_chunks_cover_every_byte(length):
    positions = 1_000 + np.arange(length)
    bounds = np.array([0, length])
    chunks = byte_cnn.extract_chunks(
        positions, bounds, *enumerate_counts(byte_cnn.count_chunks(bounds))
    )
    assert set(chunks[chunks >= 1_000]) == set(positions)
    assert (chunks[1:, 0] < chunks[:-1, -1]).all()


def test_score_depends_on_text_suffix_and_is_batch_independent(network):
    texts = [random_text(1, 3_000), random_text(1, 3_000)[:-40] + "#" * 40, "", "short"]
    batch_scores = byte_cnn.predict_proba(network, *flatten_bytes(pa.array(texts)))
    individual_scores = [
        byte_cnn.predict_proba(network, *flatten_bytes(pa.array([text])))[0]
        for text in texts
    ]
    assert batch_scores[0] != batch_scores[1] and batch_scores == pytest.approx(
        individual_scores
    )


def test_accuracy_on_held_out_documents(spark):
    scores = {
        row.doc_id: row for row in quality_scores(spark, data_dir("sf0.01")).collect()
    }
    assert len(scores) == len(supplied("documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 3 == 1) for i, row in scores.items()
    )
    held_out = [row for row in supplied("labels") if scores[row["doc_id"]].held_out]
    for quality in (0, 1):
        ids = [row["doc_id"] for row in held_out if row["quality"] == quality]
        is_correct = [scores[doc_id].predicted == quality for doc_id in ids]
        assert np.mean(is_correct) >= 0.9


def test_training_sample_respects_limits_and_skips_ambiguous_labels(spark):
    docs = documents(
        spark, [*((i, "x" * 100) for i in range(30)), *EDGE_CASE_DOCUMENTS]
    )
    labels = [
        *((i, i % 2) for i in range(40)),
        (0, 1),
        (9001, None),
        (None, 1),
        (2**62, 1),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    full_sample = quality_classifier.sample_training_data(
        docs, labels, max_rows=100, max_bytes=10_000
    )
    assert full_sample["doc_id"].to_pylist() == list(range(1, 30))
    assert (
        len(quality_classifier.sample_training_data(docs, labels, 100, max_bytes=550))
        == 5
    )
    assert (
        len(quality_classifier.sample_training_data(docs, labels, 7, max_bytes=10**6))
        == 7
    )


def test_scores_all_edge_case_documents(spark, network):
    scores = quality_classifier.score(
        documents(spark, EDGE_CASE_DOCUMENTS), network
    ).collect()
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert dict(scores)[9001] == pytest.approx(dict(scores)[9002])


def test_handles_empty_labels_and_documents(spark):
    empty_docs = documents(spark, [])
    empty_labels = spark.createDataFrame([], "doc_id long, label int")
    untrained_network = quality_classifier.train(empty_docs, empty_labels)
    assert (
        quality_classifier.score(documents(spark, [(1, "text")]), untrained_network)
        .first()
        .score
        == 0.5
    )
    assert quality_classifier.score(empty_docs, untrained_network).count() == 0
