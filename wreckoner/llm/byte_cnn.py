"""A small byte-level convolutional network for text classification, implemented in NumPy.

Each text is split into overlapping chunks. A chunk's byte embeddings pass through a convolution,
max pooling and a hidden layer to produce a logit, and the text's logit is the mean over its chunks.
Pooling per chunk also exposes repetition: most filters have low activations on a repetitive chunk.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wreckoner.llm.arrays import enumerate_counts

CHUNK_BYTES = 256
CHUNK_STRIDE = 224

_PADDING_ID = 256
_EMBEDDING = 8
_WIDTH = 6
_STRIDE = 2
_FILTERS = 32
_HIDDEN = 32
_CHUNKS_PER_BATCH = 32
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 4
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 0.01


class Network(NamedTuple):
    """Model weights, a few thousand parameters in total."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    vote: np.ndarray
    vote_bias: np.ndarray


def init_network(rng: np.random.Generator) -> Network:
    """Initialize random weights with a zero output layer, so every text initially scores 0.5."""

    def init_weights(num_rows: int, num_columns: int, std: float) -> np.ndarray:
        return rng.normal(0, std, (num_rows, num_columns)).astype(np.float32)

    return Network(
        init_weights(_PADDING_ID + 1, _EMBEDDING, 0.3),
        init_weights(_WIDTH * _EMBEDDING, _FILTERS, (_WIDTH * _EMBEDDING) ** -0.5),
        init_weights(_FILTERS, _HIDDEN, _FILTERS**-0.5),
        *(np.zeros(size, np.float32) for size in (_HIDDEN, _HIDDEN, 1)),
    )


def count_chunks(offsets: np.ndarray) -> np.ndarray:
    """Return the number of chunks per text. An empty text has one chunk, consisting of padding."""
    return 1 + -(-np.maximum(np.diff(offsets) - CHUNK_BYTES, 0) // CHUNK_STRIDE)


def extract_chunks(
    data: np.ndarray, offsets: np.ndarray, text_idx: np.ndarray, chunk_idx: np.ndarray
) -> np.ndarray:
    """Return the token IDs of each (``text_idx``, ``chunk_idx``) chunk.

    The last chunk is aligned to the end of its text, so only texts shorter than a chunk are padded.
    """
    end = offsets[text_idx + 1]
    start = np.maximum(
        offsets[text_idx],
        np.minimum(offsets[text_idx] + chunk_idx * CHUNK_STRIDE, end - CHUNK_BYTES),
    )
    positions = start[:, None] + np.arange(CHUNK_BYTES)
    in_bounds = positions < end[:, None]
    token_ids = np.full(positions.shape, _PADDING_ID)
    token_ids[in_bounds] = data[positions[in_bounds]]
    return token_ids


def _forward(network: Network, token_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each chunk's input windows, feature maps, pooled and hidden activations, and logit."""
    embedded = network.embedding.take(token_ids, axis=0).reshape(len(token_ids), -1)
    windows = sliding_window_view(embedded, _WIDTH * _EMBEDDING, axis=1)[
        :, :: _STRIDE * _EMBEDDING
    ]
    windows = windows.swapaxes(0, 1)
    feature_maps = windows @ network.filters
    pooled = feature_maps.max(axis=0)
    hidden = np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
    return (
        windows,
        feature_maps,
        pooled,
        hidden,
        hidden @ network.vote + network.vote_bias,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def predict_proba(
    network: Network, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Predict the probability of label 1 for each text from the mean logit of all its chunks."""
    chunk_counts = count_chunks(offsets)
    text_idx, chunk_idx = enumerate_counts(chunk_counts)
    chunk_logits = np.empty(len(text_idx))
    for start in range(0, len(text_idx), _CHUNKS_PER_BATCH):
        batch_slice = slice(start, start + _CHUNKS_PER_BATCH)
        chunk_logits[batch_slice] = _forward(
            network,
            extract_chunks(
                data, offsets, text_idx[batch_slice], chunk_idx[batch_slice]
            ),
        )[-1]
    return _sigmoid(np.bincount(text_idx, chunk_logits) / chunk_counts)


def compute_loss_and_gradient(
    network: Network, token_ids: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Return the mean cross-entropy loss and its gradient.

    ``token_ids`` must contain the same number of chunks for each element of ``labels``.
    """
    windows, feature_maps, pooled, hidden, chunk_logits = _forward(network, token_ids)
    logits = chunk_logits.reshape(len(labels), -1).mean(axis=1)
    d_chunk_logits = np.repeat(
        _sigmoid(logits) - labels, len(token_ids) // len(labels)
    ) / len(token_ids)
    d_hidden = np.outer(d_chunk_logits, network.vote) * (hidden > 0)
    d_pooled = d_hidden @ network.hidden.T

    # Max pooling backpropagates only through each filter's argmax position in each chunk.
    max_idx = feature_maps.argmax(axis=0)
    chunk_idx = np.arange(len(token_ids))[:, None]
    window_tokens = token_ids[
        chunk_idx[..., None], max_idx[..., None] * _STRIDE + np.arange(_WIDTH)
    ]
    flat_idx = window_tokens * _FILTERS * _WIDTH + np.arange(_FILTERS * _WIDTH).reshape(
        _FILTERS, _WIDTH
    )
    grad_sums = np.bincount(
        flat_idx.ravel(), d_pooled.repeat(_WIDTH), (_PADDING_ID + 1) * _FILTERS * _WIDTH
    )
    gradients = Network(
        grad_sums.reshape(_PADDING_ID + 1, -1)
        @ network.filters.T.reshape(-1, _EMBEDDING),
        np.einsum("cfi,cf->if", windows[max_idx, chunk_idx], d_pooled),
        pooled.T @ d_hidden,
        d_hidden.sum(axis=0),
        hidden.T @ d_chunk_logits,
        d_chunk_logits.sum(keepdims=True),
    )
    return float(np.mean(np.logaddexp(0, logits) - labels * logits)), gradients


def fit(
    data: np.ndarray,
    offsets: np.ndarray,
    labels: Sequence[int],
    num_steps: int,
    seed: int,
) -> Network:
    """Train with AdamW on random mini-batches of texts, sampling chunks from across each text."""
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    chunk_counts = count_chunks(offsets)
    labels = np.asarray(labels, dtype=np.float32)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, num_steps + 1) if len(labels) else ():
        sample_idx = rng.integers(len(labels), size=_TEXTS_PER_STEP)
        text_idx = sample_idx.repeat(_CHUNKS_PER_TEXT)
        stratified_positions = np.tile(
            np.arange(_CHUNKS_PER_TEXT), len(sample_idx)
        ) + rng.random(len(text_idx))
        chunk_idx = (
            stratified_positions / _CHUNKS_PER_TEXT * chunk_counts[text_idx]
        ).astype(np.int64)
        _, gradients = compute_loss_and_gradient(
            network,
            extract_chunks(data, offsets, text_idx, chunk_idx),
            labels[sample_idx],
        )
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / num_steps))
        for weights, grad, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network
