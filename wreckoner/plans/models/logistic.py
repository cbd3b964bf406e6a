"""Logistic regression with a unit L2 (ridge) penalty, fitted on count tables of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

INTERCEPT = 0


def fit_ridge_logistic(
    design_matrix: np.ndarray, trials: np.ndarray, events: np.ndarray
) -> np.ndarray:
    """Fit coefficients by Newton's method, minimising log loss plus half their squared L2 norm.

    Each row of ``design_matrix`` holds the feature values shared by ``trials`` observations, of
    which ``events`` are positive. No intercept is fitted unless it is included as a column.
    """
    non_events = trials - events

    def predict_probabilities(
        coefficients: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        log_odds = design_matrix @ coefficients
        return np.exp(-np.logaddexp(0, -log_odds)), np.exp(-np.logaddexp(0, log_odds))

    def compute_gradient(coefficients: np.ndarray) -> np.ndarray:
        p_event, p_non_event = predict_probabilities(coefficients)
        return coefficients + design_matrix.T @ (
            non_events * p_event - events * p_non_event
        )

    beta = np.zeros(design_matrix.shape[1])
    for _ in range(200):
        gradient = compute_gradient(beta)
        weights = trials * np.multiply(*predict_probabilities(beta))
        step = np.linalg.solve(
            np.eye(len(beta)) + (design_matrix.T * weights) @ design_matrix, gradient
        )
        # A full step can overshoot far from the optimum; backtrack until the gradient norm shrinks.
        while np.linalg.norm(compute_gradient(beta - step)) > np.linalg.norm(gradient):
            step /= 2
        beta -= step
        if np.abs(step).max() < 1e-13:
            break
    return beta


def fit_multilabel_logistic(
    examples: pa.ListArray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    num_steps: int = 70,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one logistic regression per column of ``labels`` on sparse binary features, using Adam.

    Each example lists its active features, including the unpenalised ``INTERCEPT``.
    ``sample_weights`` gives the number of observations it represents for each label. Returns the
    observed features and their weights per label.
    """
    features, feature_indices = np.unique(examples.flatten(), return_inverse=True)
    feature_order = np.argsort(feature_indices, kind="stable")
    example_indices = examples.value_parent_indices().to_numpy()[feature_order]
    feature_offsets = np.searchsorted(
        feature_indices[feature_order], np.arange(len(features))
    )
    example_offsets = examples.offsets.to_numpy()[:-1]

    is_penalised = (features != INTERCEPT)[:, None]
    weights, first_moment, second_moment = np.zeros(
        (3, len(features), labels.shape[1]), dtype=np.float32
    )
    for step in range(1, num_steps + 1):
        probabilities = 0.5 + 0.5 * np.tanh(
            np.add.reduceat(weights[feature_indices], example_offsets) / 2
        )
        residuals = ((probabilities - labels) * sample_weights).astype(np.float32)
        gradient = (
            np.add.reduceat(residuals[example_indices], feature_offsets)
            + is_penalised * weights
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        # The intercept must move further than any feature weight, so its learning rate is higher.
        learning_rate = np.where(is_penalised, 0.08, 0.32) * min(
            1, 2 * (1 - step / (num_steps + 1))
        )
        weights -= (
            learning_rate
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 0.5)
        )
    return features, weights
