"""Bradley-Terry ratings for any number of players, fitted without collecting them to the driver.

Uses vector-free L-BFGS (Chen, Wang and Zhou, 2014). Ratings, gradients and recent steps are
columns of a DataFrame with one row per player. Only the dot products between those vectors are
collected, which is enough to express the next step as a linear combination of them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, expr, greatest, least, lit, zip_with

from wreckoner.sources.scratch import materialize

_LBFGS_HISTORY_SIZE = 12
_MAX_ITERATIONS = 1_000
# The quadratic approximation of the likelihood breaks down for larger rating updates.
_MAX_STEP_SIZE = 2.0
_TOLERANCE, _ROUNDING_PER_CONTEST = 1e-20, 1e-29

# Basis vectors for the next step: past steps, their gradient differences (turns) and the gradient.
_BASIS_SQL = "steps || transform(turns || array(slope), each -> each / curvature)"


def fit_ratings(outcomes_df: DataFrame) -> DataFrame:
    """Fit a ``rating`` per ``player`` from materialized (``winner``, ``loser``, ``contests``) rows.

    The ratings maximise the log-likelihood of the wins minus half their squared L2 norm. The
    log-odds of a win equal the difference in ratings.
    """
    total_contests = outcomes_df.agg(F.sum("contests")).first()[0] or 0
    tolerance = _TOLERANCE + _ROUNDING_PER_CONTEST * total_contests
    players_df = outcomes_df.selectExpr(
        "explode(array(winner, loser)) AS player"
    ).distinct()
    empty_history = array().cast("array<double>")
    state_df = players_df.withColumns(
        {"rating": lit(0.0), "steps": empty_history, "turns": empty_history}
    )
    state_df = materialize(
        _with_gradients(materialize(state_df, "players"), outcomes_df), "ratings"
    )
    for _ in range(_MAX_ITERATIONS):
        gram = _compute_gram_matrix(state_df)
        if not gram.size or gram[-1, -1] <= tolerance:
            return state_df.select("player", "rating")
        state_df = materialize(
            _apply_step(state_df, outcomes_df, _compute_step_weights(gram)), "ratings"
        )
    raise ArithmeticError(f"the ratings did not settle in {_MAX_ITERATIONS} steps")


def _with_gradients(state_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Add the loss gradient (``slope``) and Hessian diagonal (``curvature``) for each player."""
    for side in ("winner", "loser"):
        outcomes_df = outcomes_df.join(
            state_df.selectExpr(f"player AS {side}", f"rating AS of_{side}"), side
        )
    derivatives_df = (
        outcomes_df.selectExpr("*", "1 / (1 + exp(of_winner - of_loser)) AS upset")
        .selectExpr(
            "stack(2, winner, contests * upset, loser, -contests * upset) AS (player, pull)",
            "contests * upset * (1 - upset) AS weight",
        )
        .groupBy("player")
        .agg(F.sum("pull").alias("pull"), (1 + F.sum("weight")).alias("curvature"))
    )
    return (
        state_df.join(derivatives_df, "player")
        .withColumn("slope", expr("rating - pull"))
        .drop("pull")
    )


def _compute_gram_matrix(state_df: DataFrame) -> np.ndarray:
    """Return the matrix of curvature-weighted dot products between the basis vectors."""
    entries = (
        state_df.selectExpr("curvature", f"{_BASIS_SQL} AS basis")
        .selectExpr("*", "posexplode(basis) AS (row, one)")
        .selectExpr("*", "posexplode(basis) AS (column, other)")
        .groupBy("row", "column")
        .agg(expr("sum(curvature * one * other)"))
        .collect()
    )
    size = round(len(entries) ** 0.5)
    return np.array([product for _, _, product in sorted(entries)]).reshape(size, size)


def _compute_step_weights(gram: np.ndarray) -> np.ndarray:
    """Compute the next step's basis vector weights using the L-BFGS two-loop recursion."""
    history_size = len(gram) // 2
    weights = np.zeros(len(gram))
    if history_size and 2 * gram[0, -1] > gram[0, history_size] > 0:
        # The last step overshot (the directional derivative grew in magnitude), so backtrack.
        weights[0] = -gram[0, -1] / gram[0, history_size]
        return weights

    weights[-1] = -1
    correction_pairs = [
        (s_idx, history_size + s_idx)
        for s_idx in range(history_size)
        if gram[s_idx, history_size + s_idx] > 0
    ]
    alphas = {}
    for s_idx, y_idx in correction_pairs:
        alphas[s_idx] = gram[s_idx] @ weights / gram[s_idx, y_idx]
        weights[y_idx] -= alphas[s_idx]
    for s_idx, y_idx in reversed(correction_pairs):
        weights[s_idx] += alphas[s_idx] - gram[y_idx] @ weights / gram[s_idx, y_idx]
    return weights


def _apply_step(
    state_df: DataFrame, outcomes_df: DataFrame, weights: np.ndarray
) -> DataFrame:
    terms = zip_with(
        expr(_BASIS_SQL), lit(weights), lambda value, weight: value * weight
    )
    unclipped_step = aggregate(terms, lit(0.0), lambda acc, x: acc + x)
    step = greatest(lit(-_MAX_STEP_SIZE), least(lit(_MAX_STEP_SIZE), unclipped_step))
    updated_df = state_df.withColumn("step", step).selectExpr(
        "player", "rating + step AS rating", "slope AS before", "step", "steps", "turns"
    )
    return _with_gradients(updated_df, outcomes_df).selectExpr(
        "player",
        "rating",
        "slope",
        "curvature",
        f"slice(array(step) || steps, 1, {_LBFGS_HISTORY_SIZE}) AS steps",
        f"slice(array(slope - before) || turns, 1, {_LBFGS_HISTORY_SIZE}) AS turns",
    )
