"""Models of home ZIP codes. Five digits cap the cardinality at 100,000, regardless of data size."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from math import lgamma, sqrt

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, get, lit

from wreckoner.functions import conditions
from wreckoner.operators.skew import repartition_unless_skewed
from wreckoner.plans.vehicles import aggregate_per_vehicle
from wreckoner.schema import UNIT_KEY
from wreckoner.session import run_in_parallel
from wreckoner.sources.scratch import materialize

MIN_PRIOR_STRENGTH = 1.0
MAX_PRIOR_STRENGTH = 10_000.0


def vehicles_per_zip(
    units: DataFrame, persons: DataFrame, predicates: Mapping[str, Column]
) -> DataFrame:
    """Count vehicles per five-digit ``zip``, in total and with any row matching each predicate."""
    vehicles_df = aggregate_per_vehicle(
        units,
        *(
            conditions.any_true(predicate).alias(name)
            for name, predicate in predicates.items()
        ),
    )
    driver_zips_df = persons.selectExpr(*UNIT_KEY, "drvr_zip AS zip")
    counts_df = (
        repartition_unless_skewed(
            driver_zips_df.filter(col("zip").rlike(r"\A[0-9]{5}\z")), UNIT_KEY
        )
        .distinct()
        .join(vehicles_df, UNIT_KEY)
        .groupBy("zip")
        .agg(
            count("*").alias("vehicle_count"),
            *(count_if(name).alias(name) for name in predicates),
        )
    )
    return materialize(counts_df, "zip-codes")


def alcohol_zip_hotspots(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Estimate each ZIP code's alcohol rate, shrinking small samples towards the overall rate.

    ``prior_strength`` is a pseudocount of vehicles. It is estimated from the overdispersion
    across ZIP codes (empirical Bayes with a beta-binomial model).
    """
    zips_df = vehicles_per_zip(
        units, persons, {"alcohol_count": conditions.involves_alcohol()}
    )
    frequencies = sorted(
        zips_df.groupBy("vehicle_count", "alcohol_count").count().collect()
    )
    mean, strength = fit_beta_prior(
        *np.array(frequencies, dtype=float).reshape(-1, 3).T
    )
    smoothed_rate = (col("alcohol_count") + mean * strength) / (
        col("vehicle_count") + strength
    )
    return zips_df.withColumns(
        {"prior_strength": lit(strength), "smoothed_rate": smoothed_rate}
    )


def fit_beta_prior(
    trials: np.ndarray, successes: np.ndarray, groups: np.ndarray
) -> tuple[float, float]:
    """Return the overall success rate and the maximum-likelihood strength of the beta prior.

    ``groups`` holds the number of groups with each combination of ``trials`` and ``successes``.
    """
    mean = float(successes @ groups / (trials @ groups)) if len(trials) else 0.0
    if mean in (0.0, 1.0) or (trials == 1).all():
        return mean, MAX_PRIOR_STRENGTH

    def sum_differences(func: Callable, start: float, counts: np.ndarray) -> float:
        return float((func(start + counts) - func(start)) @ groups)

    # The log-likelihood adds terms for successes and failures, and subtracts one for total trials.
    terms = ((1, mean, successes), (1, 1 - mean, trials - successes), (-1, 1.0, trials))

    def log_likelihood(strength: float) -> float:
        return sum(
            sign * sum_differences(np.vectorize(lgamma), share * strength, n)
            for sign, share, n in terms
        )

    def is_increasing(strength: float) -> bool:
        return (
            sum(
                sign * share * sum_differences(_digamma, share * strength, n)
                for sign, share, n in terms
            )
            > 0
        )

    # The likelihood can be multimodal, so bisect to each local maximum on a grid and compare them.
    candidates = [MAX_PRIOR_STRENGTH, MIN_PRIOR_STRENGTH]
    grid = np.geomspace(MIN_PRIOR_STRENGTH, MAX_PRIOR_STRENGTH, 100).tolist()
    for low, high in zip(grid, grid[1:]):
        if is_increasing(low) and not is_increasing(high):
            for _ in range(45):
                middle = sqrt(low * high)
                low, high = (middle, high) if is_increasing(middle) else (low, middle)
            candidates.append(low)
    return mean, max(candidates, key=log_likelihood)


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute the derivative of ``lgamma`` by asymptotic series, shifting ``x`` up for accuracy."""
    shift = 20
    shifted_x = x + shift
    inverse_square = shifted_x**-2.0
    series = np.polyval(
        [-1 / 132, 1 / 240, -1 / 252, 1 / 120, -1 / 12, 0], inverse_square
    )
    return (
        np.log(shifted_x)
        - 0.5 / shifted_x
        + series
        - sum(1 / (x + i) for i in range(shift))
    )


def zip_risk_segments(
    units: DataFrame,
    persons: DataFrame,
    segments: int = 4,
    min_vehicles: int = 20,
    attempts: int = 3,
) -> DataFrame:
    """Cluster ZIP codes by their shares of alcohol-involved, speed-involved and insured vehicles.

    k-means can converge to a poor local optimum, so the lowest-cost fit of ``attempts`` runs is
    used. Segments are numbered in ascending order of alcohol share.
    """
    predicates = {
        "alcohol_share": conditions.involves_alcohol(),
        "speed_share": conditions.involves_speed(),
        "insured_share": conditions.mentions_insurance(),
    }
    zips_df = (
        vehicles_per_zip(units, persons, predicates)
        .filter(col("vehicle_count") >= min_vehicles)
        .withColumns({name: col(name) / col("vehicle_count") for name in predicates})
    )
    if len(zips_df.select(*predicates).distinct().take(2)) < 2:
        return zips_df.withColumn("segment", lit(0))

    # One sorted partition makes seeded initialisation deterministic; the row count is bounded.
    feature_vector = array_to_vector(array(*predicates))
    features_df = (
        zips_df.coalesce(1)
        .sortWithinPartitions("zip")
        .withColumn("features", feature_vector)
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=segments, seed=seed, maxIter=100, tol=1e-4).fit(features_df)

    models = run_in_parallel(zips_df.sparkSession, fit_kmeans, range(attempts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    alcohol_ranks = np.argsort(
        np.argsort([centre[0] for centre in best_model.clusterCenters()])
    )
    segment = get(lit(alcohol_ranks.tolist()), "prediction")
    return best_model.transform(features_df).select(
        *zips_df.columns, segment.alias("segment")
    )
