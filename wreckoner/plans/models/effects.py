"""Effect estimates adjusted for other covariates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from wreckoner.functions import conditions, labels
from wreckoner.plans.models.logistic import fit_ridge_logistic
from wreckoner.plans.models.ratings import fit_ratings
from wreckoner.plans.vehicles import aggregate_per_vehicle, risk_indicators
from wreckoner.sources.scratch import materialize


def fatality_odds_ratios(units: DataFrame) -> DataFrame:
    """Estimate each risk indicator's adjusted odds ratio for a fatality in a vehicle.

    The 'intercept' row holds the baseline odds, with no indicator present.
    """
    indicators = {"intercept": lit(True), **risk_indicators()}
    flags = {**indicators, "fatal": conditions.has_death()}
    # Five binary indicators give at most 32 rows to collect, regardless of table size.
    counts = (
        aggregate_per_vehicle(
            units,
            *(conditions.any_true(flag).alias(name) for name, flag in flags.items()),
        )
        .groupBy(*indicators)
        .agg(count("*").alias("cases"), count_if("fatal").alias("events"))
        .toArrow()
    )
    design_matrix = np.column_stack([counts[name] for name in indicators]).astype(
        np.int64
    )
    trials = counts["cases"].to_numpy()
    events = counts["events"].to_numpy()
    effects = {
        "term": list(indicators),
        "vehicle_count": trials @ design_matrix,
        "odds_ratio": np.exp(fit_ridge_logistic(design_matrix, trials, events)),
    }
    return units.sparkSession.createDataFrame(pa.table(effects))


def count_pairwise_damage_outcomes(units: DataFrame) -> DataFrame:
    """Count two-vehicle crashes by less damaged (``winner``) and more damaged (``loser``) make."""
    vehicles_df = aggregate_per_vehicle(
        units,
        F.max(conditions.damage_level_including_zero("veh_dmag_scl_1_id")).alias(
            "level"
        ),
        F.min(conditions.null_if_unknown("veh_make_id", labels.UNKNOWN_LABELS)).alias(
            "make"
        ),
    )
    # Min and max capture both vehicles of a two-vehicle crash in a fixed-size aggregation buffer.
    return (
        vehicles_df.groupBy("crash_id")
        .agg(
            expr("count(*) AS vehicles"),
            expr("min(struct(level, make)) AS least"),
            expr("max(struct(level, make)) AS most"),
        )
        .filter("vehicles = 2 AND least.level < most.level AND least.make != most.make")
        .groupBy(col("least.make").alias("winner"), col("most.make").alias("loser"))
        .agg(count("*").alias("contests"))
    )


def make_damage_strength(units: DataFrame) -> DataFrame:
    """Fit Bradley-Terry ratings of vehicle makes from relative damage in two-vehicle crashes.

    A make of strength 2 is less damaged in two out of three crashes with a make of strength 1.
    Regularisation shrinks the strength of makes with few comparisons towards 1.
    """
    outcomes_df = materialize(count_pairwise_damage_outcomes(units), "contests")
    strengths_df = fit_ratings(outcomes_df).selectExpr(
        "player AS make", "exp(rating) AS strength"
    )
    return (
        outcomes_df.selectExpr(
            "contests", "stack(2, winner, contests, loser, 0L) AS (make, wins)"
        )
        .groupBy("make")
        .agg(F.sum("contests").alias("contests"), F.sum("wins").alias("wins"))
        .join(strengths_df, "make")
    )
