"""Shared helpers for aggregating to the vehicle grain.

A vehicle is identified by a unit key with no null columns. It may have multiple rows because of
duplicates, additional damaged areas and later corrections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wreckoner.functions import conditions
from wreckoner.operators.cleaning import drop_nulls
from wreckoner.schema import UNIT_KEY


def aggregate_per_vehicle(
    units: DataFrame, *aggregates: Column, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by vehicle and any ``also_by`` columns, dropping rows with an incomplete key."""
    return drop_nulls(units, UNIT_KEY).groupBy(*UNIT_KEY, *also_by).agg(*aggregates)


def casualty_counts() -> list[Column]:
    """Return aggregates for a vehicle's maximum ``deaths`` and ``injuries``, defaulting to 0."""
    return [
        expr("coalesce(max(death_cnt), 0L) AS deaths"),
        expr("coalesce(max(tot_injry_cnt), 0L) AS injuries"),
    ]


def risk_indicators() -> dict[str, Column]:
    """Return named predicates on the units table for known crash severity risk factors."""
    return {
        "alcohol": conditions.involves_alcohol(),
        "speed": conditions.involves_speed(),
        "motorcycle": conditions.has_body_style("MOTORCYCLE"),
        "night": conditions.is_at_night(),
        "old_vehicle": conditions.is_old_vehicle(),
    }
