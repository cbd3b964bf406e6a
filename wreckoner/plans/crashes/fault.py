"""Crash risk adjusted for how much each group drives, using quasi-induced exposure.

Not-at-fault vehicles in two-vehicle crashes are treated as a random sample of traffic. A group that
is at fault more often than not has a higher risk per mile driven.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, inline, struct, try_divide

from wreckoner.functions import conditions, labels
from wreckoner.functions.sql_text import literal
from wreckoner.plans.vehicles import aggregate_per_vehicle
from wreckoner.schema import UNIT_KEY

_VEHICLE_ATTRIBUTES = {"make": "veh_make_id", "body_style": "veh_body_styl_id"}
_PERSON_ATTRIBUTES = {
    "gender": "prsn_gndr_id",
    "licence_state": "drvr_lic_state_id",
    "zip": "drvr_zip",
}


def fault_ratios(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Count at-fault and not-at-fault vehicles per ``dimension`` and ``label``, with their ratio.

    Only two-vehicle crashes where exactly one vehicle has a contributing factor are included. A
    vehicle's label is the minimum over its rows or, for person attributes, over the rows of its
    person number 1.
    """
    has_factor = [
        conditions.is_known(f"contrib_factr_{n}_id", labels.NO_ENTRY_LABELS)
        for n in (1, 2)
    ]
    vehicles_df = aggregate_per_vehicle(
        units,
        conditions.any_true(has_factor[0] | has_factor[1]).alias("at_fault"),
        *(F.min(column).alias(name) for name, column in _VEHICLE_ATTRIBUTES.items()),
    )
    primary_persons_df = aggregate_per_vehicle(
        persons.filter("prsn_nbr = 1"),
        *(F.min(column).alias(name) for name, column in _PERSON_ATTRIBUTES.items()),
    )
    # Min and max capture both vehicles of a two-vehicle crash with fixed-size aggregation state.
    vehicle = struct("at_fault", "unit_nbr", *_VEHICLE_ATTRIBUTES)
    eligible_vehicles_df = (
        vehicles_df.groupBy("crash_id")
        .agg(
            count("*").alias("vehicles"),
            array(F.min(vehicle), F.max(vehicle)).alias("pair"),
        )
        .filter("vehicles = 2 AND pair[0].at_fault != pair[1].at_fault")
        .select("crash_id", inline("pair"))
    )
    dimensions = [*_VEHICLE_ATTRIBUTES, *_PERSON_ATTRIBUTES]
    stack_args = ", ".join(f"{literal(name)}, {name}" for name in dimensions)
    return (
        eligible_vehicles_df.join(primary_persons_df, UNIT_KEY, "left")
        .selectExpr(
            "at_fault", f"stack({len(dimensions)}, {stack_args}) AS (dimension, label)"
        )
        .groupBy("dimension", "label")
        .agg(
            expr("count_if(at_fault) AS at_fault_count"),
            expr("count_if(NOT at_fault) AS blameless_count"),
        )
        .withColumn("fault_ratio", try_divide("at_fault_count", "blameless_count"))
    )
