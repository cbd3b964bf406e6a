"""Derived tables for downstream analysis: crash summaries, severity ranks, charges and licences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from wreckoner.functions import conditions, labels
from wreckoner.operators import ordered
from wreckoner.operators.cleaning import drop_nulls
from wreckoner.operators.combining import count_rows_per_key, union_all
from wreckoner.operators.ranking import with_rank
from wreckoner.operators.skew import (
    many_to_many_join,
    repartition_for_aggregation,
    semi_join,
)
from wreckoner.plans.vehicles import casualty_counts, aggregate_per_vehicle
from wreckoner.schema import CHARGES, CRASH_KEY, PERSON_KEY, UNIT_KEY
from wreckoner.sources.scratch import materialize, low_disk_mode


def crash_summary(
    units: DataFrame, persons: DataFrame, charges: DataFrame, damages: DataFrame
) -> DataFrame:
    """Return one row per crash found in any input table, with its counts, casualties and flags.

    Counts exclude incomplete keys; the timestamp and flags use all of a crash's rows. Each table
    is aggregated to its own grain and the results are unioned, which avoids join fan-out.
    """

    def repartition_by_grain(
        df: DataFrame, grain: Sequence[str], *extra_cols: Column | str
    ) -> DataFrame:
        return repartition_for_aggregation(
            drop_nulls(df, CRASH_KEY).select(*grain, *extra_cols), grain
        )

    alcohol = conditions.involves_alcohol().alias("alcohol")
    vehicles = (
        repartition_by_grain(
            units, UNIT_KEY, "death_cnt", "tot_injry_cnt", "crash_ts", alcohol
        )
        .groupBy(*UNIT_KEY)
        .agg(
            *casualty_counts(),
            F.min("crash_ts").alias("crash_ts"),
            conditions.any_true(col("alcohol")).alias("alcohol"),
        )
        .withColumn("is_vehicle", col("unit_nbr").isNotNull())
    )
    has_person_key = "unit_nbr IS NOT NULL AND prsn_nbr IS NOT NULL"
    person_flags = (
        repartition_by_grain(persons, PERSON_KEY)
        .distinct()
        .withColumn("is_person", expr(has_person_key))
    )
    charge_flags = (
        repartition_by_grain(charges, [*PERSON_KEY, "charge"])
        .distinct()
        .select(
            "crash_id",
            expr(f"{has_person_key} AND charge IS NOT NULL AS is_charge"),
            conditions.is_speeding_charge().alias("speeding"),
        )
    )
    damage_flags = damages.select(
        "crash_id", (~conditions.indicates_no_damage()).alias("property_loss")
    )
    return (
        drop_nulls(
            union_all([vehicles, person_flags, charge_flags, damage_flags]), CRASH_KEY
        )
        .groupBy("crash_id")
        .agg(
            expr("min(crash_ts) AS crash_ts"),
            expr("count_if(is_vehicle) AS vehicle_count"),
            expr("sum(if(is_vehicle, deaths, 0)) AS deaths"),
            expr("sum(if(is_vehicle, injuries, 0)) AS injuries"),
            expr("count_if(is_person) AS person_count"),
            expr("count_if(is_charge) AS charge_count"),
            *(
                conditions.any_true(col(flag)).alias(flag)
                for flag in ("alcohol", "speeding", "property_loss")
            ),
        )
    )


def crash_severity_ranking(units: DataFrame) -> DataFrame:
    """Rank all crashes by deaths, then injuries, adding a row number and running casualty total."""
    crashes = (
        aggregate_per_vehicle(units, *casualty_counts())
        .groupBy("crash_id")
        .agg(F.sum("deaths").alias("deaths"), F.sum("injuries").alias("injuries"))
    )
    crashes = materialize(crashes, "crashes").withColumn(
        "toll", struct("deaths", "injuries")
    )
    deaths = col("deaths")
    injuries = col("injuries")
    ranked = ordered.apply_window_functions(
        with_rank(crashes, "toll", "severity_rank").drop("toll"),
        [],
        [-deaths, -injuries, "crash_id"],
        {
            "crash_position": ordered.position(),
            "running_casualties": ordered.RunningTotal(deaths + injuries),
        },
    )
    return ranked.select(
        "crash_id",
        "deaths",
        "injuries",
        "crash_position",
        "severity_rank",
        "running_casualties",
    )


def charge_details(
    charges: DataFrame, units: DataFrame, persons: DataFrame
) -> DataFrame:
    """Join each distinct charge to every matching set of vehicle and person attributes.

    Charges missing either match are dropped. All three inputs are deduplicated before the joins,
    so the joins produce no redundant rows, and counted per key, so that keys with high fan-out
    are spread across many tasks.

    The inputs are materialized sequentially, so only one of their shuffles is on disk at a time.
    Persons and vehicles without a matching charge are filtered out at that shuffle.
    """
    vehicle_cols = ["veh_make_id", "veh_color_id", "veh_lic_state_id"]
    person_cols = ["drvr_lic_type_id", "drvr_zip"]
    charge_rows = drop_nulls(charges, PERSON_KEY).select(*CHARGES.columns)
    person_rows = drop_nulls(persons, PERSON_KEY).select(*PERSON_KEY, *person_cols)
    vehicle_rows = drop_nulls(units, UNIT_KEY).select(*UNIT_KEY, *vehicle_cols)

    with low_disk_mode(charges.sparkSession):
        charge_rows = materialize(
            repartition_for_aggregation(charge_rows, PERSON_KEY).distinct(), "charged"
        )
        person_rows = materialize(
            semi_join(person_rows, charge_rows, PERSON_KEY).distinct(), "people"
        )
        vehicle_rows = materialize(
            semi_join(vehicle_rows, charge_rows, UNIT_KEY).distinct(), "vehicles"
        )

        person_key_counts = count_rows_per_key(
            {"left_rows": charge_rows, "right_rows": person_rows}, PERSON_KEY
        )
        person_key_counts = materialize(
            person_key_counts.filter("left_rows > 0 AND right_rows > 0"), "sizes"
        )
        side_counts = [
            person_key_counts.selectExpr(
                *UNIT_KEY, "left_rows * right_rows AS left_rows"
            ),
            vehicle_rows.selectExpr(*UNIT_KEY, "1L AS right_rows"),
        ]
        totals = (F.sum(side).alias(side) for side in ("left_rows", "right_rows"))
        unit_key_counts = aggregate_per_vehicle(union_all(side_counts), *totals)
        details = many_to_many_join(
            charge_rows, person_rows, PERSON_KEY, person_key_counts
        )
        details = many_to_many_join(details, vehicle_rows, UNIT_KEY, unit_key_counts)
    return details.select(*CHARGES.columns, *vehicle_cols, *person_cols)


def licence_conditions(
    units: DataFrame, endorsements: DataFrame, restrictions: DataFrame
) -> DataFrame:
    """Return every vehicle with sorted arrays of its driver's licence endorsements and restrictions.

    The arrays are deduplicated, so their size is bounded by label cardinality, not row count.
    """

    def select_known_conditions(df: DataFrame, column: str) -> DataFrame:
        known = df.filter(conditions.is_known(column, labels.NO_LICENCE_CONDITION))
        return known.select(*UNIT_KEY, column)

    combined = union_all(
        [
            units.selectExpr(*UNIT_KEY, "true AS is_vehicle"),
            select_known_conditions(endorsements, "drvr_lic_endors_id"),
            select_known_conditions(restrictions, "drvr_lic_restric_id"),
        ]
    )
    condition_lists = aggregate_per_vehicle(
        combined,
        expr("bool_or(is_vehicle) AS is_vehicle"),
        expr("sort_array(collect_set(drvr_lic_endors_id)) AS endorsement_list"),
        expr("sort_array(collect_set(drvr_lic_restric_id)) AS restriction_list"),
    )
    return condition_lists.filter("is_vehicle").drop("is_vehicle")
