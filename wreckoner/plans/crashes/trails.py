"""Track vehicles across crashes by vehicle identification number (VIN)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    sort_array,
)

from wreckoner.functions import conditions
from wreckoner.functions.times import (
    MICROS_PER_SECOND,
    wall_clock_micros,
    floor_to_multiple,
)
from wreckoner.operators import ordered
from wreckoner.operators.cleaning import select_distinct_non_null, drop_nulls
from wreckoner.operators.graph import connected_components
from wreckoner.operators.pairs import generate_blocked_pairs
from wreckoner.operators.skew import skew_join
from wreckoner.schema import CRASH_KEY
from wreckoner.sources.scratch import materialize


def _select_identified_vehicles(units: DataFrame, *columns: str) -> DataFrame:
    """Select ``vin``, ``crash_id`` and ``columns`` where the VIN is usable and none is null."""
    return drop_nulls(
        units.filter(conditions.has_usable_vin()).select("vin", "crash_id", *columns)
    )


def _find_multi_crash_vehicles(vehicle_crashes: DataFrame) -> DataFrame:
    """Return each ``vin`` found in multiple crashes, with its minimum crash ID as ``anchor``."""
    multi_crash_vins = (
        vehicle_crashes.groupBy("vin")
        .agg(F.min("crash_id").alias("anchor"), F.max("crash_id").alias("highest"))
        .filter("anchor < highest")
        .drop("highest")
    )
    return materialize(multi_crash_vins, "shared-vehicles")


def repeat_vehicles(units: DataFrame) -> DataFrame:
    """Return each vehicle's crashes after its first, with the previous crash and gap in days."""
    vehicle_crashes = _select_identified_vehicles(units, "crash_ts")
    crashes = ordered.apply_window_functions(
        vehicle_crashes.groupBy("vin", "crash_id").agg(
            F.min("crash_ts").alias("crash_ts")
        ),
        ["vin"],
        ["crash_ts", "crash_id"],
        {
            "crash_nbr": ordered.position(),
            "previous_crash_id": ordered.lag("crash_id"),
            "previous_ts": ordered.lag("crash_ts"),
        },
        sample_from=vehicle_crashes,
    )
    return crashes.filter("crash_nbr > 1").selectExpr(
        "vin",
        "crash_id",
        "crash_ts",
        "crash_nbr",
        "previous_crash_id",
        "datediff(CAST(crash_ts AS date), CAST(previous_ts AS date)) AS gap_days",
    )


def twice_reported_crashes(units: DataFrame, minutes: float = 30) -> DataFrame:
    """Return pairs of crashes that involve the same vehicle at most ``minutes`` apart.

    Timestamps are bucketed into overlapping windows of twice that length, and comparisons are
    blocked by VIN and window. All crashes in the same half of a window match each other, so the
    number of comparisons is at most linear in the input rows and matches.
    """
    max_gap_micros = int(minutes * 60 * MICROS_PER_SECOND)
    slide_micros = (max_gap_micros // MICROS_PER_SECOND + 1) * MICROS_PER_SECOND
    vehicle_crashes = _select_identified_vehicles(units, "crash_ts")
    multi_crash_vins = _find_multi_crash_vehicles(vehicle_crashes).select("vin")

    # The closest two timestamps either share a second or are the max and min of their seconds.
    # Two timestamps per crash and second therefore suffice, so window length bounds the array size.
    per_second_bounds = (
        skew_join(vehicle_crashes, multi_crash_vins, ["vin"], "left_semi")
        .withColumn("micros", wall_clock_micros(col("crash_ts")))
        .groupBy(
            "vin",
            "crash_id",
            floor_to_multiple(
                col("micros"), min(max_gap_micros + 1, MICROS_PER_SECOND)
            ),
        )
        .agg(array_distinct(array(F.min("micros"), F.max("micros"))).alias("ends"))
        .selectExpr("vin", "crash_id", "explode(ends) AS micros")
    )
    window_start = floor_to_multiple(col("micros"), slide_micros)
    block_key = ["vin", "window"]
    block_entries = (
        per_second_bounds.withColumn(
            "window", explode(array(window_start - slide_micros, window_start))
        )
        .groupBy(*block_key, "crash_id")
        .agg(
            expr(
                "struct(crash_id, collect_list(struct(micros, crash_id)) AS times) AS entry"
            )
        )
    )
    block_entries = materialize(block_entries, "visits")
    block_sizes = (
        block_entries.groupBy(*block_key)
        .agg(count("*").alias("size"))
        .filter("size > 1")
    )
    candidates = materialize(
        skew_join(block_entries, block_sizes, block_key), "meetings"
    )
    min_gap_sql = """array_min(zip_with(merged, slice(merged, 2, size(merged)),
        (this, next) -> if(this.crash_id != next.crash_id, next.micros - this.micros, NULL)))"""
    return (
        generate_blocked_pairs(candidates, block_key)
        .withColumn("merged", sort_array(concat("a.times", "b.times")))
        .selectExpr(
            "a.crash_id", "b.crash_id AS other_crash_id", "vin", f"{min_gap_sql} AS gap"
        )
        .filter(col("gap") <= max_gap_micros)
        .groupBy("crash_id", "other_crash_id")
        .agg(
            count_distinct("vin").alias("shared_vehicles"),
            expr(f"min(gap) DIV {MICROS_PER_SECOND} AS gap_seconds"),
        )
    )


def linked_crash_groups(units: DataFrame) -> DataFrame:
    """Assign every crash to its connected component, where shared vehicles link crashes.

    Each vehicle adds an edge from each of its crashes to its minimum crash ID, which yields the
    same components as adding an edge for every pair.
    """
    vehicle_crashes = _select_identified_vehicles(units)
    multi_crash_vins = _find_multi_crash_vehicles(vehicle_crashes)
    edges = skew_join(vehicle_crashes, multi_crash_vins, ["vin"]).selectExpr(
        "crash_id AS a", "anchor AS b"
    )
    components = connected_components(edges.filter("a != b").distinct())

    vehicles_per_anchor = multi_crash_vins.groupBy(col("anchor").alias("node")).agg(
        count("*").alias("vehicles")
    )
    component_stats = (
        components.join(vehicles_per_anchor, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("group_id"),
            count("*").alias("crash_count"),
            F.sum("vehicles").alias("shared_vehicles"),
        )
    )
    linked_crashes = skew_join(
        components, component_stats, ["component"]
    ).withColumnRenamed("node", "crash_id")
    return (
        select_distinct_non_null(units, CRASH_KEY)
        .join(linked_crashes, CRASH_KEY, "left")
        .selectExpr(
            "crash_id",
            "coalesce(group_id, crash_id) AS group_id",
            "coalesce(crash_count, 1) AS crash_count",
            "coalesce(shared_vehicles, 0) AS shared_vehicles",
        )
    )
