"""Standard report implementations of the eight questions.

Labels are used exactly as recorded, so 'NA' is a valid state or make unless a question excludes
it. Ties at a top-N cutoff are broken by label in ascending order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    col,
    collect_set,
    count,
    count_distinct,
    inline,
    size,
    struct,
)

from wreckoner.functions import conditions, labels
from wreckoner.operators.cleaning import (
    select_distinct_non_null,
    drop_duplicates,
    drop_nulls,
)
from wreckoner.operators.counting import count_distinct_keys
from wreckoner.operators.ranking import (
    filter_by_top_keys,
    nth_per_group,
    filter_by_rank,
    top_n,
)
from wreckoner.operators.skew import repartition_unless_skewed
from wreckoner.plans.questions import common
from wreckoner.plans.vehicles import aggregate_per_vehicle
from wreckoner.schema import CRASH_KEY, UNIT_KEY
from wreckoner.sources.scratch import materialize


def crashes_by_gender(persons: DataFrame, gender: str = "MALE") -> DataFrame:
    """Question 1: count crashes involving a person of ``gender``, whether injured or not."""
    matching_persons = persons.filter(col("prsn_gndr_id") == gender)
    return count_distinct_keys(matching_persons, [], CRASH_KEY, "crash_count")


def vehicles_by_body_style(units: DataFrame, style: str = "MOTORCYCLE") -> DataFrame:
    """Question 2: count distinct vehicle rows whose body style contains ``style``.

    Rows for the same vehicle are counted separately if they differ in any column.
    """
    matching_units = drop_duplicates(units.filter(conditions.has_body_style(style)))
    return matching_units.agg(count("*").alias("vehicle_count"))


def top_state_by_gender(persons: DataFrame, gender: str = "FEMALE") -> DataFrame:
    """Question 3: find the licence state with the most crashes involving a person of ``gender``."""
    return top_n(
        common.crashes_per_licence_state(persons, gender), "crash_count", "state", 1
    )


def makes_by_injury_rank(units: DataFrame, first: int = 5, last: int = 15) -> DataFrame:
    """Question 4: return makes ranked ``first`` to ``last`` by injuries in vehicles with a death.

    Totals exclude deaths, and rows are not deduplicated. Tied makes share a rank.
    """
    injury_totals = common.injuries_in_fatal_vehicles(units)
    return filter_by_rank(injury_totals, "injury_count", first, last, "injury_rank")


def ethnicity_by_body_style(
    units: DataFrame, persons: DataFrame, position: int = 1
) -> DataFrame:
    """Question 5: return the ethnic group ranked ``position`` by person count per body style.

    Unknown body styles and ethnic groups are excluded.
    """
    counts = common.person_rows_per_style_and_ethnicity(
        units.filter(
            conditions.is_known("veh_body_styl_id", labels.UNKNOWN_BODY_STYLES)
        ),
        persons.filter(conditions.is_known("prsn_ethnicity_id", labels.UNKNOWN_LABELS)),
    )
    return nth_per_group(counts, "body_style", "person_count", "ethnicity", position)


def top_alcohol_zips(units: DataFrame, persons: DataFrame, n: int = 5) -> DataFrame:
    """Question 6: return the top ``n`` home ZIP codes by crashes where alcohol was a factor."""
    return top_n(
        common.alcohol_crashes_per_zip(units, persons), "crash_count", "zip", n
    )


def insured_no_property_damage(
    units: DataFrame,
    damages: DataFrame,
    above: str = "DAMAGED 4",
    unknown_scales: Sequence[str] = labels.UNKNOWN_DAMAGE_SCALES,
) -> DataFrame:
    """Question 7: count crashes with a no-property-damage note and a damaged, insured car.

    Damage scales are compared lexicographically, so 'NO DAMAGE' is above 'DAMAGED 4' unless it is
    listed in ``unknown_scales``, while 'DAMAGED 10' is below it.
    """
    damaged_cars = common.damaged_insured_cars(units, above, unknown_scales)
    no_damage_notes = damages.filter(conditions.indicates_no_damage())
    return (
        select_distinct_non_null(damaged_cars, CRASH_KEY)
        .join(
            select_distinct_non_null(no_damage_notes, CRASH_KEY), CRASH_KEY, "left_semi"
        )
        .agg(count("*").alias("crash_count"))
    )


def top_vehicle_colours(units: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` recorded colours by distinct vehicle count."""
    units_with_colour = units.filter(col("veh_color_id") != labels.NOT_AVAILABLE)
    colours = units_with_colour.selectExpr(*UNIT_KEY, "veh_color_id AS colour")
    counts = count_distinct_keys(colours, ["colour"], UNIT_KEY, "vehicle_count")
    return top_n(counts, "vehicle_count", "colour", n)


def top_offence_states(units: DataFrame, charges: DataFrame, n: int = 25) -> DataFrame:
    """Return the top ``n`` non-numeric registration states by vehicles' distinct citations."""
    valid_units = units.filter(conditions.is_non_numeric("veh_lic_state_id"))
    registrations = repartition_unless_skewed(
        valid_units.selectExpr(*UNIT_KEY, "veh_lic_state_id AS state"), UNIT_KEY
    )
    counts = (
        registrations.distinct()
        .join(_citations_per_vehicle(charges), UNIT_KEY)
        .groupBy("state")
        .agg(F.sum("citations").alias("offence_count"))
    )
    return top_n(counts, "offence_count", "state", n)


def _citations_per_vehicle(charges: DataFrame) -> DataFrame:
    return (
        repartition_unless_skewed(charges.select(*UNIT_KEY, "citation_nbr"), UNIT_KEY)
        .groupBy(*UNIT_KEY)
        .agg(count_distinct("citation_nbr").alias("citations"))
    )


def _aggregate_vehicle_counts(
    units: DataFrame, charges: DataFrame, persons: DataFrame
) -> DataFrame:
    """Compute the aggregates for question 8 with a single scan and shuffle of ``units``.

    The result zips three independent datasets: the ``vehicles`` count per ``colour``, the
    ``citations`` count per ``state``, and the attributes of each speeding vehicle (``speeder``).
    Each vehicle's attribute rows are deduplicated map-side, before the shuffle.
    """
    vehicle_attrs = units.selectExpr(
        *UNIT_KEY, "veh_make_id", "veh_color_id AS colour", "veh_lic_state_id AS state"
    )
    speeders = common.licensed_speeders(charges, persons).selectExpr(
        *UNIT_KEY, "true AS speeding"
    )
    return (
        aggregate_per_vehicle(vehicle_attrs, collect_set(struct("*")).alias("rows"))
        .join(_citations_per_vehicle(charges), UNIT_KEY, "left")
        .join(speeders.distinct(), UNIT_KEY, "left")
        .selectExpr(
            "citations",
            "array_distinct(rows.colour) AS colour",
            "array_distinct(rows.state) AS state",
            "if(speeding, rows, array()) AS speeder",
        )
        .withColumn("citations", array_repeat("citations", size("state")))
        .select(inline(arrays_zip("colour", "state", "citations", "speeder")))
        .groupBy("colour", "state", "speeder")
        .agg(count("colour").alias("vehicles"), F.sum("citations").alias("citations"))
    )


def top_speeding_makes(
    units: DataFrame,
    charges: DataFrame,
    persons: DataFrame,
    states: int = 25,
    colours: int = 10,
    makes: int = 5,
) -> DataFrame:
    """Question 8: find the top ``makes`` by vehicles with a licensed person charged with speeding.

    Only vehicles in the top ``colours`` and registered in the top ``states`` by offences count.
    """
    counts = materialize(
        _aggregate_vehicle_counts(units, charges, persons), "vehicle-tallies"
    )
    speeders = drop_nulls(counts, ["speeder"]).select("speeder.*")
    for key_col, is_eligible, measure, n in (
        ("colour", col("colour") != labels.NOT_AVAILABLE, "vehicles", colours),
        ("state", conditions.is_non_numeric("state"), "citations", states),
    ):
        eligible_counts = drop_nulls(counts.filter(is_eligible), [measure])
        totals = eligible_counts.groupBy(key_col).agg(F.sum(measure).alias(measure))
        speeders = filter_by_top_keys(
            speeders, key_col, top_n(totals, measure, key_col, n), key_col
        )
    return top_n(common.vehicles_per_make(speeders), "vehicle_count", "make", makes)
