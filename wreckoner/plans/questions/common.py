"""Aggregations and filters shared by the variants of the eight questions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from wreckoner.functions import conditions
from wreckoner.operators.cleaning import drop_nulls
from wreckoner.operators.counting import count_distinct_keys
from wreckoner.operators.skew import repartition_unless_skewed, skew_join, semi_join
from wreckoner.schema import CRASH_KEY, PERSON_KEY, UNIT_KEY


def crashes_per_licence_state(persons: DataFrame, gender: str) -> DataFrame:
    """Count distinct crashes involving a person of ``gender`` per licence state."""
    matching_persons = persons.filter(col("prsn_gndr_id") == gender)
    crash_states = matching_persons.selectExpr("crash_id", "drvr_lic_state_id AS state")
    return count_distinct_keys(crash_states, ["state"], CRASH_KEY, "crash_count")


def injuries_in_fatal_vehicles(units: DataFrame) -> DataFrame:
    """Sum injuries per make over unit rows with a death, including duplicate rows."""
    return (
        units.filter(conditions.has_death())
        .groupBy(col("veh_make_id").alias("make"))
        .agg(F.sum("tot_injry_cnt").alias("injury_count"))
    )


def persons_with_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Join each person row's key and ``ethnicity`` to its vehicle's distinct body styles."""
    styles = repartition_unless_skewed(
        drop_nulls(units.select(*UNIT_KEY, "veh_body_styl_id")), UNIT_KEY
    ).distinct()
    people = drop_nulls(persons, ["prsn_ethnicity_id"]).select(
        *PERSON_KEY, "prsn_ethnicity_id"
    )
    return skew_join(people, styles, UNIT_KEY).withColumnsRenamed(
        {"veh_body_styl_id": "body_style", "prsn_ethnicity_id": "ethnicity"}
    )


def person_rows_per_style_and_ethnicity(
    units: DataFrame, persons: DataFrame
) -> DataFrame:
    """Count person rows per ``body_style`` and ``ethnicity``, including duplicate rows."""
    people = persons_with_body_style(units, persons)
    return people.groupBy("body_style", "ethnicity").agg(
        count("*").alias("person_count")
    )


def alcohol_crashes_per_zip(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Count distinct crashes per ZIP code with alcohol as a factor in the person's own vehicle."""
    driver_zips = drop_nulls(persons.select(*UNIT_KEY, col("drvr_zip").alias("zip")))
    return (
        semi_join(driver_zips, units.filter(conditions.involves_alcohol()), UNIT_KEY)
        .groupBy("zip")
        .agg(count_distinct("crash_id").alias("crash_count"))
    )


def damaged_insured_cars(
    units: DataFrame, above: str, unknown_labels: Sequence[str]
) -> DataFrame:
    """Return car rows that mention insurance, with a known damage scale sorting after ``above``."""
    return units.filter(
        conditions.has_body_style("CAR")
        & conditions.mentions_insurance()
        & (
            conditions.is_known_and_greater("veh_dmag_scl_1_id", above, unknown_labels)
            | conditions.is_known_and_greater(
                "veh_dmag_scl_2_id", above, unknown_labels
            )
        )
    )


def filter_charges_by_licence(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Return the charges against persons recorded with a full licence."""
    return semi_join(charges, persons.filter(conditions.is_licensed()), PERSON_KEY)


def licensed_speeders(charges: DataFrame, persons: DataFrame) -> DataFrame:
    """Return the person key of each speeding charge against a licensed person."""
    speeding_charges = charges.filter(conditions.is_speeding_charge()).select(
        *PERSON_KEY
    )
    return filter_charges_by_licence(speeding_charges, persons)


def speeding_vehicle_rows(
    units: DataFrame, charges: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return the key, make, colour and state of every unit row matching ``licensed_speeders``."""
    unit_attrs = units.select(
        *UNIT_KEY, "veh_make_id", "veh_color_id", "veh_lic_state_id"
    )
    return semi_join(unit_attrs, licensed_speeders(charges, persons), UNIT_KEY)


def vehicles_per_make(units: DataFrame) -> DataFrame:
    """Count distinct non-null vehicle keys per make."""
    # After a join on the vehicle key, the built-in count_distinct needs no further large shuffle.
    by_make = units.groupBy(col("veh_make_id").alias("make"))
    return by_make.agg(count_distinct(*UNIT_KEY).alias("vehicle_count"))
