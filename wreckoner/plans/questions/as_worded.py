"""Literal interpretations of the questions that the standard report simplifies.

The standard analyses are left unchanged so that figures stay comparable over time. These variants
count each vehicle and person once, check for deaths where the question requires it, and parse
damage levels as numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    substring_index,
    when,
)

from wreckoner.functions import conditions, labels
from wreckoner.operators.cleaning import select_distinct_non_null, drop_nulls
from wreckoner.operators.counting import bitmap_bit_sql, bitmap_bucket_sql
from wreckoner.operators.ranking import filter_by_row_number_per_group, filter_by_rank
from wreckoner.operators.skew import repartition_unless_skewed, skew_join
from wreckoner.plans.questions import common
from wreckoner.plans.vehicles import casualty_counts, aggregate_per_vehicle
from wreckoner.schema import CRASH_KEY, PERSON_KEY, UNIT_KEY


def fatal_crashes_by_gender(persons: DataFrame) -> DataFrame:
    """Question 1: count crashes, crashes fatal to that gender, and deaths for each gender.

    All three are distinct counts, computed in a single pass using bucketed bitmaps of crash ids.
    """
    is_killed = conditions.null_as_false(col("prsn_injry_sev_id") == labels.KILLED)
    # Survivors need no person key; nulling it leaves far fewer rows to shuffle after partial
    # aggregation.
    crash_bitmaps = persons.select(
        col("prsn_gndr_id").alias("gender"),
        expr(f"{bitmap_bucket_sql('crash_id')} AS block"),
        expr(f"{bitmap_bit_sql('crash_id')} AS crashes"),
        is_killed.alias("killed"),
        when(is_killed, col("unit_nbr")).alias("unit_nbr"),
        when(is_killed, col("prsn_nbr")).alias("prsn_nbr"),
    )
    has_person_key = "unit_nbr IS NOT NULL AND prsn_nbr IS NOT NULL"
    return (
        crash_bitmaps.groupBy("gender", "block", "killed", "unit_nbr", "prsn_nbr")
        .agg(expr("bit_or(crashes) AS crashes"))
        .groupBy("gender", "block")
        .agg(
            expr("bit_count(bit_or(crashes)) AS crash_count"),
            expr(
                "bit_count(bit_or(crashes) FILTER (WHERE killed)) AS fatal_crash_count"
            ),
            expr(
                f"sum(bit_count(crashes)) FILTER (WHERE {has_person_key}) AS killed_count"
            ),
        )
        .groupBy("gender")
        .agg(
            *(
                expr(f"coalesce(sum({measure}), 0) AS {measure}")
                for measure in ("crash_count", "fatal_crash_count", "killed_count")
            )
        )
    )


def makes_by_casualty_rank(
    units: DataFrame, first: int = 5, last: int = 15
) -> DataFrame:
    """Question 4: return the known makes ranked ``first`` to ``last`` by injuries plus deaths."""
    units_with_make = units.filter(
        conditions.is_known("veh_make_id", labels.UNKNOWN_LABELS)
    )
    totals = (
        aggregate_per_vehicle(
            units_with_make, *casualty_counts(), also_by=["veh_make_id"]
        )
        .groupBy(col("veh_make_id").alias("make"))
        .agg(F.sum("deaths").alias("deaths"), F.sum("injuries").alias("injuries"))
        .withColumn("casualties", col("deaths") + col("injuries"))
    )
    return filter_by_rank(totals, "casualties", first, last, "casualty_rank")


def ethnicity_shares_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Question 5: compute each ethnic group's share of the people in each body style.

    ``lift`` is that share divided by the group's share across all styles.
    """
    people = common.persons_with_body_style(
        units.filter(
            conditions.is_known("veh_body_styl_id", labels.UNKNOWN_BODY_STYLES)
        ),
        drop_nulls(persons, PERSON_KEY).filter(
            conditions.is_known("prsn_ethnicity_id", labels.UNKNOWN_LABELS)
        ),
    )
    counts = people.groupBy("body_style", "ethnicity").agg(
        count_distinct(*PERSON_KEY).alias("person_count")
    )

    # Each window partition holds one row per label, regardless of the number of people.
    style_window = Window.partitionBy("body_style")
    total = F.sum("person_count")
    style_share = col("person_count") / total.over(style_window)
    overall_share = (
        total.over(Window.partitionBy("ethnicity")) / counts.agg(total).scalar()
    )
    rank = F.rank().over(style_window.orderBy(desc("person_count")))
    return counts.withColumns(
        {
            "style_share": style_share,
            "lift": style_share / overall_share,
            "ethnicity_rank": rank.cast("bigint"),
        }
    )


def car_alcohol_share_by_zip(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Question 6: compute the car crash count and alcohol-related share per five-digit ZIP code."""
    cars = aggregate_per_vehicle(
        units.filter(conditions.has_body_style("CAR")),
        conditions.any_true(conditions.involves_alcohol()).alias("alcohol"),
    )
    driver_zips = persons.filter(
        col("drvr_zip").rlike(r"\A[0-9]{5}(-[0-9]{4})?\z")
    ).select(*UNIT_KEY, substring_index("drvr_zip", "-", 1).alias("zip"))
    counts = (
        skew_join(driver_zips, cars, UNIT_KEY)
        .groupBy("zip", "crash_id")
        .agg(bool_or("alcohol").alias("alcohol"))
        .groupBy("zip")
        .agg(
            count("*").alias("crash_count"),
            count_if("alcohol").alias("alcohol_crash_count"),
        )
    )
    # An unpartitioned window is safe here: there are at most 100,000 five-digit ZIP codes.
    rank = F.rank().over(Window.orderBy(desc("alcohol_crash_count")))
    return counts.withColumns(
        {
            "alcohol_share": col("alcohol_crash_count") / col("crash_count"),
            "alcohol_rank": rank.cast("bigint"),
        }
    )


def heavy_damage_no_property_loss(
    units: DataFrame, damages: DataFrame, above_level: int = 4
) -> DataFrame:
    """Question 7: return crashes with a heavily damaged insured car and no property loss."""
    level = greatest(
        conditions.damage_level("veh_dmag_scl_1_id"),
        conditions.damage_level("veh_dmag_scl_2_id"),
    )
    heavy_damage_crashes = (
        drop_nulls(units, CRASH_KEY)
        .filter(
            conditions.has_body_style("CAR")
            & conditions.is_insured()
            & (level > above_level)
        )
        .groupBy("crash_id")
        .agg(F.max(level).alias("max_level"))
    )
    crashes_with_loss = select_distinct_non_null(
        damages.filter(~conditions.indicates_no_damage()), CRASH_KEY
    )
    return heavy_damage_crashes.join(crashes_with_loss, CRASH_KEY, "left_anti")


def speeding_makes_per_state(
    units: DataFrame, charges: DataFrame, persons: DataFrame, n: int = 5
) -> DataFrame:
    """Question 8: return the top ``n`` makes by licensed speeders in each registration state."""
    unit_attrs = units.selectExpr(
        *UNIT_KEY, "veh_lic_state_id AS state", "veh_make_id AS make"
    )
    has_state_and_make = (col("state") != labels.NOT_AVAILABLE) & (
        col("make") != labels.NOT_AVAILABLE
    )
    vehicles = repartition_unless_skewed(
        unit_attrs.filter(has_state_and_make), UNIT_KEY
    ).distinct()
    speeding = common.licensed_speeders(charges, persons).selectExpr(
        *UNIT_KEY, "true AS speeding"
    )
    counts = (
        vehicles.join(speeding.distinct(), UNIT_KEY, "left")
        .groupBy("state", "make")
        .agg(
            count("*").alias("vehicle_count"), count("speeding").alias("speeding_count")
        )
        .filter(col("speeding_count") > 0)
        .withColumn("speeding_share", col("speeding_count") / col("vehicle_count"))
    )
    return filter_by_row_number_per_group(
        counts, "state", "speeding_count", "make", 1, n, "make_position"
    )
