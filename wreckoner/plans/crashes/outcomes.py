"""Casualty outcomes by vehicle type and crash circumstances."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from wreckoner.functions import conditions, labels
from wreckoner.operators.cleaning import drop_duplicates, drop_nulls
from wreckoner.operators.combining import union_all
from wreckoner.operators.counting import (
    count_distinct_keys,
    bitmap_bit_sql,
    bitmap_bucket_sql,
)
from wreckoner.operators.skew import estimate_aggregation_partitions
from wreckoner.plans.vehicles import casualty_counts, aggregate_per_vehicle
from wreckoner.schema import CRASH_KEY, UNIT_KEY

# Maps each cube dimension to the bit it sets in ``total_level`` when it is rolled up.
_CUBE_LEVELS = {"crash_year": 4, "make": 2, "body_style": 1}

# Maps each circumstance column to the prefix used for its items in an itemset.
_CIRCUMSTANCES = {
    "veh_body_styl_id": "style",
    "contrib_factr_1_id": "factor",
    "contrib_factr_2_id": "factor",
    "veh_dmag_scl_1_id": "damage",
    "fin_resp_type_id": "cover",
    "outcome": "outcome",
}


def casualty_cube(units: DataFrame) -> DataFrame:
    """Build a cube of exact crash, vehicle and fatal crash counts by year, make and body style.

    ``total_level`` is a grouping ID that distinguishes subtotal nulls from nulls in the data.
    Distinct counts are not additive, so each crash and vehicle must be counted once in every cell
    it belongs to. Rows are first partitioned by crash ID bucket and unit number so the eightfold
    expansion is never shuffled, with enough partitions to avoid spilling.
    """
    dimensions = list(_CUBE_LEVELS)
    bitmap_keys = ["block", "unit_nbr"]
    bitmap_aggs = [expr("bit_or(crashes) AS crashes"), expr("bit_or(fatal) AS fatal")]
    bitmaps_df = (
        drop_nulls(units, UNIT_KEY)
        .selectExpr(
            f"{bitmap_bucket_sql('crash_id')} AS block",
            f"{bitmap_bit_sql('crash_id')} AS crashes",
            # Emit each row at vehicle grain and, with a null unit number, at crash grain.
            "explode(array(unit_nbr, NULL)) AS unit_nbr",
            "year(crash_ts) AS crash_year",
            "veh_make_id AS make",
            "veh_body_styl_id AS body_style",
            "death_cnt",
        )
        .withColumn("fatal", when(conditions.has_death(), col("crashes")).otherwise(0))
        .groupBy(*bitmap_keys, *dimensions)
        .agg(*bitmap_aggs)
        .repartition(
            estimate_aggregation_partitions(units, groups_per_row=2 * 8), *bitmap_keys
        )
    )
    masked_dimensions = {
        name: expr(f"if(total_level & {bit} = 0, {name}, NULL)")
        for name, bit in _CUBE_LEVELS.items()
    }
    return (
        bitmaps_df.selectExpr("*", "explode(sequence(0, 7)) AS total_level")
        .withColumns(masked_dimensions)
        .groupBy(*bitmap_keys, "total_level", *dimensions)
        .agg(*bitmap_aggs)
        .groupBy("total_level", *dimensions)
        .agg(
            expr("sum(if(unit_nbr IS NULL, bit_count(crashes), 0)) AS crash_count"),
            expr("sum(if(unit_nbr IS NULL, 0, bit_count(crashes))) AS vehicle_count"),
            expr("sum(if(unit_nbr IS NULL, bit_count(fatal), 0)) AS fatal_crash_count"),
        )
    )


def factor_outcomes(units: DataFrame) -> DataFrame:
    """Return vehicle, crash and casualty counts and relative fatality risk per contributing factor.

    The risk is relative to all other vehicles, and null if none of those had a death.
    """
    factor_sets = [
        collect_set(conditions.null_if_unknown(column, labels.NO_ENTRY_LABELS))
        for column in ("contrib_factr_1_id", "contrib_factr_2_id")
    ]
    # Factors are deduplicated per vehicle, however many rows the vehicle has.
    vehicles_df = aggregate_per_vehicle(
        units, *casualty_counts(), array_union(*factor_sets).alias("factors")
    )
    exploded_df = vehicles_df.selectExpr(
        "*",
        "explode(factors) AS factor",
        "1 AS vehicle_count",
        "int(deaths > 0) AS fatal",
    )
    sum_cols = ["vehicle_count", "deaths", "injuries", "fatal"]
    per_factor_df = count_distinct_keys(
        exploded_df, ["factor"], CRASH_KEY, "crash_count", sum_cols
    )

    def count_vehicles(df: DataFrame) -> Column:
        return count_distinct_keys(df, [], UNIT_KEY, "vehicles").scalar()

    baseline_risk = try_divide(
        count_vehicles(units.filter(conditions.has_death())) - col("fatal"),
        count_vehicles(units) - col("vehicle_count"),
    )
    factor_risk = col("fatal") / col("vehicle_count")
    return per_factor_df.withColumn(
        "relative_risk", try_divide(factor_risk, baseline_risk)
    ).select(
        "factor", "vehicle_count", "crash_count", "deaths", "injuries", "relative_risk"
    )


def collision_style_matrix(units: DataFrame) -> DataFrame:
    """Count collisions per pair of body styles, and how often the first vehicle had a casualty.

    Vehicle pairs are counted by multiplying each crash's per-style vehicle counts, so the work per
    crash is bounded by the size of the matrix, however many vehicles are involved.
    """
    vehicles_df = aggregate_per_vehicle(
        units,
        F.min("veh_body_styl_id").alias("body_style"),
        conditions.any_true(conditions.has_casualty()).alias("hurt"),
    )
    crashes_df = (
        drop_nulls(vehicles_df, ["body_style"])
        .groupBy("crash_id", "body_style")
        .agg(count("*").alias("vehicles"), count_if("hurt").alias("hurt"))
        .groupBy("crash_id")
        .agg(
            collect_list(struct("body_style", "vehicles", "hurt")).alias(
                "one_per_style"
            )
        )
    )
    return (
        crashes_df.selectExpr("inline(one_per_style)", "one_per_style")
        .selectExpr("body_style", "vehicles", "hurt", "explode(one_per_style) AS other")
        .withColumn(
            "partners", expr("other.vehicles - int(other.body_style = body_style)")
        )
        .filter("partners > 0")
        .groupBy("body_style", col("other.body_style").alias("other_style"))
        .agg(
            expr("sum(vehicles * partners) AS pair_count"),
            expr("sum(hurt * partners) AS hurt_pair_count"),
            expr("count(*) AS crash_count"),
        )
    )


def motorcycle_endorsement_gap(
    units: DataFrame, endorsements: DataFrame, charges: DataFrame
) -> DataFrame:
    """Count motorcycles with a death or a charge by the rider's endorsement status.

    The status is 'endorsed', 'not_endorsed' or 'unknown'.
    """
    endorsement_col = "drvr_lic_endors_id"
    flags_df = union_all(
        [
            units.select(
                *UNIT_KEY,
                conditions.has_body_style("MOTORCYCLE").alias("motorcycle"),
                conditions.has_death().alias("fatal"),
            ).filter("motorcycle OR fatal"),
            endorsements.filter(
                conditions.is_known(endorsement_col, labels.UNKNOWN_LABELS)
            ).select(
                *UNIT_KEY, col(endorsement_col).contains("MOTORCYCLE").alias("endorsed")
            ),
            charges.selectExpr(*UNIT_KEY, "true AS charged"),
        ]
    )
    flag_aggs = (
        bool_or(flag).alias(flag)
        for flag in ("motorcycle", "fatal", "endorsed", "charged")
    )
    status = (
        when(col("endorsed"), "endorsed")
        .when(~col("endorsed"), "not_endorsed")
        .otherwise("unknown")
    )
    return (
        aggregate_per_vehicle(flags_df, *flag_aggs)
        .filter("motorcycle")
        .groupBy(status.alias("status"))
        .agg(
            count("*").alias("vehicle_count"),
            count_if("fatal").alias("fatal_count"),
            count_if("charged").alias("charged_count"),
        )
        .withColumn("fatal_share", col("fatal_count") / col("vehicle_count"))
    )


def circumstance_itemsets(units: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find frequent itemsets of circumstances in at least ``min_support`` of the distinct rows.

    Rows with identical circumstances are first aggregated into one basket. A basket has at most
    six items, so all its subsets can be counted in one pass without iterative candidate generation.
    """
    outcome = when(conditions.has_death(), "fatal").when(
        conditions.has_injury(), "injury"
    )
    baskets_df = (
        drop_duplicates(units)
        .withColumn("outcome", outcome)
        .groupBy(*_CIRCUMSTANCES)
        .count()
    )
    total_cases = baskets_df.agg(F.sum("count")).scalar()
    items = [
        concat(
            lit(f"{prefix}="),
            conditions.null_if_unknown(column, labels.NO_ENTRY_LABELS),
        )
        for column, prefix in _CIRCUMSTANCES.items()
    ]
    return (
        baskets_df.withColumn(
            "items", sort_array(array_distinct(array_compact(array(items))))
        )
        .selectExpr(
            "count",
            "items",
            "explode(sequence(0, shiftleft(1, size(items)) - 1)) AS bits",
        )
        .filter("bits > 0")
        .selectExpr(
            "count",
            "filter(items, (item, place) -> getbit(bits, place) = 1) AS itemset",
        )
        .groupBy("itemset")
        .agg(F.sum("count").alias("case_count"))
        .withColumn("cases", total_cases)
        .filter(col("case_count") >= col("cases") * lit(Decimal(str(min_support))))
        .selectExpr("itemset", "case_count", "case_count / cases AS support")
    )
