"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
)

from wreckoner.functions import conditions
from wreckoner.functions.times import seconds_between
from wreckoner.operators.cleaning import drop_nulls

# A HyperLogLog (HLL) sketch with 2^n registers has a standard error of 1.04 / sqrt(2^n).
_ZIP_SKETCH_BITS = 13
_MONTH_SKETCH_BITS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Parallelism of the intermediate merge of per-task frequent-item sketches.
_MERGE_PARTITIONS = 256


def _estimate_distinct_count(sketch_col: str) -> Column:
    # An unmerged sketch's estimate depends on insertion order. A self-union leaves only the
    # registers, which makes the estimate independent of row order and duplicates.
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))


def approx_crashes_by_zip(persons: DataFrame) -> DataFrame:
    """Estimate distinct crashes per home ZIP code and gender, with a standard error of about 1.2%.

    Counts up to a few hundred are exact or nearly so.
    """
    return (
        drop_nulls(persons, ["crash_id", "drvr_zip"])
        .groupBy(col("drvr_zip").alias("zip"), col("prsn_gndr_id").alias("gender"))
        .agg(hll_sketch_agg("crash_id", _ZIP_SKETCH_BITS).alias("crashes"))
        .select(
            "zip", "gender", _estimate_distinct_count("crashes").alias("crash_estimate")
        )
    )


def monthly_vehicle_sketches(units: DataFrame) -> DataFrame:
    """Build an HLL sketch of distinct ``vehicles`` per ``crash_month``, at most 33 KB each."""
    return (
        drop_nulls(units.filter(conditions.has_usable_vin()), ["crash_ts"])
        .groupBy(trunc("crash_ts", "month").alias("crash_month"))
        .agg(hll_sketch_agg("vin", _MONTH_SKETCH_BITS).alias("vehicles"))
    )


def vehicles_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per month, year and 'all', with a standard error of about 0.6%.

    Only the monthly sketches are read. A month may have several, e.g. one per ingestion batch.
    """
    month, year = (date_format("crash_month", fmt) for fmt in ("yyyy-MM", "yyyy"))
    return (
        sketches.withColumn("period_name", explode(array(month, year, lit("all"))))
        .groupBy("period_name")
        .agg(hll_union_agg("vehicles").alias("vehicles"))
        .select(
            "period_name",
            _estimate_distinct_count("vehicles").alias("vehicle_estimate"),
        )
    )


def approx_frequent_charges(
    charges: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return charge descriptions with a frequency of at least ``min_share``, with estimated counts.

    Regardless of row order, there are no false negatives, nothing below ``min_share - error`` is
    reported, and each estimate is off by less than ``error`` times the number of charges.
    """
    # A sketch that tracks m items is off by at most 3.5 / m of the rows: half of ``error`` here.
    max_items_tracked = ceil(7 / error)
    share_threshold = min_share - error / 2
    max_results = ceil(1 / (min_share - error))
    merged = (
        drop_nulls(charges, ["charge"])
        .selectExpr("charge", f"spark_partition_id() % {_MERGE_PARTITIONS} AS merger")
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(charge, {max_items_tracked}) AS sketch"),
            expr("count(*) AS charges"),
        )
        # Group by a constant so empty partitions emit no sketch; Spark can't merge an empty one.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            expr("sum(charges) AS charges"),
        )
    )
    return (
        merged.selectExpr(
            "charges", f"inline(approx_top_k_estimate(sketch, {max_results}))"
        )
        .filter(col("count") >= col("charges") * share_threshold)
        .selectExpr("item AS charge", "count AS row_estimate")
    )


def approx_filing_delay(units: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 filing delay in seconds per crash month.

    Each percentile is an observed value with a rank error of at most 0.05%.
    """
    delay = seconds_between(col("crash_ts"), col("filed_ts"))
    return (
        drop_nulls(units, ["crash_ts", "filed_ts"])
        .select(trunc("crash_ts", "month").alias("crash_month"), delay.alias("delay"))
        .groupBy("crash_month")
        .agg(
            count("*").alias("row_count"),
            percentile_approx("delay", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "delays"
            ),
        )
        .selectExpr(
            "crash_month",
            "row_count",
            "delays[0] AS p50_seconds",
            "delays[1] AS p90_seconds",
            "delays[2] AS p99_seconds",
        )
    )
