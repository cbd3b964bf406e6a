"""Crash counts over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    hour,
    least,
    lit,
    product,
    sequence,
    trunc,
    unix_date,
)

from wreckoner.functions import conditions
from wreckoner.functions.times import calendar_months_between
from wreckoner.operators.cleaning import drop_nulls
from wreckoner.operators.counting import count_distinct_keys
from wreckoner.schema import CRASH_KEY
from wreckoner.sources.scratch import materialize

_MISDATED_SHARE = 0.0005

_BASELINE_DAYS = 28


def daily_crash_trend(
    units: DataFrame, spike_crashes: int = 10, spike_factor: float = 2
) -> DataFrame:
    """Count daily crashes per registration state, with a rolling 7-day sum and prior 28-day mean.

    A ``spike`` has at least ``spike_crashes`` and over ``spike_factor`` times that mean. Days
    without a crash count as 0. Window partitions hold one row per day, regardless of state size.
    """
    crash_dates = drop_nulls(
        units, ["crash_id", "crash_ts", "veh_lic_state_id"]
    ).selectExpr(
        "veh_lic_state_id AS state", "CAST(crash_ts AS date) AS crash_date", "crash_id"
    )
    daily_counts = count_distinct_keys(
        crash_dates, ["state", "crash_date"], CRASH_KEY, "crash_count"
    )
    state_window = Window.partitionBy("state").orderBy(unix_date("crash_date"))
    crash_count = col("crash_count")
    baseline_sum = coalesce(
        F.sum(crash_count).over(state_window.rangeBetween(-_BASELINE_DAYS, -1)), lit(0)
    )
    return daily_counts.withColumns(
        {
            "week_count": F.sum(crash_count).over(state_window.rangeBetween(-6, 0)),
            "baseline": baseline_sum / _BASELINE_DAYS,
        }
    ).withColumn(
        "spike",
        (crash_count >= spike_crashes) & (crash_count > spike_factor * col("baseline")),
    )


def weekly_risk_profile(units: DataFrame) -> DataFrame:
    """Count crashes per ``weekday`` (1 is Monday) and hour, with alcohol-related and fatal shares.

    Each crash is counted once, at its earliest timestamp.
    """
    crashes = (
        drop_nulls(units, CRASH_KEY)
        .groupBy("crash_id")
        .agg(
            F.min("crash_ts").alias("crash_ts"),
            conditions.any_true(conditions.involves_alcohol()).alias("alcohol"),
            conditions.any_true(conditions.has_death()).alias("fatal"),
        )
    )
    return (
        drop_nulls(crashes, ["crash_ts"])
        .groupBy(
            expr("weekday(crash_ts) + 1 AS weekday"),
            hour("crash_ts").alias("crash_hour"),
        )
        .agg(
            expr("count(*) AS crash_count"),
            expr("count_if(alcohol) / count(*) AS alcohol_share"),
            expr("count_if(fatal) / count(*) AS fatal_share"),
        )
    )


def monthly_crash_nowcast(units: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each month's recorded crash count and its expected final count.

    Late-arriving reports leave recent months undercounted. The chain-ladder method uses older
    months to estimate ``completeness``: the share of a month's crashes filed at each age. All
    filings are counted, and ages are relative to the latest filing month, ignoring a few
    future-dated outliers. With ``as_of``, the result is a point-in-time estimate as of the end of
    that month.
    """
    filings = (
        drop_nulls(units, ["crash_id", "crash_ts", "filed_ts"])
        .groupBy("crash_id")
        .agg(F.min("crash_ts").alias("crash_ts"), F.min("filed_ts").alias("filed_ts"))
        .groupBy(
            trunc("crash_ts", "month").alias("crash_month"),
            trunc(greatest("crash_ts", "filed_ts"), "month").alias("filed_month"),
        )
        .count()
    )
    if as_of:
        filings = filings.filter(col("filed_month") <= as_of)
    # The grain is now one row per pair of months, so window sizes depend only on the date range.
    filings = materialize(filings, "filings")
    reference_date = lit(as_of or _find_latest_filing_month(filings)).cast("date")
    age = greatest(calendar_months_between(col("crash_month"), reference_date), lit(0))
    delay = least(calendar_months_between(col("crash_month"), col("filed_month")), age)
    filings = filings.groupBy("crash_month", delay.alias("delay")).agg(
        F.sum("count").alias("count")
    )
    monthly_counts = filings.groupBy("crash_month").agg(
        F.sum("count").alias("recorded_count"), age.alias("age")
    )
    cumulative_window = Window.partitionBy("crash_month").orderBy("delay")
    triangle = (
        monthly_counts.withColumn("delay", explode(sequence(lit(0), "age")))
        .join(filings, ["crash_month", "delay"], "left")
        .fillna({"count": 0})
        .withColumn("filed", F.sum("count").over(cumulative_window))
    )
    longer_delays_window = Window.orderBy(desc("delay")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    completeness = coalesce(
        product("share_filed_before").over(longer_delays_window), lit(1.0)
    )
    completeness_by_delay = (
        triangle.groupBy("delay")
        .agg(expr("try_divide(sum(filed - count), sum(filed)) AS share_filed_before"))
        .select("delay", completeness.alias("completeness"))
    )
    return (
        triangle.filter("delay = age")
        .join(completeness_by_delay, "delay")
        .selectExpr(
            "crash_month",
            "recorded_count",
            "completeness",
            "try_divide(recorded_count, completeness) AS expected_count",
        )
    )


def _find_latest_filing_month(filings: DataFrame) -> date | None:
    """Return the latest month whose filings, plus all later ones, exceed the outlier threshold."""
    monthly_counts = sorted(
        filings.groupBy("filed_month").agg(F.sum("count")).collect(), reverse=True
    )
    outlier_threshold = max(
        1, _MISDATED_SHARE * sum(count for _, count in monthly_counts)
    )
    month, cumulative_count = None, 0
    for month, count in monthly_counts:
        cumulative_count += count
        if cumulative_count > outlier_threshold:
            break
    return month
