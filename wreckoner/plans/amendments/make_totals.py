"""Stored injury totals per make, updated incrementally from the feed without rescanning vehicles.

The table has two grains. ``grain = 'make'`` holds the totals over rows with a death.
``grain = 'vehicle'`` holds each fatal vehicle's contribution to those totals, which is retracted
when the vehicle is amended. Storing both in one table ensures they are always replaced together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wreckoner.functions import conditions
from wreckoner.operators.cleaning import select_distinct_non_null
from wreckoner.operators.combining import union_all
from wreckoner.operators.ranking import with_rank
from wreckoner.plans.amendments import feed
from wreckoner.schema import UNIT_KEY
from wreckoner.sources.tables import write_table

TABLE = "make_totals"


def _compute_contributions(units: DataFrame) -> DataFrame:
    return (
        units.filter(conditions.has_death())
        .groupBy(*UNIT_KEY, col("veh_make_id").alias("make"))
        .agg(
            expr("count(*) AS fatal_rows"),
            expr("sum(coalesce(tot_injry_cnt, 0)) AS injuries"),
        )
    )


def _write_totals_table(
    partial_totals_df: DataFrame, contributions_df: DataFrame, output_dir: str
) -> DataFrame:
    totals_df = (
        partial_totals_df.groupBy("make")
        .agg(
            F.sum("fatal_rows").alias("fatal_rows"), F.sum("injuries").alias("injuries")
        )
        .filter("fatal_rows > 0")
    )
    grain_dfs = [
        contributions_df.selectExpr("*", "'vehicle' AS grain"),
        totals_df.selectExpr("*", "'make' AS grain"),
    ]
    # Each grain is written by separate tasks, so a scan for one grain skips the other's files.
    return write_table(union_all(grain_dfs), output_dir, TABLE)


def _filter_by_grain(stored_df: DataFrame, grain: str) -> DataFrame:
    return stored_df.filter(col("grain") == grain).drop("grain")


def build_totals(units: DataFrame, output_dir: str) -> DataFrame:
    """Compute the totals table from ``units``, write it to ``output_dir`` and return it."""
    contributions_df = _compute_contributions(units)
    return _write_totals_table(contributions_df, contributions_df, output_dir)


def refresh_totals(
    stored_df: DataFrame, amendments: DataFrame, output_dir: str
) -> DataFrame:
    """Retract amended vehicles' previous contributions, add their new ones, and replace the table.

    The refresh is idempotent: reapplying a feed retracts and adds the same amounts.
    """
    amendments = amendments.select(
        *UNIT_KEY,
        "amendment_id",
        "filed_ts",
        "change_type",
        "veh_make_id",
        "death_cnt",
        "tot_injry_cnt",
    )
    amended_keys_df = select_distinct_non_null(amendments, UNIT_KEY)
    previous_df = _filter_by_grain(stored_df, "vehicle")
    retractions_df = previous_df.join(
        amended_keys_df, UNIT_KEY, "left_semi"
    ).selectExpr("make", "-fatal_rows AS fatal_rows", "-injuries AS injuries")
    additions_df = _compute_contributions(
        feed.get_latest_amendments(amendments).filter(feed.is_upsert())
    )
    return _write_totals_table(
        union_all([_filter_by_grain(stored_df, "make"), retractions_df, additions_df]),
        previous_df.join(amended_keys_df, UNIT_KEY, "left_anti").unionByName(
            additions_df
        ),
        output_dir,
    )


def compare_rankings(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each make's injury total and rank in two snapshots; null where it has no fatal row."""
    snapshots = {"before": before_df, "after": after_df}
    totals_df = union_all(
        _filter_by_grain(snapshot_df, "make").select(
            lit(state).alias("state"), "make", "injuries"
        )
        for state, snapshot_df in snapshots.items()
    )
    return (
        with_rank(totals_df, "injuries", "rank", within=["state"])
        .groupBy("make")
        .agg(
            *(
                expr(
                    f"max({metric}) FILTER (WHERE state = '{state}') AS {metric}_{state}"
                )
                for metric in ("injuries", "rank")
                for state in snapshots
            )
        )
    )
