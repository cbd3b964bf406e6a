"""Entry points for the amendment feed. ``output`` defaults to a new scratch directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wreckoner.plans.amendments import feed, make_totals
from wreckoner.sources.scratch import materialize, new_scratch_path
from wreckoner.sources.tables import (
    get_latest_write_number,
    read_table,
    read_tables,
    write_dataset,
    write_table,
)


def units_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write ``units`` with the feed applied, plus a table of amendments rejected for null keys."""
    units, amendments = read_tables(spark, data_dir, "units", "unit_amendments")
    tables = {
        "units": feed.apply_amendments(units, amendments),
        "rejected_amendments": feed.filter_missing_keys(amendments),
    }
    return write_dataset(spark, tables, output or new_scratch_path(spark, "upsert"))[
        "units"
    ]


def unit_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the history of each amended vehicle's casualty counts, for point-in-time reporting."""
    history_df = feed.casualty_history(read_table(spark, data_dir, "unit_amendments"))
    return write_table(
        history_df, output or new_scratch_path(spark, "history"), "unit_history"
    )


def make_totals_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rebuild: bool = True,
) -> DataFrame:
    """Refresh the stored injury totals per make from the feed and return the ranking changes.

    If ``rebuild`` is false, the existing totals in ``output`` are updated without reading ``units``.
    """
    output = output or new_scratch_path(spark, "totals")
    if rebuild:
        make_totals.build_totals(read_table(spark, data_dir, "units"), output)
    version = get_latest_write_number(spark, output, make_totals.TABLE)
    read_snapshot = partial(read_table, spark, output, make_totals.TABLE, as_of=version)
    amendments = read_table(spark, data_dir, "unit_amendments")
    refreshed_df = make_totals.refresh_totals(read_snapshot(), amendments, output)
    return materialize(
        make_totals.compare_rankings(read_snapshot(), refreshed_df), "ranking-moves"
    )
