"""Recurring refresh job: ingest deliveries and amendments, then republish the report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from wreckoner.operators.combining import union_all, append_new_rows
from wreckoner.plans.amendments import feed
from wreckoner.plans.questions.report import STANDARD_SECTIONS, Parameters, build_report
from wreckoner.session import run_in_parallel
from wreckoner.sources.csv import CsvInput, read_typed
from wreckoner.sources.scratch import materialize
from wreckoner.sources.tables import write_dataset, write_table


def refresh_report(
    stored_tables: Mapping[str, DataFrame],
    inputs: Sequence[CsvInput],
    amendments: DataFrame,
    output: str,
    parameters: Parameters | None = None,
) -> DataFrame:
    """Write the six updated tables, ``crash_report`` and ``report_changes``; return the changes.

    Deliveries are merged first, so an amendment also replaces or deletes delivered rows. The report
    is published last, so a failure at any stage leaves the previous report intact.
    """
    spark = amendments.sparkSession
    before = materialize(
        build_report(stored_tables, STANDARD_SECTIONS, parameters), "report-before"
    )

    def merge_input(csv_input: CsvInput) -> tuple[str, DataFrame]:
        delivered_df = materialize(read_typed(csv_input), "delivered")
        return csv_input.table.name, append_new_rows(
            stored_tables[csv_input.table.name], delivered_df
        )

    tables = dict(run_in_parallel(spark, merge_input, inputs))
    tables["units"] = feed.apply_amendments(tables["units"], amendments)
    tables["rejected_amendments"] = feed.filter_missing_keys(amendments)
    tables = write_dataset(spark, tables, output)

    after = materialize(
        build_report(tables, STANDARD_SECTIONS, parameters), "report-after"
    )
    changes_df = write_table(compare_reports(before, after), output, "report_changes")
    write_table(after, output, "crash_report")
    return changes_df


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two reports by (``analysis``, ``item``).

    Each key in either report gets a ``status`` of 'entered', 'left', 'changed' or 'same'.
    """

    def pack_values(report_df: DataFrame, alias: str) -> DataFrame:
        return report_df.select(
            "analysis", "item", struct("detail", "measure").alias(alias)
        )

    return (
        union_all([pack_values(before, "old"), pack_values(after, "new")])
        .groupBy("analysis", "item")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .selectExpr(
            "analysis",
            "item",
            """CASE WHEN old IS NULL THEN 'entered' WHEN new IS NULL THEN 'left'
                    WHEN old = new THEN 'same' ELSE 'changed' END AS status""",
            "old.detail AS detail_before",
            "old.measure AS measure_before",
            "new.detail AS detail_after",
            "new.measure AS measure_after",
        )
    )
