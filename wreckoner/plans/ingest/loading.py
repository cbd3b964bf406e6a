"""Load the six CSV inputs into typed tables, as a full load or an incremental merge."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wreckoner.errors import InputError
from wreckoner.functions.sql_text import identifier, literal
from wreckoner.operators.combining import (
    find_new_rows,
    union_all,
    align_columns,
    append_new_rows,
)
from wreckoner.operators.counting import count_distinct_keys
from wreckoner.plans.questions import report
from wreckoner.schema import CRASH_KEY, TABLES, Table
from wreckoner.session import run_in_parallel
from wreckoner.sources.csv import CsvInput, StoredFiles, header_faults, read_typed
from wreckoner.sources.manifest import open_inputs
from wreckoner.sources.scratch import materialize
from wreckoner.sources.tables import (
    append_rows,
    read_dataset,
    write_dataset,
    write_table,
)

_LOG = logging.getLogger(__name__)


def load_inputs(
    spark: SparkSession, inputs: Sequence[CsvInput], output: str
) -> dict[str, DataFrame]:
    """Write each input as a typed table, overwriting any previous load, and return the tables.

    An additional ``header_faults`` table lists the files whose header is missing a declared
    column. A summary of it is logged as a warning.
    """
    typed_dfs = run_in_parallel(spark, read_typed, inputs)
    tables = {csv_input.table.name: df for csv_input, df in zip(inputs, typed_dfs)}
    tables["header_faults"] = union_all(
        header_faults(csv_input) for csv_input in inputs
    )
    tables = write_dataset(spark, tables, output)
    for message in _describe_faults(tables["header_faults"]):
        _LOG.warning(message)
    return tables


def _describe_faults(faults_df: DataFrame) -> list[str]:
    """Return one message per source and missing header column."""
    summary_df = faults_df.groupBy("source_name", "missing_column").agg(
        count("*"), F.min("file")
    )
    return [
        f"{file_count} {source} file(s) lack column {column.upper()}, such as {example_file}"
        for source, column, file_count, example_file in sorted(summary_df.collect())
    ]


def _validate_required_columns(inputs: Sequence[CsvInput]) -> None:
    """Raise ``InputError`` if a header is missing a column that the report requires.

    Only applies when columns are matched by name, where a missing one would load as all nulls.
    """
    fault_dfs = [
        header_faults(csv_input).filter(
            col("missing_column").isin(report.REQUIRED_COLUMNS[csv_input.table.name])
        )
        for csv_input in inputs
        if isinstance(csv_input, StoredFiles) and csv_input.by_name
    ]
    messages = _describe_faults(union_all(fault_dfs)) if fault_dfs else []
    if messages:
        raise InputError("; ".join(messages))


def load_manifest(spark: SparkSession, manifest: str, output: str) -> DataFrame:
    """Load each manifest input into ``output`` and return its file, row, crash and null counts."""
    inputs = open_inputs(spark, manifest)
    tables = load_inputs(spark, inputs, output)

    metric_dfs = []
    for csv_input in inputs:
        df = tables[csv_input.table.name]
        null_count_sql = " + ".join(
            f"int({identifier(name)} IS NULL)" for name in df.columns
        )
        metric_dfs.append(
            _select_with_source_name(
                csv_input.headers(), csv_input.table, "1 AS file_count"
            )
        )
        metric_dfs.append(
            _select_with_source_name(
                df,
                csv_input.table,
                "crash_id",
                "1 AS row_count",
                f"{null_count_sql} AS null_count",
            )
        )
    totals_df = _totals_per_source(
        spark, metric_dfs, ["file_count", "row_count", "null_count"]
    )
    return totals_df.select(
        "source_name", "file_count", "row_count", "crash_count", "null_count"
    )


def report_from_manifest(
    spark: SparkSession,
    manifest: str,
    output: str,
    *,
    exploratory: bool = False,
    parameters: report.Parameters | None = None,
) -> DataFrame:
    """Run the full batch job: load the manifest's inputs and write the report to ``output``.

    The CSV files are parsed once; the report queries then read the typed, columnar tables. An
    unknown parameter or a missing input or column fails the job before any table is overwritten.
    """
    sections = report.EXPLORATORY_SECTIONS if exploratory else report.STANDARD_SECTIONS
    report.validate_parameters(sections, parameters)
    inputs = open_inputs(spark, manifest)
    _validate_required_columns(inputs)
    report_df = report.build_report(
        load_inputs(spark, inputs, output), sections, parameters
    )
    return write_table(
        report_df, output, "crash_report_ties" if exploratory else "crash_report"
    )


def merge_inputs(
    spark: SparkSession, inputs: Sequence[CsvInput], stored_dir: str, output: str
) -> DataFrame:
    """Merge new delivered rows into each stored table, write the result and return row counts.

    Each table is updated atomically and only missing rows are inserted, so the job is idempotent
    and safe to rerun after an interruption. If ``output`` is ``stored_dir`` and the inputs add no
    columns, only the new rows are written.
    """
    stored_tables = read_dataset(spark, stored_dir)

    def merge_input(csv_input: CsvInput) -> DataFrame:
        table_name = csv_input.table.name
        stored_df = stored_tables[table_name]
        delivered_df = materialize(
            align_columns(read_typed(csv_input), stored_df), "delivered"
        )
        stored_count = stored_df.count()
        if output == stored_dir and delivered_df.dtypes == stored_df.dtypes:
            merged_df = stored_df.union(
                append_rows(find_new_rows(delivered_df, stored_df), output, table_name)
            )
        else:
            merged_df = write_table(
                append_new_rows(stored_df, delivered_df), output, table_name
            )
        return union_all(
            [
                _select_with_source_name(
                    spark.range(1), csv_input.table, f"{stored_count}L AS stored_rows"
                ),
                _select_with_source_name(
                    delivered_df, csv_input.table, "1 AS delivered_rows"
                ),
                _select_with_source_name(
                    merged_df, csv_input.table, "crash_id", "1 AS merged_rows"
                ),
            ]
        )

    metric_dfs = run_in_parallel(spark, merge_input, inputs)
    totals_df = _totals_per_source(
        spark, metric_dfs, ["stored_rows", "delivered_rows", "merged_rows"]
    )
    return totals_df.selectExpr(
        "source_name",
        "stored_rows",
        "delivered_rows",
        "merged_rows - stored_rows AS added_rows",
        "crash_count",
    )


def _select_with_source_name(
    df: DataFrame, table: Table, *expressions: str
) -> DataFrame:
    return df.selectExpr(f"{literal(table.source_name)} AS source_name", *expressions)


def _totals_per_source(
    spark: SparkSession, metric_dfs: Sequence[DataFrame], sum_columns: Sequence[str]
) -> DataFrame:
    """Sum ``sum_columns`` and count distinct crashes for all six sources, including empty ones."""
    source_names_sql = ", ".join(literal(table.source_name) for table in TABLES)
    sources_df = spark.sql(f"SELECT explode(array({source_names_sql})) AS source_name")
    combined_df = union_all([sources_df, *metric_dfs])
    return count_distinct_keys(
        combined_df, ["source_name"], CRASH_KEY, "crash_count", sum_columns
    )
