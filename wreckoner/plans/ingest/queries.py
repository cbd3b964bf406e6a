"""Entry points for ingesting the CSV files in a dataset's delivery table, ``csv_files``.

``output`` is the output directory and defaults to a new scratch directory. When given a
``manifest``, a job reads the CSV files it lists instead of the delivery table. ``path`` is a CSV
file, directory or glob pattern with an arbitrary header; its rows become the ``csv_rows`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wreckoner.errors import InputError
from wreckoner.functions.labels import MISSING_TOKENS
from wreckoner.plans.ingest import inference, loading, quarantine, refresh
from wreckoner.plans.questions.report import Parameters
from wreckoner.schema import PERSONS, TABLES
from wreckoner.sources.csv import (
    DeliveredFiles,
    explode_delivery_lines,
    read_typed,
    open_schemaless_csv,
    with_headers,
)
from wreckoner.sources.manifest import open_inputs, write_manifest
from wreckoner.sources.scratch import new_scratch_path
from wreckoner.sources.storage import child
from wreckoner.sources.tables import read_dataset, read_table, table_path

_SINGLE_INPUT = "csv_rows"


def _write_delivery_manifest(spark: SparkSession, data_dir: str) -> str:
    """Write a manifest that points all six inputs at the delivery table."""
    path = child(new_scratch_path(spark, "manifest"), "inputs.yaml")
    deliveries_path = table_path(data_dir, "csv_files")
    write_manifest(
        spark, path, {table.source_name: deliveries_path for table in TABLES}
    )
    return path


def crash_report_from_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    manifest: str | None = None,
    output: str | None = None,
    parameters: Parameters | None = None,
) -> DataFrame:
    """Load the six CSV inputs, run the eight analyses and write the report."""
    return loading.report_from_manifest(
        spark,
        manifest or _write_delivery_manifest(spark, data_dir),
        output or new_scratch_path(spark, "report"),
        parameters=parameters,
    )


def crash_report_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    manifest: str | None = None,
    output: str | None = None,
    parameters: Parameters | None = None,
) -> DataFrame:
    """Apply deliveries and amendments to the stored tables and return the report diff."""
    return refresh.refresh_report(
        read_dataset(spark, data_dir),
        open_inputs(spark, manifest or _write_delivery_manifest(spark, data_dir)),
        read_table(spark, data_dir, "unit_amendments"),
        output or new_scratch_path(spark, "refreshed"),
        parameters,
    )


def dataset_load(
    spark: SparkSession,
    data_dir: str,
    *,
    manifest: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load the six CSV inputs into typed tables and return summary counts for each."""
    manifest = manifest or _write_delivery_manifest(spark, data_dir)
    return loading.load_manifest(
        spark, manifest, output or new_scratch_path(spark, "load")
    )


def csv_scan_inferred(
    spark: SparkSession,
    data_dir: str,
    *,
    manifest: str | None = None,
    path: str | None = None,
    tokens_as_null: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Load the CSV inputs, or one ``path``, with schema inference and return the inferred types."""
    if path:
        inputs = [open_schemaless_csv(spark, path, _SINGLE_INPUT)]
    else:
        inputs = open_inputs(
            spark, manifest or _write_delivery_manifest(spark, data_dir)
        )
    output = output or new_scratch_path(spark, "inferred")
    return inference.load_with_inferred_types(spark, inputs, output, tokens_as_null)


def csv_file_schemas(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str | None = None,
    tokens_as_null: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Infer a separate schema for each delivered file, or for each file at ``path``.

    Files at ``path`` are identified by name. If ``output`` is set, their rows are written there.
    """
    if not path:
        deliveries_df = read_table(spark, data_dir, "csv_files")
        return inference.infer_file_schemas(
            with_headers(deliveries_df),
            explode_delivery_lines(deliveries_df),
            "file_id",
        )
    csv_input = open_schemaless_csv(spark, path, _SINGLE_INPUT)
    if output:
        inference.load_with_inferred_types(spark, [csv_input], output, tokens_as_null)
    return inference.infer_file_schemas(csv_input.headers(), csv_input.lines(), "file")


def csv_scan_null_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    manifest: str | None = None,
    table: str = PERSONS.name,
) -> DataFrame:
    """Read one table's files, parsing 'NA', 'NULL' and similar tokens as null."""
    if manifest:
        inputs = open_inputs(spark, manifest)
    else:
        deliveries_df = read_table(spark, data_dir, "csv_files")
        inputs = [DeliveredFiles(deliveries_df, table_spec) for table_spec in TABLES]
    for csv_input in inputs:
        if table in (csv_input.table.name, csv_input.table.source_name):
            return read_typed(csv_input, null_tokens=MISSING_TOKENS)
    raise InputError(f"there is no input for a table {table}")


def csv_quarantine(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store valid delivered lines and quarantine invalid ones with a rejection reason."""
    deliveries_df = read_table(spark, data_dir, "csv_files")
    return quarantine.quarantine_deliveries(
        deliveries_df, output or new_scratch_path(spark, "checked")
    )


def delivery_append(
    spark: SparkSession,
    data_dir: str,
    *,
    manifest: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge the CSV inputs into the six stored tables, inserting only new rows."""
    inputs = open_inputs(spark, manifest or _write_delivery_manifest(spark, data_dir))
    return loading.merge_inputs(
        spark, inputs, data_dir, output or new_scratch_path(spark, "merged")
    )
