"""Strict loading: store valid delivered lines and quarantine invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wreckoner.functions.parsing import is_unparsable_sql
from wreckoner.functions.sql_text import literal
from wreckoner.operators.combining import union_all
from wreckoner.schema import TABLES
from wreckoner.sources.csv import DeliveredFiles, materialize_by_source, cast_columns
from wreckoner.sources.tables import write_dataset

_QUARANTINE_COLUMNS = [
    "file_id",
    "line_nbr",
    "source_name",
    "reason",
    "bad_column",
    "line",
]


def validate_lines(files: DeliveredFiles) -> DataFrame:
    """Return each data line with its first rejection ``reason``, or null if the line is valid.

    The reasons are 'field_count', 'no_crash_id' and 'bad_value'. For 'bad_value', ``bad_column``
    names the leftmost field that cannot be parsed as its declared type.
    """
    bad_column_clauses = " ".join(
        f"WHEN {is_unparsable_sql(name, dtype)} THEN {literal(name)}"
        for name, dtype in files.table.columns.items()
        if dtype != "string"
    )
    return (
        files.records()
        .selectExpr(
            "*",
            f"{literal(files.table.source_name)} AS source_name",
            f"""CASE WHEN size(cells) != {len(files.table.columns)} THEN 'field_count'
                     WHEN crash_id IS NULL THEN 'no_crash_id' END AS bad_shape""",
        )
        .selectExpr(
            "*",
            f"CASE WHEN bad_shape IS NOT NULL THEN NULL {bad_column_clauses} END AS bad_column",
        )
        .selectExpr("*", "if(bad_column IS NULL, bad_shape, 'bad_value') AS reason")
    )


def quarantine_deliveries(deliveries_df: DataFrame, output: str) -> DataFrame:
    """Write valid lines to the six typed tables; write and return the rest as ``quarantine``."""
    deliveries_df = materialize_by_source(deliveries_df)
    tables = {}
    rejected_dfs = []
    for table in TABLES:
        lines_df = validate_lines(DeliveredFiles(deliveries_df, table))
        valid_df = lines_df.filter("reason IS NULL").selectExpr(*table.columns)
        tables[table.name] = cast_columns(valid_df, table.columns)
        rejected_dfs.append(
            lines_df.filter("reason IS NOT NULL").selectExpr(*_QUARANTINE_COLUMNS)
        )
    tables["quarantine"] = union_all(rejected_dfs)
    return write_dataset(deliveries_df.sparkSession, tables, output)["quarantine"]
