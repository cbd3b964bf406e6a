"""Schema inference for inputs whose column types are undeclared or unreliable.

Inference scans every value, not a sample. A single 'NA' makes a column a string unless tokens are
read as null; leading zeros don't, so an all-digit ZIP column is inferred as numeric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    nullif,
    posexplode,
    when,
)

from wreckoner.functions.labels import MISSING_TOKENS
from wreckoner.functions.parsing import try_parse_sql
from wreckoner.functions.sql_text import identifier, is_in_sql, literal
from wreckoner.operators.cleaning import replace_tokens_with_null
from wreckoner.operators.combining import union_all
from wreckoner.session import run_in_parallel
from wreckoner.sources.csv import CsvInput, split_fields, cast_columns
from wreckoner.sources.tables import write_dataset, write_table

# Candidate types, narrowest first. Maps the reported type name to the stored Spark type.
_CANDIDATE_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "double": "double",
    "timestamp": "timestamp_ntz",
    "string": "string",
}
_INT, _BIGINT, _DOUBLE, _TIME, _TEXT = range(len(_CANDIDATE_TYPES))


def _with_type_width(cells: DataFrame) -> DataFrame:
    """Add ``width``: the index of the first type in ``_CANDIDATE_TYPES`` that fits ``value``."""
    width_sql = f"""CASE
        WHEN value IS NULL THEN NULL
        WHEN whole BETWEEN {-(2**31)} AND {2**31 - 1} THEN {_INT}
        WHEN whole IS NOT NULL THEN {_BIGINT}
        WHEN {try_parse_sql("value", "double")} IS NOT NULL THEN {_DOUBLE}
        WHEN {try_parse_sql("value", "timestamp_ntz")} IS NOT NULL THEN {_TIME}
        ELSE {_TEXT} END"""
    with_bigint = cells.selectExpr("*", f"{try_parse_sql('value', 'bigint')} AS whole")
    return with_bigint.selectExpr("*", f"{width_sql} AS width")


def _narrowest_type(width: Column) -> Column:
    """Aggregate to the narrowest common type; mixed numbers and timestamps fall back to string."""
    widest = when((F.max(width) < _TIME) | (F.min(width) == _TIME), F.max(width))
    return get(lit(list(_CANDIDATE_TYPES)), widest.otherwise(_TEXT))


def _unpivot_fields(csv_input: CsvInput, fields: DataFrame) -> DataFrame:
    """Unpivot fields to rows, adding an uncounted row per file and column so no column is lost."""
    placeholder_rows = csv_input.headers().selectExpr("false AS _counted")
    combined = union_all([fields.selectExpr("*", "true AS _counted"), placeholder_rows])
    stack_args = ", ".join(
        f"{literal(name.upper())}, {identifier(name)}" for name in fields.columns
    )
    return combined.selectExpr(
        f"{literal(csv_input.table.source_name)} AS source_name",
        f"stack({len(fields.columns)}, {stack_args}) AS (column_name, value)",
        "_counted",
    )


def load_with_inferred_types(
    spark: SparkSession,
    inputs: Sequence[CsvInput],
    output: str,
    tokens_as_null: bool = False,
) -> DataFrame:
    """Write each input that has files, using the narrowest types that fit all its values.

    Returns the ``column_types`` table, which holds each column's inferred type and null count.
    """

    def read_as_strings(csv_input: CsvInput) -> tuple[CsvInput, DataFrame]:
        return csv_input, (
            replace_tokens_with_null(csv_input.fields())
            if tokens_as_null
            else csv_input.fields()
        )

    raw_tables = run_in_parallel(spark, read_as_strings, inputs)
    column_types = (
        _with_type_width(
            union_all(
                _unpivot_fields(csv_input, fields) for csv_input, fields in raw_tables
            )
        )
        .groupBy("source_name", "column_name")
        .agg(
            _narrowest_type(col("width")).alias("inferred_type"),
            count_if(col("_counted") & col("width").isNull()).alias("null_count"),
        )
    )
    column_types = write_table(column_types, output, "column_types")
    schemas: dict[str, dict[str, str]] = {}
    for source, column, inferred_type, _ in column_types.collect():
        schemas.setdefault(source, {})[column] = _CANDIDATE_TYPES[inferred_type]

    typed_tables = {
        csv_input.table.name: cast_columns(
            fields, {name: schema[name.upper()] for name in fields.columns}
        )
        for csv_input, fields in raw_tables
        if (schema := schemas.get(csv_input.table.source_name))
    }
    write_dataset(spark, typed_tables, output)
    return column_types


def infer_file_schemas(
    headers: DataFrame, lines: DataFrame, file_col: str
) -> DataFrame:
    """Infer column types per file, with and without missing-value tokens; count nulls and tokens.

    ``headers`` holds each file's ``header`` line and ``lines`` the ``cells`` of its data lines;
    both identify the file in ``file_col``. Each task pre-aggregates to one row per file and column.
    """
    column_names = headers.select(
        file_col, posexplode(split_fields(col("header"))).alias("place", "name")
    )
    values = lines.select(file_col, posexplode("cells").alias("place", "cell"))
    values = _with_type_width(values.withColumn("value", nullif("cell", lit(""))))
    is_missing_token = expr(is_in_sql("value", MISSING_TOKENS))
    column_stats = values.groupBy(file_col, "place").agg(
        count("*").alias("cells"),
        count("value").alias("values"),
        count_if(is_missing_token).alias("token_count"),
        _narrowest_type(col("width")).alias("inferred_type"),
        _narrowest_type(when(~is_missing_token, col("width"))).alias(
            "type_without_tokens"
        ),
    )
    # Every line has a first cell, so the maximum cell count across columns is the file's line count.
    line_count = F.max("cells").over(Window.partitionBy(file_col))
    named_stats = (
        column_names.join(column_stats, [file_col, "place"], "left")
        .fillna(0)
        .fillna("string")
    )
    return named_stats.select(
        file_col,
        (col("place") + 1).alias("column_nbr"),
        col("name").alias("column_name"),
        (line_count - col("values")).alias("null_count"),
        "token_count",
        "inferred_type",
        "type_without_tokens",
    )
