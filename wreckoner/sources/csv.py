"""Read CSV inputs from files in storage or from a delivery table with one file per row.

Both use the same parser. Lines end in LF or CRLF, and the first line of each file is its header.
Empty and space-only lines are skipped. Fields are comma-separated and not trimmed; quoted fields
may contain commas and doubled quotes. Empty and missing fields become null, and extra fields are
dropped. Multiline records are not supported. Characters are preserved as is, and there is no limit
on line length or field count.

Fields are read as strings and then cast, so a malformed number nulls only that value rather than
the whole row, and ZIP codes keep their leading zeros.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    btrim,
    col,
    concat,
    explode,
    explode_outer,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from wreckoner.functions.parsing import try_parse_sql
from wreckoner.functions.sql_text import identifier
from wreckoner.functions.text import ascii_lower
from wreckoner.operators import kernels
from wreckoner.operators.cleaning import replace_tokens_with_null
from wreckoner.operators.skew import skew_join
from wreckoner.schema import TABLES, Table
from wreckoner.sources.scratch import materialize

# Matches a quoted or unquoted field. It never backtracks, so it runs in linear time on any line.
_FIELD_PATTERN = '(?:"[^"]*+")*+[^,]*+'
_STORED_HEADER_COL = "_first_line"


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"), 1)
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and add the parsed fields as a ``cells`` array."""
    # The generator ensures each line is split once, however many downstream filters use its fields.
    cells = explode_outer(array(split_fields(col("line"))))
    return lines.filter("trim(line) != ''").withColumn("cells", cells)


def _cells_to_columns_sql(
    names: Iterable[str], index_template: str = "{}"
) -> list[str]:
    """Build SQL expressions that extract one column per name from ``cells``.

    ``index_template`` is formatted with each name's position to produce the array index.
    """
    return [
        f"nullif(get(cells, {index_template.format(position)}), '') AS {identifier(name)}"
        for position, name in enumerate(names)
    ]


def _parse_column_names(header: Column) -> Column:
    """Parse a header line into trimmed, lowercase column names, stripping any byte order mark."""
    names = split_fields(btrim(ascii_lower(header), lit("\ufeff")))
    return transform(names, lambda name: trim(name))


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the string columns listed in ``column_types``. Invalid values become null."""
    return df.selectExpr(
        *(
            f"{try_parse_sql(name, column_types.get(name, 'string'))} AS {identifier(name)}"
            for name in df.columns
        )
    )


def with_headers(deliveries: DataFrame) -> DataFrame:
    """Add each file's first line to a delivery table as the ``header`` column."""
    if _STORED_HEADER_COL in deliveries.columns:
        return deliveries.withColumn("header", col(_STORED_HEADER_COL))
    first_line = substring_index("csv_text", "\n", 1)
    return deliveries.withColumn("header", regexp_replace(first_line, r"\r\z", ""))


def explode_delivery_lines(deliveries: DataFrame) -> DataFrame:
    """Explode a delivery table into one row per data line.

    The output columns are ``file_id``, ``line_nbr`` (1-based), ``line`` and ``cells``.
    """
    return _parse_lines(
        deliveries.selectExpr(
            "file_id", r"split(replace(csv_text, '\r\n', '\n'), '\n') AS lines"
        )
        .selectExpr("file_id", "posexplode_outer(lines) AS (place, line)")
        .filter("place > 0")
        .selectExpr("file_id", "place + 1L AS line_nbr", "line")
    )


def materialize_by_source(deliveries: DataFrame) -> DataFrame:
    """Materialize deliveries in one scan, partitioned by source, with a separate header column."""
    known_files = deliveries.filter(
        col("source_name").isin([table.source_name for table in TABLES])
    )
    known_files = with_headers(known_files).withColumnRenamed(
        "header", _STORED_HEADER_COL
    )
    return materialize(known_files, "deliveries", partition_by="source_name")


@dataclass(frozen=True)
class DeliveredFiles:
    """One table's CSV files in a delivery table (``file_id``, ``source_name``, ``csv_text``).

    Fields are expected in schema order. ``deliveries`` may be a streaming DataFrame.
    """

    deliveries: DataFrame
    table: Table

    def _files(self) -> DataFrame:
        return self.deliveries.filter(col("source_name") == self.table.source_name)

    def headers(self) -> DataFrame:
        """Return one row per ``file`` with its ``header`` line."""
        return with_headers(self._files()).selectExpr(
            "string(file_id) AS file", "header"
        )

    def records(self) -> DataFrame:
        """Return the output of ``explode_delivery_lines`` plus the table's columns as strings."""
        return explode_delivery_lines(self._files()).selectExpr(
            "*", *_cells_to_columns_sql(self.table.columns)
        )

    def fields(self) -> DataFrame:
        """Return the table's columns as strings."""
        return self.records().selectExpr(*self.table.columns)


@dataclass(frozen=True)
class StoredFiles:
    """One table's CSV files at ``path``, which may be a file, a directory or a glob pattern.

    Fields are read by position in schema order. With ``by_name`` they are instead matched to each
    file's header, ignoring order and case: schema columns missing from a file are null, and extra
    columns are kept as strings. Spark splits large files across tasks and reads each file once.
    """

    spark: SparkSession
    path: str
    table: Table
    by_name: bool = False

    @cached_property
    def _lines(self) -> DataFrame:
        lines = self.spark.read.text(self.path, lineSep="\n").selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split_start",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
        schema = "file string, header string, line string"
        return materialize(lines.mapInArrow(kernels.set_headers_apart, schema), "lines")

    def headers(self) -> DataFrame:
        """Return one row per ``file`` with its ``header`` line."""
        return self._lines.filter("header IS NOT NULL").drop("line")

    def lines(self) -> DataFrame:
        """Return one row per data line, with columns ``file``, ``line`` and ``cells``."""
        return _parse_lines(self._lines.drop("header"))

    def fields(self) -> DataFrame:
        """Return the schema columns as strings, plus any extra columns if ``by_name`` is set."""
        if not self.by_name:
            return self.lines().selectExpr(*_cells_to_columns_sql(self.table.columns))
        parsed_headers = self.headers().select(
            "file", _parse_column_names(col("header")).alias("names")
        )
        min_positions = (
            parsed_headers.select(posexplode("names"))
            .groupBy("col")
            .min("pos")
            .collect()
        )
        header_columns = [
            name for name, _ in sorted(min_positions, key=lambda row: row[::-1]) if name
        ]
        columns = list(dict.fromkeys([*self.table.columns, *header_columns]))
        indices = transform(
            lit(columns), lambda name: array_position("names", name) - 1
        )
        layouts = parsed_headers.select(
            "file", indices.cast("array<int>").alias("places")
        )
        lines = skew_join(self.lines(), materialize(layouts, "layouts"), ["file"])
        return lines.selectExpr(*_cells_to_columns_sql(columns, "places[{}]"))


CsvInput = DeliveredFiles | StoredFiles


def open_schemaless_csv(spark: SparkSession, path: str, name: str) -> StoredFiles:
    """Open the CSV files at ``path``, inferring the column names from their headers."""
    return StoredFiles(spark, path, Table(name, name, {}), by_name=True)


def read_typed(files: CsvInput, *, null_tokens: Sequence[str] = ()) -> DataFrame:
    """Read the input and cast it to its schema. Values in ``null_tokens`` become null."""
    df = cast_columns(files.fields(), files.table.columns)
    return replace_tokens_with_null(df, tokens=null_tokens) if null_tokens else df


def header_faults(files: CsvInput) -> DataFrame:
    """Return one row per file and schema column missing from that file's header.

    When fields are read by position, a column in the wrong position is also reported as missing.
    """
    expected = lit(list(files.table.columns))
    actual = _parse_column_names(col("header"))
    if not (isinstance(files, StoredFiles) and files.by_name):
        actual = F.filter(actual, lambda name, index: name == get(expected, index))
    return files.headers().select(
        lit(files.table.source_name).alias("source_name"),
        "file",
        explode(array_except(expected, actual)).alias("missing_column"),
    )
