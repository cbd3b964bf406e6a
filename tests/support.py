"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from wreckoner.definitions import load_sql_definition
from wreckoner.schema import AMENDMENT_COLUMNS, DELIVERY_COLUMNS, TABLES

COLUMNS = {
    **{table.name: table.columns for table in TABLES},
    "unit_amendments": AMENDMENT_COLUMNS,
    "csv_files": DELIVERY_COLUMNS,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Spark config that forces a few hundred rows through the code paths meant for large tables.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.wreckoner.hotKeyRows": "10",
    "spark.wreckoner.edgesPerTask": "40",
    "spark.wreckoner.pairBlockItems": "4",
}


def data_dir(scale: str) -> str:
    """Return the directory of the supplied tables for a scale factor such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``; omitted columns are null."""
    rows = list(rows)
    assert all(row.keys() <= COLUMNS[table_name].keys() for row in rows)
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in COLUMNS[table_name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark: SparkSession, table_name: str, *rows: Mapping) -> DataFrame:
    """Build a DataFrame from ``rows`` using ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def store(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write a full dataset to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB, with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def new_session_with_conf(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create an isolated session with ``conf`` applied, for use concurrently with others."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


@contextmanager
def side_by_side(request: pytest.FixtureRequest, check: Callable) -> Iterator[Callable]:
    """Run ``check`` concurrently for every selected test case that uses the requesting fixture.

    Small Spark jobs leave most cores idle, so several run at once. Yields a function that takes
    one test's parameters, waits for its check, and re-raises any exception from it.
    """
    pool = ThreadPoolExecutor(5)
    futures = {
        frozenset(item.callspec.params.items()): pool.submit(
            check, **item.callspec.params
        )
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }
    try:
        yield lambda **parameters: futures[frozenset(parameters.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted by a null-safe key that excludes float values."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the result's rows and sort them with ``sort_rows``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, with a relative tolerance of 1e-9 for floats."""
    actual = collect_sorted_rows(result)
    expected = sort_rows(expected)

    def is_equal(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9)
        return left == right

    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(is_equal, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, folder: str, query_name: str) -> None:
    """Assert that the columns, types and rows match the SQL definition of ``query_name``."""
    actual = result.toArrow()
    expected = run_sql(folder, load_sql_definition(query_name))
    assert actual.column_names == expected.column_names

    def get_types(table: pa.Table) -> list:
        return [
            [t.value_type] if pa.types.is_list(t) else t for t in table.schema.types
        ]

    assert get_types(actual) == get_types(
        expected
    ), f"{get_types(actual)} != {get_types(expected)}"
    assert_rows(actual, collect_sorted_rows(expected))
