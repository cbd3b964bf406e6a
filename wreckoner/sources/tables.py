"""Read and write a dataset's Parquet tables, each stored at ``<folder>/<name>.parquet``.

Any Parquet file or directory can be read. A table written by this library has only its current data
files in its root directory, so it is also compatible with any Parquet reader.

Each write is staged in a numbered directory under ``_writes``, which readers ignore: ``version-N``
overwrites the table and ``batch-N`` appends to it. Only after Spark commits the write are its files
published to the table root and superseded files moved back to their staging directories. As a
result, an interrupted job never leaves a partial write, a job can overwrite the table it reads,
micro-batch replays are idempotent, and earlier snapshots stay readable. ``read_table`` checks both
locations, so it is correct even if publishing is interrupted. Concurrent writers are not supported.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wreckoner.errors import InputError
from wreckoner.schema import TABLES
from wreckoner.session import run_in_parallel
from wreckoner.sources import storage

_VERSION = "version"
_BATCH = "batch"
_WRITES_DIR = "_writes"
_WRITE_NAME_PATTERN = rf"({_VERSION}|{_BATCH})-([0-9]+)-[0-9a-f]+"
_SUCCESS_MARKER_PATTERN = re.compile(rf"/({_WRITE_NAME_PATTERN})/_SUCCESS\Z")
_DATA_FILE_PATTERN = re.compile(
    rf"/(?P<write>{_WRITE_NAME_PATTERN})(?P<separator>[-/])(?P<part>part-[^/]+)\Z"
)


class _TableWrite(NamedTuple):
    number: int
    kind: str
    name: str


_CURRENT_RUN_WRITES: dict[str, list[_TableWrite]] = defaultdict(list)


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in a dataset."""
    return storage.child(folder, f"{name}.parquet")


def _list_current_writes(
    spark: SparkSession, path: str, as_of: int | None = None
) -> list[_TableWrite]:
    """List the committed writes in the table snapshot, one per write number, newest first."""
    markers = map(
        _SUCCESS_MARKER_PATTERN.search,
        storage.glob(spark, f"{path}/{_WRITES_DIR}/*/_SUCCESS"),
    )
    committed = [
        _TableWrite(int(match[3]), match[2], match[1]) for match in markers if match
    ]
    current_writes = []
    max_number = math.inf if as_of is None else as_of
    for write in sorted(committed, reverse=True):
        if write.number <= max_number:
            current_writes.append(write)
            max_number = write.number - 1 if write.kind == _BATCH else -1
    return current_writes


def _list_data_files(spark: SparkSession, path: str) -> list[re.Match]:
    """Return a path match for every data file in the table root or a staging directory."""
    files = storage.glob(spark, f"{path}/{{*-part-*,{_WRITES_DIR}/*/part-*}}")
    return list(filter(None, map(_DATA_FILE_PATTERN.search, files)))


def _list_data_files_for_writes(
    spark: SparkSession, path: str, writes: Iterable[_TableWrite]
) -> list[str]:
    write_names = {write.name for write in writes}
    return [
        file.string
        for file in _list_data_files(spark, path)
        if file["write"] in write_names
    ]


def get_current_paths(
    spark: SparkSession, folder: str, name: str, as_of: int | None = None
) -> list[str]:
    """Return the Parquet paths of the latest snapshot, or the one at write number ``as_of``."""
    path = table_path(folder, name)
    writes = _list_current_writes(spark, path, as_of)
    if not writes and as_of is not None:
        raise InputError(f"{path} has no write numbered {as_of} or lower")
    return _list_data_files_for_writes(spark, path, writes) if writes else [path]


def get_latest_write_number(spark: SparkSession, folder: str, name: str) -> int | None:
    """Return the table's latest committed write number, or ``None`` if there is none."""
    writes = _list_current_writes(spark, table_path(folder, name))
    return writes[0].number if writes else None


def read_tables(
    spark: SparkSession, folder: str, *names: str, as_of: int | None = None
) -> list[DataFrame]:
    """Read the named tables with all columns. Raise ``InputError`` listing any missing tables."""

    def read_if_exists(name: str) -> DataFrame | None:
        try:
            return spark.read.parquet(*get_current_paths(spark, folder, name, as_of))
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    tables = run_in_parallel(spark, read_if_exists, names)
    missing = [f"table {name}" for name, df in zip(names, tables) if df is None]
    if missing:
        raise InputError(f"{folder} lacks {', '.join(missing)}")
    return tables


def read_table(
    spark: SparkSession, folder: str, name: str, as_of: int | None = None
) -> DataFrame:
    """Read a table's latest snapshot, or the one at write number ``as_of``."""
    return read_tables(spark, folder, name, as_of=as_of)[0]


def read_dataset(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read tables into a dict keyed by name. Defaults to all six report tables."""
    names = names or tuple(table.name for table in TABLES)
    return dict(zip(names, read_tables(spark, folder, *names)))


def require_columns(
    tables: Mapping[str, DataFrame], required: Mapping[str, Iterable[str]]
) -> None:
    """Raise ``InputError`` listing any required tables and columns that are missing."""
    missing = []
    for name, columns in required.items():
        if name not in tables:
            missing.append(f"table {name}")
            continue
        actual_columns = {column.lower() for column in tables[name].columns}
        missing += [
            f"column {name}.{column}"
            for column in columns
            if column not in actual_columns
        ]
    if missing:
        raise InputError(f"the dataset lacks {', '.join(missing)}")


def _write_table_version(
    rows: DataFrame, path: str, kind: str, number: int | None
) -> DataFrame:
    spark = rows.sparkSession
    existing_writes = _list_current_writes(spark, path, as_of=number)
    if not existing_writes and _is_plain_table(spark, path):
        raise InputError(
            f"{path} holds a table written by something else; choose another output"
        )
    if number is None:
        number = existing_writes[0].number + 1 if existing_writes else 0

    if existing_writes and existing_writes[0].number == number:
        write = existing_writes[0]
    else:
        write = _TableWrite(number, kind, f"{kind}-{number:010d}-{uuid4().hex[:8]}")
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{path}/{_WRITES_DIR}/{write.name}")
        _CURRENT_RUN_WRITES[path].append(write)
    _publish_current_files(spark, path)
    return spark.read.schema(rows.schema).parquet(
        *_list_data_files_for_writes(spark, path, [write])
    )


def _publish_current_files(spark: SparkSession, path: str) -> None:
    """Sync the table root with the latest snapshot, completing any interrupted publish."""
    current_names = {write.name for write in _list_current_writes(spark, path)}
    to_archive, to_publish = [], []
    for file in _list_data_files(spark, path):
        write_name, separator, part = file.group("write", "separator", "part")
        if separator == "-" and write_name not in current_names:
            to_archive.append(
                (file.string, f"{path}/{_WRITES_DIR}/{write_name}/{part}")
            )
        elif separator == "/" and write_name in current_names:
            to_publish.append((file.string, f"{path}/{write_name}-{part}"))
    for moves in (to_archive, to_publish):
        run_in_parallel(spark, lambda move: storage.rename(spark, *move), moves)


def _is_plain_table(spark: SparkSession, path: str) -> bool:
    contents = storage.glob(spark, f"{path}/{{*.parquet,*=*}}")
    return storage.is_file(spark, path) or not all(
        map(_DATA_FILE_PATTERN.search, contents)
    )


def write_table(
    rows: DataFrame, folder: str, name: str, *, number: int | None = None
) -> DataFrame:
    """Atomically overwrite the table with ``rows`` and return the written data.

    Passing ``number``, such as a micro-batch ID, makes the write idempotent. DataFrames previously
    read from the table are invalidated and must be re-read with ``as_of``.
    """
    return _write_table_version(rows, table_path(folder, name), _VERSION, number)


def append_rows(
    rows: DataFrame, folder: str, name: str, *, number: int | None = None
) -> DataFrame:
    """Atomically append ``rows`` to the table and return the appended rows.

    Passing ``number``, such as a micro-batch ID, makes the write idempotent.
    """
    return _write_table_version(rows, table_path(folder, name), _BATCH, number)


def write_dataset(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite several tables in parallel and return the written data by table name."""
    written = run_in_parallel(
        spark, lambda name: write_table(tables[name], folder, name), tables
    )
    return dict(zip(tables, written))


def expire_superseded_writes(
    spark: SparkSession, folder: str, name: str, as_of: int | None = None
) -> None:
    """Delete this run's writes that are superseded in the latest or ``as_of`` snapshot.

    Superseded writes from earlier runs are retained under ``_writes``.
    """
    path = table_path(folder, name)
    live_writes = _list_current_writes(spark, path, as_of)
    run_writes = _CURRENT_RUN_WRITES[path]
    while live_writes and run_writes and run_writes[0].number < live_writes[-1].number:
        fs, hadoop_path = storage.resolve_hadoop_path(
            spark, f"{path}/{_WRITES_DIR}/{run_writes.pop(0).name}"
        )
        fs.delete(hadoop_path, True)
