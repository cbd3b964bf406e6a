"""Read and write the YAML manifest that lists the locations of the six CSV inputs.

    INPUT_FILENAME:
      Units: s3a://reports/2024/units/
      Primary_Person: data/persons-*.csv
      Charges: data/csv_files.parquet
      ...
    COLUMNS_BY_NAME: true

A location is a CSV file, a directory or a glob pattern. A location ending in ``.parquet`` is read
as a delivery table, filtered to the input's source name. Spark resolves relative paths as usual.

Fields are read by position in schema order. Set the optional ``COLUMNS_BY_NAME`` to match them by
header name instead. This applies only to CSV files in storage, not to delivery tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import yaml
from pyspark.sql import SparkSession

from wreckoner.errors import InputError
from wreckoner.schema import TABLES
from wreckoner.sources import storage
from wreckoner.sources.csv import (
    CsvInput,
    DeliveredFiles,
    StoredFiles,
    materialize_by_source,
)
from wreckoner.sources.tables import read_table

INPUTS_KEY = "INPUT_FILENAME"
COLUMNS_BY_NAME_KEY = "COLUMNS_BY_NAME"


class Manifest(NamedTuple):
    """The location of each input, and whether columns of stored files are matched by name."""

    locations: dict[str, str]
    by_name: bool


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read the manifest at ``path``. Raise ``InputError`` listing any required inputs it omits."""
    if not storage.is_file(spark, path):
        raise InputError(f"there is no manifest at {path}")
    try:
        document = yaml.safe_load(storage.read_text(spark, path))
    except yaml.YAMLError as error:
        raise InputError(f"manifest {path} is not valid YAML: {error}") from error
    entries = document.get(INPUTS_KEY) if isinstance(document, dict) else None
    if not isinstance(entries, dict):
        entries = {}
    locations = {table.source_name: entries.get(table.source_name) for table in TABLES}
    missing = [
        name
        for name, location in locations.items()
        if not (location and isinstance(location, str))
    ]
    if missing:
        raise InputError(
            f"manifest {path} gives no path under {INPUTS_KEY} for {', '.join(missing)}"
        )
    return Manifest(locations, document.get(COLUMNS_BY_NAME_KEY) is True)


def write_manifest(
    spark: SparkSession, path: str, locations: Mapping[str, str]
) -> None:
    """Write a manifest that maps input names to locations."""
    storage.write_text(spark, path, yaml.safe_dump({INPUTS_KEY: dict(locations)}))


def open_inputs(spark: SparkSession, manifest_path: str) -> list[CsvInput]:
    """Open the manifest's six inputs. Raise ``InputError`` listing any with no matching files."""
    locations, by_name = read_manifest(spark, manifest_path)
    missing = [
        f"{name} ({location})"
        for name, location in locations.items()
        if not storage.glob_exists(spark, location)
    ]
    if missing:
        raise InputError(f"no files found for input {', '.join(missing)}")

    delivery_tables = {}
    for location in set(locations.values()):
        if location.endswith(".parquet"):
            data_dir, _, name = location.removesuffix(".parquet").rpartition("/")
            delivery_tables[location] = materialize_by_source(
                read_table(spark, data_dir or ".", name)
            )

    inputs: list[CsvInput] = []
    for table in TABLES:
        location = locations[table.source_name]
        if location in delivery_tables:
            inputs.append(DeliveredFiles(delivery_tables[location], table))
        else:
            inputs.append(StoredFiles(spark, location, table, by_name))
    return inputs
