"""Command-line interface: ``python -m wreckoner`` or, on a cluster, ``spark-submit submit.py``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Iterable, Sequence
from inspect import getdoc
from typing import Any

import yaml
from pyspark.sql import DataFrame, SparkSession

from wreckoner import catalog
from wreckoner.errors import InputError
from wreckoner.plans.ingest import loading
from wreckoner.session import build_session
from wreckoner.sources.scratch import discard_intermediates
from wreckoner.sources.tables import write_table


def _parse_assignment(text: str) -> tuple[list[Any], Any]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return [
        int(key) if key.isdigit() else key for key in name.split(".")
    ], yaml.safe_load(value)


def _to_nested_dict(assignments: Iterable[tuple[list[Any], Any]]) -> dict:
    """Convert parsed assignments to a nested dict: ``a.b=1`` becomes ``{"a": {"b": 1}}``."""
    options: dict = {}
    for (*parent_keys, leaf_key), value in assignments:
        current = options
        for key in parent_keys:
            current = current.setdefault(key, {})
        current[leaf_key] = value
    return options


def _build_parser() -> argparse.ArgumentParser:
    display_args = argparse.ArgumentParser(add_help=False)
    display_args.add_argument(
        "--rows", type=int, default=200, help="how many result rows to print"
    )
    display_args.add_argument("--log-level", default="ERROR", help="Spark's log level")
    param_args = argparse.ArgumentParser(add_help=False)
    param_args.add_argument(
        "--set",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set a parameter; in a report, NAME is ANALYSIS.PARAMETER",
    )
    csv_args = argparse.ArgumentParser(add_help=False)
    csv_args.add_argument("manifest", help="YAML file that names the six CSV inputs")
    csv_args.add_argument(
        "--output", required=True, help="folder to write the tables to"
    )

    parser = argparse.ArgumentParser(
        prog="wreckoner", description="Road-crash analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")
    commands.add_parser(
        "load",
        parents=[csv_args, display_args],
        help="load CSV files into typed tables",
    )
    report = commands.add_parser(
        "report",
        parents=[csv_args, param_args, display_args],
        help="load CSV files and write the report",
    )
    report.add_argument(
        "--exploratory",
        action="store_true",
        help="read 'NA' and the like as missing, keep ties",
    )
    run = commands.add_parser(
        "run", parents=[param_args, display_args], help="run a query on stored tables"
    )
    run.add_argument("query", choices=catalog.get_all_queries(), metavar="query")
    run.add_argument("data_dir", help="folder with the tables")
    run.add_argument(
        "--save", metavar="FOLDER", help="also store the whole result as a table"
    )
    return parser


def _list_queries() -> None:
    for topic in catalog.TOPICS:
        print(topic)
        for name, query in catalog.get_topic_queries(topic).items():
            print(f"  {name}: {getdoc(query).splitlines()[0]}")


def _execute(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "load":
        return loading.load_manifest(spark, args.manifest, args.output)
    if args.command == "report":
        report_df = loading.report_from_manifest(
            spark,
            args.manifest,
            args.output,
            exploratory=args.exploratory,
            parameters=_to_nested_dict(args.set),
        )
        return report_df.orderBy("analysis", report_df.measure.desc(), "item")
    query = catalog.get_all_queries()[args.query]
    result_df = query(spark, args.data_dir, **_to_nested_dict(args.set))
    return write_table(result_df, args.save, args.query) if args.save else result_df


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0

    logging.basicConfig(format="%(levelname)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    spark.sparkContext.setLogLevel(args.log_level)
    try:
        _execute(spark, args).show(args.rows, truncate=False)
    except InputError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    finally:
        discard_intermediates(spark)
    return 0
