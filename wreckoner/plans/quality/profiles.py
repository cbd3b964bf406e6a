"""Data profiling: duplicate rows, missing values and label frequencies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, broadcast, col, count, expr, lit

from wreckoner.functions.labels import MISSING_TOKENS, PLACEHOLDER_LABELS
from wreckoner.functions.sql_text import identifier, is_in_sql, literal
from wreckoner.operators import ordered
from wreckoner.operators.cleaning import drop_nulls
from wreckoner.operators.combining import count_rows_per_key, union_all
from wreckoner.operators.counting import count_distinct_keys
from wreckoner.operators.skew import semi_join
from wreckoner.schema import CRASH_KEY, PERSON_KEY, UNIT_KEY
from wreckoner.sources.scratch import materialize

# Maps each grain to its candidate key columns and the tables to check for uniqueness.
CANDIDATE_KEYS = {
    "crash": (CRASH_KEY, ["damages"]),
    "unit": (UNIT_KEY, ["units", "persons", "charges", "endorsements", "restrictions"]),
    "person": (PERSON_KEY, ["persons", "charges"]),
    "unit_damage_areas": (
        [*UNIT_KEY, "veh_dmag_area_1_id", "veh_dmag_area_2_id"],
        ["units"],
    ),
}


class _ColumnInfo(NamedTuple):
    """Column metadata. Shuffles key on ``number`` rather than the table and column names."""

    number: int
    table: str
    name: str
    kind: str


def _list_columns(tables: Mapping[str, DataFrame]) -> list[_ColumnInfo]:
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    return [_ColumnInfo(index, *column) for index, column in enumerate(columns)]


def _column_lookup_sql(columns: Sequence[_ColumnInfo]) -> list[str]:
    """Build SQL expressions that map ``column_nbr`` to ``table_name`` and ``column_name``."""
    table_names = ", ".join(literal(column.table.lower()) for column in columns)
    column_names = ", ".join(literal(column.name.lower()) for column in columns)
    return [
        f"array({table_names})[column_nbr] AS table_name",
        f"array({column_names})[column_nbr] AS column_name",
    ]


def _unpivot_columns(
    tables: Mapping[str, DataFrame], columns: Sequence[_ColumnInfo], *extra_exprs: str
) -> DataFrame:
    """Unpivot ``columns``, which must share a data type, into ``column_nbr`` and ``value``."""
    dfs = []
    for table, table_columns in groupby(columns, key=attrgetter("table")):
        stack_args = [
            f"{column.number}, {identifier(column.name)}" for column in table_columns
        ]
        stack_expr = (
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_nbr, value)"
        )
        dfs.append(tables[table].selectExpr(stack_expr, *extra_exprs))
    return union_all(dfs)


def surplus_rows(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Count total, distinct and duplicate rows by ``keys`` per table, in one shared shuffle."""
    count_structs = ", ".join(
        f"""struct({literal(name)} AS table_name, coalesce(sum({name}), 0) AS total_rows,
                   count_if({name} > 0) AS distinct_rows)"""
        for name in tables
    )
    return (
        count_rows_per_key(tables, [identifier(key) for key in keys])
        .selectExpr(f"array({count_structs}) AS tables")
        .selectExpr("inline(tables)")
        .selectExpr("*", "total_rows - distinct_rows AS surplus_rows")
    )


def duplicate_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicates in the six tables, by full row (grain 'row') and by each candidate key."""
    checks = [("row", df.columns, [name]) for name, df in tables.items()]
    checks += [(grain, keys, names) for grain, (keys, names) in CANDIDATE_KEYS.items()]
    profile = union_all(
        surplus_rows({name: tables[name] for name in names}, keys).withColumn(
            "grain", lit(grain)
        )
        for grain, keys, names in checks
    )
    return profile.select(
        "table_name", "grain", "total_rows", "distinct_rows", "surplus_rows"
    )


def find_key_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that have conflicting rows, and the columns that differ.

    Duplicate keys are found first, so most rows skip the comparison across all columns.
    """
    non_key_columns = sorted(
        name.lower() for name in df.columns if name.lower() not in keys
    )
    duplicate_keys = drop_nulls(df, keys).groupBy(*keys).count().filter("count > 1")
    versions = (
        semi_join(df, duplicate_keys, keys)
        .groupBy(*keys, *map(identifier, non_key_columns))
        .agg(count("*").alias("_copies"))
    )

    def build_conflict_expr(name: str) -> str:
        column = identifier(name)
        partly_null = f"count({column}) NOT IN (0, count(*))"
        return f"if(min({column}) != max({column}) OR {partly_null}, {literal(name)}, NULL)"

    conflict_exprs = ", ".join(map(build_conflict_expr, non_key_columns))
    return (
        versions.groupBy(*keys)
        .agg(
            expr("sum(_copies) AS row_count"),
            expr("count(*) AS version_count"),
            expr(f"array({conflict_exprs}) AS differing_columns"),
        )
        .filter("version_count > 1")
        .withColumn("differing_columns", array_compact("differing_columns"))
    )


def missing_value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, missing-value tokens, placeholders and distinct values per column.

    Columns of the same data type are aggregated together, and the checks run only on their
    distinct values.
    """
    columns = _list_columns(tables)
    spark = next(iter(tables.values())).sparkSession
    # Seed one row per column so that columns of empty tables still appear in the result.
    dfs = [
        spark.range(len(columns), numPartitions=1).selectExpr("int(id) AS column_nbr")
    ]
    for dtype in sorted({column.kind for column in columns}):
        values = _unpivot_columns(
            tables, [column for column in columns if column.kind == dtype]
        )
        predicates = {"row_count": "true", "null_count": "value IS NULL"}
        if dtype == "string":
            predicates["token_count"] = is_in_sql("value", MISSING_TOKENS)
            predicates["stand_in_count"] = is_in_sql("value", PLACEHOLDER_LABELS)
        exprs = [
            f"if({predicate}, count, 0) AS {name}"
            for name, predicate in predicates.items()
        ]
        exprs.append("int(value IS NOT NULL) AS distinct_count")
        dfs.append(
            values.groupBy("column_nbr", "value")
            .count()
            .selectExpr("column_nbr", *exprs)
        )

    measures = [
        "row_count",
        "null_count",
        "token_count",
        "stand_in_count",
        "distinct_count",
    ]
    return (
        union_all(dfs)
        .groupBy("column_nbr")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures))
        .selectExpr(*_column_lookup_sql(columns), *measures)
    )


def label_frequencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, crash count, share and position of each value per label column."""
    columns = _list_columns(tables)
    label_columns = [
        c for c in columns if c.kind == "string" and c.name.lower().endswith("_id")
    ]
    values = _unpivot_columns(tables, label_columns, "crash_id", "1 AS row_count")
    counts = count_distinct_keys(
        values, ["column_nbr", "value"], CRASH_KEY, "crash_count", ["row_count"]
    )
    counts = materialize(counts, "labels")
    # This job is meant to detect high-cardinality columns polluted with free text, so it cannot
    # assume that a column's labels fit in a single task.
    by_frequency = [-col("row_count"), col("value").isNull(), "value"]
    ranked = ordered.apply_window_functions(
        counts, ["column_nbr"], by_frequency, {"label_position": ordered.position()}
    )
    column_totals = counts.groupBy("column_nbr").agg(
        F.sum("row_count").alias("table_rows")
    )
    return ranked.join(broadcast(column_totals), "column_nbr").selectExpr(
        *_column_lookup_sql(columns),
        "value AS label",
        "row_count",
        "crash_count",
        "row_count / table_rows AS row_share",
        "label_position",
    )
