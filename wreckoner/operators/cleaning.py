"""Null handling and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wreckoner.functions.labels import MISSING_TOKENS
from wreckoner.functions.sql_text import identifier, is_in_sql


def drop_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all columns).

    Unlike ``DataFrame.dropna``, this uses a predicate that Spark pushes down to the scan.
    """
    predicates = (f"{identifier(name)} IS NOT NULL" for name in columns or df.columns)
    return df.filter(" AND ".join(predicates))


def select_distinct_non_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns`` that contain no nulls."""
    return drop_nulls(df, columns).select(*columns).distinct()


def replace_tokens_with_null(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    tokens: Sequence[str] = MISSING_TOKENS,
) -> DataFrame:
    """Replace whole values such as 'NA' with null in ``columns`` (default: all string columns)."""
    columns = columns or [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {
            name: expr(
                f"CASE WHEN NOT {is_in_sql(name, tokens)} THEN {identifier(name)} END"
            )
            for name in columns
        }
    )


def drop_duplicates(
    df: DataFrame, keys: Sequence[str] = (), *, latest_by: Sequence[str] = ()
) -> DataFrame:
    """Keep one full row per key, or each distinct row if ``keys`` is empty. Nulls compare equal.

    The greatest row by ``latest_by`` is kept, with ties broken by the remaining columns, so the
    result is deterministic across reruns and task retries. Each task pre-aggregates its rows before
    the shuffle, however many duplicates a key has.
    """
    specified = {name.lower() for name in [*keys, *latest_by]}
    sort_columns = [
        *latest_by,
        *(name for name in df.columns if name.lower() not in specified),
    ]
    if not keys or not sort_columns:
        return df.distinct()
    latest_row = expr(
        f"max(struct({', '.join(map(identifier, sort_columns))})) AS _kept"
    )
    key_columns = [identifier(name) for name in keys]
    return (
        df.groupBy(*key_columns)
        .agg(latest_row)
        .selectExpr(*key_columns, "_kept.*")
        .selectExpr(*map(identifier, df.columns))
    )
