"""Cross-table checks: orphaned foreign keys, join fan-out and count reconciliation."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr

from wreckoner.functions import labels
from wreckoner.functions.sql_text import literal
from wreckoner.operators.cleaning import drop_nulls
from wreckoner.operators.combining import count_rows_per_key, union_all
from wreckoner.plans.vehicles import casualty_counts, aggregate_per_vehicle
from wreckoner.schema import CRASH_KEY, PERSON_KEY, UNIT_KEY


class ForeignKey(NamedTuple):
    """A constraint that each ``child`` row matches a ``parent`` row on ``keys``."""

    child: str
    parent: str
    keys: Sequence[str]


# Foreign keys that the eight report analyses join on.
JOINED_FOREIGN_KEYS = (
    ForeignKey("damages", "units", CRASH_KEY),
    ForeignKey("persons", "units", UNIT_KEY),
    ForeignKey("charges", "units", UNIT_KEY),
    ForeignKey("charges", "persons", PERSON_KEY),
)
ALL_FOREIGN_KEYS = (
    *JOINED_FOREIGN_KEYS,
    ForeignKey("endorsements", "units", UNIT_KEY),
    ForeignKey("restrictions", "units", UNIT_KEY),
)


def _count_rows_by_grain(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> Iterator[tuple[list[str], list[ForeignKey], DataFrame]]:
    """Yield each grain's key columns, its foreign keys and their tables' row counts per key.

    Foreign keys at the same grain share one shuffle.
    """
    for keys in dict.fromkeys(tuple(fk.keys) for fk in foreign_keys):
        grain_fks = [fk for fk in foreign_keys if tuple(fk.keys) == keys]
        grain_tables = {
            name: tables[name] for fk in grain_fks for name in (fk.child, fk.parent)
        }
        yield list(keys), grain_fks, count_rows_per_key(grain_tables, keys)


def orphan_keys(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey] = ALL_FOREIGN_KEYS,
) -> DataFrame:
    """Count child rows for each foreign key value that contains a null or has no parent row."""
    orphan_dfs = []
    for keys, grain_fks, counts_df in _count_rows_by_grain(tables, foreign_keys):
        stack_args = ", ".join(
            f"{literal(child)}, {literal(parent)}, {child}, {parent}"
            for child, parent, _ in grain_fks
        )
        null_key_sql = " OR ".join(f"{key} IS NULL" for key in keys)
        orphan_dfs.append(
            counts_df.selectExpr(
                *keys,
                f"stack({len(grain_fks)}, {stack_args}) AS (child_table, parent_table, row_count, found)",
            ).filter(f"row_count > 0 AND (found = 0 OR {null_key_sql})")
        )
    key_columns = dict.fromkeys(key for fk in foreign_keys for key in fk.keys)
    return union_all(orphan_dfs).select(
        "child_table", "parent_table", *key_columns, "row_count"
    )


def join_fanout_profile(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey] = JOINED_FOREIGN_KEYS,
) -> DataFrame:
    """Compute each foreign key's inner join cardinality from per-key counts, without joining."""

    def build_metrics_sql(fk: ForeignKey) -> str:
        joined_rows_sql = f"{fk.child} * {fk.parent}"
        return f"""struct(
            {literal(fk.child)} AS left_table,
            {literal(fk.parent)} AS right_table,
            count_if({joined_rows_sql} > 0) AS matched_keys,
            coalesce(sum({joined_rows_sql}), 0) AS joined_rows,
            coalesce(max({joined_rows_sql}), 0) AS max_key_rows,
            count_if({fk.child} > 1 AND {fk.parent} > 1) AS many_to_many_keys)"""

    return union_all(
        drop_nulls(counts_df, keys)
        .selectExpr(f"array({', '.join(map(build_metrics_sql, grain_fks))}) AS links")
        .selectExpr("inline(links)")
        for keys, grain_fks, counts_df in _count_rows_by_grain(tables, foreign_keys)
    )


def casualty_reconciliation(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Return vehicles with more deaths or injuries in ``persons`` than reported in ``units``.

    Lower counts in ``persons`` are not flagged, because most passengers aren't listed.
    """
    severity = col("prsn_injry_sev_id")
    person_counts_df = (
        drop_nulls(persons, PERSON_KEY)
        .filter(severity.isin(labels.KILLED, *labels.INJURY_LABELS))
        .groupBy(*PERSON_KEY)
        .agg(bool_or(severity == labels.KILLED).alias("killed"))
        .groupBy(*UNIT_KEY)
        .agg(
            expr("count_if(killed) AS killed_persons"),
            expr("count_if(NOT killed) AS injured_persons"),
        )
    )
    return (
        aggregate_per_vehicle(units, *casualty_counts())
        .join(person_counts_df, UNIT_KEY, "left")
        .fillna(0, ["killed_persons", "injured_persons"])
        .filter("killed_persons > deaths OR injured_persons > injuries")
    )
