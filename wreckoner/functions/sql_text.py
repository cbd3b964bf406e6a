"""Quoting for expressions that are generated as SQL text, one per column of a wide table.

A string crosses into the JVM in one call, where the same ``Column`` tree takes dozens.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def identifier(name: str) -> str:
    """A column name, safe to use whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A string constant."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in_sql(name: str, values: Iterable[str]) -> str:
    """The test that a column holds one of ``values``."""
    return f"{identifier(name)} IN ({', '.join(map(literal, values))})"


def to_schema_ddl(columns: Mapping[str, str]) -> str:
    """A schema, given as column name to type, in the form that readers accept."""
    return ", ".join(f"{identifier(name)} {kind}" for name, kind in columns.items())
