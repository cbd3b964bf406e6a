"""SQL expression builders for strict parsing of CSV fields.

A plain cast is too lenient for police records: it parses ' 7 ' as 7 and '2023' as a timestamp. A
field is converted only if it matches the expected format exactly and is valid for the target type.
"""

from __future__ import annotations

from wreckoner.functions.sql_text import identifier, literal

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
    "timestamp_ntz": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}


def try_parse_sql(column: str, dtype: str) -> str:
    """Build SQL that casts a string column to ``dtype``, returning null for invalid values."""
    field = identifier(column)
    if dtype == "string":
        return field
    return f"CASE WHEN {field} RLIKE {literal(_TYPE_PATTERNS[dtype])} THEN try_cast({field} AS {dtype}) END"


def is_unparsable_sql(column: str, dtype: str) -> str:
    """Build a SQL predicate that matches non-null strings that cannot be parsed as ``dtype``."""
    return (
        f"({identifier(column)} IS NOT NULL AND {try_parse_sql(column, dtype)} IS NULL)"
    )
