"""Reference SQL definitions of the queries.

Each definition is in an ``sql`` directory next to the query's code. They are written for DuckDB and
favour clarity over speed, and the tests validate the Spark jobs against them. ``{{name}}`` includes
another file.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition. Estimates, samples and trained models don't."""
    return name in _files()


def load_sql_definition(name: str) -> str:
    """Load the SQL for ``name`` and expand its includes recursively."""
    sql = _files()[name].read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(lambda match: load_sql_definition(match[1]), sql)
