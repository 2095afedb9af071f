"""Plain SQL reference implementations of each query, not optimized for scale.

The statements are in the `sql` folder next to each query's code and can reference each other by
name. They are written for DuckDB, over views named after the files in a data folder. The tests
compare their results with those of the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def build_plain_sql(name: str) -> str:
    """Build the named query with all of its dependencies as CTEs.

    CTEs are materialized because a `DISTINCT ON` inlined into a join is nondeterministic in DuckDB.
    """
    ctes = (
        f"{cte} AS MATERIALIZED (\n{_SQL_FILES[cte].read_text()})"
        for cte in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", _SQL_FILES[name].read_text())
    upstream = [
        dep
        for table in tables
        if table in _SQL_FILES
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*upstream, name]))
