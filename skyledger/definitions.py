"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition lives in the ``sql`` directory next to its query's code and favours clarity over
scalability. The tests compare the Spark results against them. Timestamps are expressed as UTC
wall-clock times, and free-text and processing-time columns are omitted.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_PACKAGES = ("plans", "jobs", "streaming", "learning")
_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    sql_dirs = [
        resources.files("skyledger").joinpath(package, "sql") for package in _PACKAGES
    ]
    files = [
        file
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def is_defined(name: str) -> bool:
    """Return whether ``name`` has an SQL definition."""
    return name in _load_sql_files()


def _collect_dependencies(name: str, resolved: dict[str, str]) -> dict[str, str]:
    if name not in resolved:
        sql = _load_sql_files()[name]
        for directive in _USES_DIRECTIVE.findall(sql):
            for dependency in directive.split(", "):
                _collect_dependencies(dependency, resolved)
        resolved[name] = sql
    return resolved


def definition(name: str) -> str:
    """Build a standalone query for ``name``, including its ``-- uses:`` dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _collect_dependencies(name, {}).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
