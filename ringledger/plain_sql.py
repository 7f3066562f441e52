"""Reference implementations of the exact queries, in plain DuckDB SQL over the same tables.

Each package keeps these statements in its ``sql`` folder. They favour readability over
scalability, and the tests check the Spark queries against them. A statement can declare
dependencies on others with a line such as ``-- uses: centre_calls, day_splits``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def names() -> list[str]:
    """Return all statement names, including those used only as dependencies."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a complete statement, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    lines = [
        line
        for line in _load_sql_files()[name].splitlines()
        if line.startswith(_USES_PREFIX)
    ]
    direct_deps = [
        dep.strip()
        for line in lines
        for dep in line.removeprefix(_USES_PREFIX).split(",")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
