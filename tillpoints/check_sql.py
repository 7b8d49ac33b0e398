"""DuckDB reference SQL for independently verifying query results.

Each package stores its statements in its ``sql`` folder, one SELECT per file. A file declares its
dependencies in a ``-- uses: a, b`` line and references them as CTEs. To run another query on inputs
that it defines itself, it uses a ``{name}`` placeholder, which expands to that query's full SQL.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{([a-z_]+)\}")


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = []
    for line in _USES_PATTERN.findall(_load_sql_files()[name]):
        for dependency in line.split(", "):
            dependencies += [*_resolve_dependencies(dependency), dependency]
    return list(dict.fromkeys(dependencies))


def has_statement(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """Build the named query with its dependencies as CTEs, to run on views of the input tables."""
    ctes = [
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in [*_resolve_dependencies(name), name]
    ]
    statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return _PLACEHOLDER_PATTERN.sub(lambda match: build_statement(match[1]), statement)
