"""Reference definitions of the query results, in plain DuckDB SQL over the archive's tables.

Each package has a ``sql`` folder with one file per result. The statements favour clarity over
speed and share no logic with the Spark jobs, so the tests use them as an independent check. A file
declares its dependencies with directives like ``-- uses: silver_claims, landed_fnol as raw_fnol``.
These become CTEs visible to the whole statement; a ``-- nests:`` dependency gets its own CTE scope.
"""

import re
from functools import cache
from pathlib import Path


def names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_find_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained ``SELECT`` for the named result, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(definition: str, alias: str) -> None:
        sql = _find_sql_files()[definition].read_text(encoding="utf-8")
        for dependency, dependency_alias in _parse_directive(sql, "uses"):
            if dependency_alias not in ctes:
                add_cte(dependency, dependency_alias)
        for nested, nested_alias in _parse_directive(sql, "nests"):
            ctes[nested_alias] = (
                f"{nested_alias} AS MATERIALIZED (\n{build_statement(nested)})"
            )
        ctes[alias] = f"{alias} AS MATERIALIZED (\n{sql})"

    add_cte(name, name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _parse_directive(sql: str, keyword: str) -> list[tuple[str, str]]:
    entries = ",".join(re.findall(rf"^-- {keyword}:(.*)$", sql, re.MULTILINE))
    return [
        (name, alias or name)
        for name, alias in re.findall(r"(\w+)(?: as (\w+))?", entries)
    ]


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
