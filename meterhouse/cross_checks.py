"""DuckDB reference SQL for cross-checking query results.

Each package has ``sql/<query>.sql`` files that the tests compare its queries against. Statements
reference the tables in a data directory by name. A ``-- uses: a, b`` header pulls in the CTEs from
``sql/_a.sql`` and ``sql/_b.sql``, which may declare dependencies of their own.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_cross_check_sql() -> dict[str, str]:
    """Return the complete reference SQL for each query that has one, keyed by query name."""
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    sql_by_name = {path.stem: path.read_text("utf-8") for path in paths}
    return {
        name: _build_statement(name, sql_by_name)
        for name in sql_by_name
        if not name.startswith("_")
    }


def _build_statement(name: str, sql_by_name: dict[str, str]) -> str:
    ctes = ",\n".join(
        sql_by_name[cte].strip() for cte in dict.fromkeys(_parts(name, sql_by_name))
    )
    statement = sql_by_name[name].strip()
    return (
        f"WITH RECURSIVE\n{ctes}\nSELECT * FROM (\n{statement}\n)"
        if ctes
        else statement
    )


def _parts(name: str, sql_by_name: dict[str, str]) -> list[str]:
    """Return a SQL file's transitive CTE dependencies, each listed after its own dependencies."""
    direct_deps = [
        f"_{cte}"
        for line in _USES.findall(sql_by_name[name])
        for cte in line.split(", ")
    ]
    return [dep for cte in direct_deps for dep in (*_parts(cte, sql_by_name), cte)]
