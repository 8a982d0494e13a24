"""Reference DuckDB SQL that the tests use to cross-check query results.

A query's statement is ``sql/<function name>.sql`` in its package. A first line of ``-- uses: a, b`` declares
dependencies on other such files, which are included as CTEs.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

USES_PATTERN = re.compile(r"-- uses: (.+)")


def build_statement(query: Callable) -> str | None:
    """Build the full SQL statement for a query function, or return None if it has no fixed result (no SQL file)."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    sql_by_name: dict[str, str] = {}
    _collect_sql_parts(path, sql_by_name)
    *ctes, (_, main_sql) = sql_by_name.items()
    if not ctes:
        return main_sql
    return (
        "WITH "
        + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes)
        + f"\nSELECT * FROM (\n{main_sql})"
    )


def _collect_sql_parts(path: Path, sql_by_name: dict[str, str]) -> None:
    """Add a file's SQL to ``sql_by_name`` after recursively adding its dependencies."""
    sql = path.read_text(encoding="utf-8")
    uses_match = USES_PATTERN.match(sql)
    for name in uses_match[1].split(", ") if uses_match else []:
        if name not in sql_by_name:
            (dependency_path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
            _collect_sql_parts(dependency_path, sql_by_name)
    sql_by_name[path.stem] = sql
