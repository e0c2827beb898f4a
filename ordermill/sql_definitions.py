"""Reference SQL for each query, used to cross-check results on a second engine.

Each package has `sql/<query>.sql` files next to its code, written in DuckDB's dialect against
views of the raw tables. The statements favor clarity over scalability. They may reference each
other by file name; those in `sql/shared/` are only used as dependencies.
"""

import re
from pathlib import Path

PACKAGE = Path(__file__).parent


def sql_definitions(folder: Path = PACKAGE) -> dict[str, str]:
    """Return a self-contained statement for each query with an SQL file under `folder`."""
    queries = _read_sql_files(folder, "*/sql/*.sql")
    sql_by_name = _read_sql_files(PACKAGE, "*/sql/**/*.sql") | _read_sql_files(
        folder, "*/sql/**/*.sql"
    )
    return {name: _inline_dependencies(name, sql_by_name) for name in queries}


def _read_sql_files(folder: Path, pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.glob(pattern))
    }


def _inline_dependencies(query_name: str, sql_by_name: dict[str, str]) -> str:
    """Return the query with its dependencies inlined as CTEs, in dependency order."""
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[name]):
            if dependency in sql_by_name and dependency not in ctes:
                add_cte(dependency)
        ctes[name] = sql_by_name[name]

    add_cte(query_name)
    cte_sql = ",\n".join(
        f"{name} AS (\n{statement})" for name, statement in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {query_name}"
