"""Reference implementations of the jobs in plain DuckDB SQL. Tests compare each job's output with its query.

A job's reference query is the file ``sql/<job>.sql`` in its package. It may use the named subqueries in
``sql/shared``, which are prepended as CTEs when referenced.
"""

import re
from importlib.resources import files

_PACKAGES = ("forecourt.plans", "forecourt.streaming")


def _read_sql_files(package: str, *path_parts: str) -> dict[str, str]:
    resources = sorted(
        files(package).joinpath(*path_parts).iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in resources
        if file.name.endswith(".sql")
    }


def _resolve_dependencies(sql: str, shared_ctes: dict[str, str]) -> list[str]:
    """Return the names of the shared CTEs that ``sql`` transitively depends on, in topological order."""
    referenced = (
        name
        for name in re.findall(r"\b(?:FROM|JOIN|UNPIVOT)\s+(\w+)", sql)
        if name in shared_ctes
    )
    return list(
        dict.fromkeys(
            dep
            for name in referenced
            for dep in (*_resolve_dependencies(shared_ctes[name], shared_ctes), name)
        )
    )


def load_sql_statements() -> dict[str, str]:
    """Return the full reference query of each job that has one. Queries expect views named after the input tables."""
    shared_ctes = _read_sql_files("forecourt.plans", "sql", "shared")
    statements = {}
    for package in _PACKAGES:
        for job, sql in _read_sql_files(package, "sql").items():
            ctes = ",\n".join(
                f"{name} AS (\n{shared_ctes[name]})"
                for name in _resolve_dependencies(sql, shared_ctes)
            )
            statements[job] = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
    return statements
