"""Whole jobs: each reads the input tables from a folder and returns its result DataFrame.

``sql/`` holds reference SQL for queries whose result plain SQL can state;
the tests run it in an embedded database over the same tables and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL statement of a query, by query name."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
