"""DuckDB SQL reference implementations of the queries, used by tests to verify results.

``NAME.sql`` implements the query of that name over views named after the input tables. Files in
``shared`` define reusable CTEs, which are prepended to any query that references them.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__name__)


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL reference implementation."""
    return sorted(_load_statements(_SQL_FOLDER))


def build_expected_sql(name: str) -> str:
    """Build a self-contained SQL statement for the named query, including its shared CTEs."""
    query = _load_statements(_SQL_FOLDER)[name]
    shared_sql = _load_statements(_SQL_FOLDER / "shared")
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for relation in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if relation in shared_sql and relation not in ctes:
                collect_ctes(shared_sql[relation])
                ctes[relation] = (
                    f"{relation} AS MATERIALIZED (\n{shared_sql[relation]})"
                )

    collect_ctes(query)
    return (
        f"WITH {', '.join(ctes.values())}\nSELECT * FROM (\n{query})" if ctes else query
    )


def _load_statements(folder) -> dict[str, str]:
    sql_files = (entry for entry in folder.iterdir() if entry.name.endswith(".sql"))
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }
