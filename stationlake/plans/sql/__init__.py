"""DuckDB SQL reference implementations used to validate the predefined queries.

The statements favour readability over speed and share no code with the Spark plans. They reference
the dataset's tables by name and may use the shared CTEs in ``views/``.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_FOLDER = resources.files(__name__)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(
        file.name[:-4] for file in _SQL_FOLDER.iterdir() if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` as an executable statement, including the views it depends on."""
    return with_views(_SQL_FOLDER.joinpath(f"{name}.sql").read_text("utf-8"))


def with_views(query: str) -> str:
    """Prepend the views that ``query`` depends on as materialized CTEs."""
    ctes = ",\n".join(
        f"{view} AS MATERIALIZED (\n{view_sql})"
        for view, view_sql in _resolve_view_dependencies(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_view_dependencies(query: str) -> dict[str, str]:
    """Return the SQL of every view that ``query`` depends on, by name, in topological order."""
    views = {}
    for name in re.findall(r"\b(?:FROM|JOIN|UNPIVOT) (\w+)", query):
        file = _SQL_FOLDER.joinpath("views", f"{name}.sql")
        if file.is_file():
            view_sql = file.read_text("utf-8")
            views |= {**_resolve_view_dependencies(view_sql), name: view_sql}
    return views
