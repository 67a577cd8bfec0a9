"""Reference definitions of the queries, in plain DuckDB SQL over the same tables.

Each definition is in the ``sql`` directory next to its query's code. Definitions use naive pairwise
logic, so they are only suitable for small datasets. A leading ``-- uses: a, b`` line lists the
shared CTEs in ``sources/sql`` that a definition depends on.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files


def get_query_sql(query: Callable) -> str | None:
    """Return the SQL for a query with default parameters, or None for an approximate query."""
    path = files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"
    return (
        with_shared_ctes(path.read_text(encoding="utf-8")) if path.is_file() else None
    )


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs listed in the statement's ``-- uses:`` header."""
    uses_match = re.match(r"-- uses: (.+)", sql)
    if not uses_match:
        return sql
    cte_dir = files("livetally.sources") / "sql"
    ctes = ",\n".join(
        (cte_dir / f"{name}.sql").read_text(encoding="utf-8").strip()
        for name in uses_match[1].split(", ")
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{sql}\n)"
