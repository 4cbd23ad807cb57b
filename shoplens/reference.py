"""Reference SQL statements stored beside the queries they describe.

``operators/<query>.sql`` and ``plans/<query>.sql`` state, for a query's
default parameters, what it returns over the shop tables registered as
views. They are written in the most direct relational form (self joins,
correlated subqueries, a recursive walk for stock allocation) and serve as
independent checks of the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
SQL_DIRS = (_PACKAGE / "operators", _PACKAGE / "plans")


def _files() -> dict[str, Path]:
    return {p.stem: p for folder in SQL_DIRS for p in folder.glob("*.sql")}


def reference_sql_names() -> list[str]:
    """Queries that have a reference SQL statement."""
    return sorted(_files())


def reference_sql(name: str) -> str:
    """The reference SQL statement of one query."""
    return _files()[name].read_text()
