"""Reference definitions of the queries in DuckDB SQL, used to test them.

``sql/layers.sql`` defines the bronze, silver and gold layers as common
table expressions over the eight raw text tables; ``sql/<query>.sql`` holds
each query's final SELECT. ``reference_sql(name)`` joins the two into one
statement that runs over views named after the raw tables.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
LAYERS_FILE = "layers.sql"


@cache
def _read(name: str) -> str:
    return (SQL_DIR / name).read_text()


def reference_names() -> list[str]:
    """Names of the queries that have a reference definition."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name != LAYERS_FILE)


def reference_sql(name: str) -> str:
    """One DuckDB statement computing query ``name`` from the raw tables."""
    return "WITH\n" + _read(LAYERS_FILE) + "\n" + _read(f"{name}.sql")
