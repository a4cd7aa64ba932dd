"""Reference SQL (DuckDB dialect) that states what a query returns.

Each ``operators/sql/<query>.sql`` file computes one query's exact result
from the input tables registered as views under their own names, using
integer-cent arithmetic where DuckDB would otherwise fall back to doubles.
The test suite runs both engines on small tables and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


def load_reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_reference_sql()
