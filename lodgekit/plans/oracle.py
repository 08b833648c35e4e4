"""Oracle SQL for the queries whose answer plain SQL can state.

Each ``sql/<query>.sql`` file computes the same rows as the job of that name,
written for DuckDB over views named like the input tables.  The test suite runs
both and compares the multisets of rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
