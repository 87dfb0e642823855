"""Plain-SQL statements of what several jobs return, kept beside the jobs as tests of them.

Each ``sql/<job>.sql`` file runs on DuckDB (or any engine with the same
functions) over views named after the lake tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def plain_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
