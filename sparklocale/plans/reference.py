"""Reference SQL: plain statements of what some queries return, for checking them.

Each file in ``sql/`` is named after the query it states and runs on DuckDB or any
engine with the same functions, over the tables registered as views under their own
names.  The jobs never use them; tests compare each job with its statement.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def stated_queries() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
