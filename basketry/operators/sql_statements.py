"""DuckDB statements that state independently what each query returns.

Each ``sql/<query>.sql`` body is prefixed with ``sql/_prefix.sql``, which
defines the shared views (parsed orders, line revenue, existing-order lines,
normalized products) over the raw tables registered under their own names.
The test suite runs both engines on the same Parquet files and compares.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    """The full DuckDB statement for one query."""
    prefix = (SQL_DIR / "_prefix.sql").read_text()
    return prefix + (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
