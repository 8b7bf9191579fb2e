"""SQL statements (DuckDB dialect) stating what some jobs return, for cross-checking.

Each ``sql/<name>.sql`` file reads the stored tables as views named after them
(``fund_daily``, ``fund_versions``) and computes exactly what the Spark job of the
same name returns, with exact integer arithmetic for the rounded ratios.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
