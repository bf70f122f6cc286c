"""SQL (DuckDB dialect) that states independently what a job returns.

Each ``<job>.sql`` file beside the job modules computes the job's result over
views named after the tables; tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
