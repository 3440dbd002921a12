"""Reference SQL for the jobs, written for DuckDB over the raw extracts.

Each file in ``sql/`` states, independently of the Spark code, what one job
returns, with the extracts available as tables named ``src_users``,
``src_bookings``, ``src_properties``, ``src_hosts`` and ``src_destinations``.
The test suite runs them in DuckDB and compares the rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all jobs with reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
