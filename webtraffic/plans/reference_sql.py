"""Reference SQL of the jobs, for DuckDB over the same tables.

Each ``sql/<job>.sql`` file states in plain SQL what the job of that name
returns with the default settings, over views named after the tables
(``hits``, ``requests``, ``domains``, ``log_lines``, ``mirrored_lines``,
``marketplaces``).  The
tests run both and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
