"""Reference SQL for the queries, one ``sql/<query>.sql`` file each.

Each file is DuckDB SQL over views named after the raw-line tables
(``log_lines``, ``text_lines``, ``totals_lines``) that states what the
query of the same name returns. They are a second, independent statement
of each query's rules, used by the tests to check the Spark plans; the
queries themselves never run them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
