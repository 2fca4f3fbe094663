"""Job-level plans: each composes operators into one report, merge or publish step.

Some plans have a DuckDB statement beside them (``<name>.sql``) that states the
same result over the landed tables; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def duckdb_statements() -> dict[str, str]:
    """The SQL statements kept beside the plans, by the name of what they compute."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
