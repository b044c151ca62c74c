"""Result SQL for queries whose result can be stated in plain SQL.

Each ``sql/<query>.sql`` file is DuckDB SQL over the input tables registered
as views under their own names. The test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def result_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query that has result SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
