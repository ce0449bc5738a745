"""DuckDB statements that state what the jobs return, for testing them.

Each ``duckdb/<job>.sql`` file holds the statement for one job, written
independently of the Spark code with DuckDB's JSON functions. The shared
definitions in ``duckdb/change_log.sql`` (decoded log, typed and checked
changes, folded tables, histories) are put in front of every statement. The
statements read the input tables as views named ``change_feed``,
``envelope_files``, ``table_registry`` and ``quality_rules``.
"""

from __future__ import annotations

from pathlib import Path

STATEMENTS = Path(__file__).parent / "duckdb"
SHARED = "change_log"


def statement(name: str) -> str:
    """The complete DuckDB statement for one job."""
    shared = (STATEMENTS / f"{SHARED}.sql").read_text().strip()
    body = (STATEMENTS / f"{name}.sql").read_text().strip()
    return f"WITH\n{shared}\n{body}\n"


def oracle_queries() -> dict[str, str]:
    """Job name to complete DuckDB statement, for every job that has one."""
    return {p.stem: statement(p.stem) for p in sorted(STATEMENTS.glob("*.sql")) if p.stem != SHARED}
