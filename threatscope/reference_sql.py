"""Reference SQL: what a query returns, stated in plain SQL for DuckDB.

Each ``<query>.sql`` file sits beside the module that implements the query
and reads the landed tables as views named ``netlogs``, ``log_messages``,
``serving_cells`` and ``ip_queries``. Tests run the Spark query and the SQL
over the same tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Every reference SQL text of the package, by query name."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
