"""Access to the independent SQL statements that sit beside the operators.

Each ``<name>.sql`` file states, in plain SQL over the raw tables
(``pos_tickets``, ``pos_ticket_lines``, ``shops``, ``product_catalog``,
``vendor_master``, ``promo_assignments``), what the query of the same name
returns.  The tests run them in DuckDB and compare with the Spark operators.
"""

from __future__ import annotations

from pathlib import Path

ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(ROOT.rglob("*.sql"))}


def read_sql(name: str) -> str:
    return sql_files()[name].read_text()
