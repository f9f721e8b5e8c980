"""Query plans: facility metrics, risk views and the folder ingest job."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text, stored beside this package as ``<name>.sql``, that states what a query returns."""
    return (_SQL_DIR / f"{name}.sql").read_text()
