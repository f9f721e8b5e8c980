"""Ready-made jobs of ``(spark, data_dir)`` over a folder of Parquet tables named ``<table>.parquet``."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL text, stored beside this package as ``<name>.sql``, that states what a query returns."""
    return (_SQL_DIR / f"{name}.sql").read_text()
