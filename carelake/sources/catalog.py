"""Catalog: make stored datasets queryable by name, and run SQL text over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.sources.parquet import read_stored, stored_below


def register_stored(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register the dataset stored at ``path`` as the temporary view ``name``.

    Column names are lower-cased and otherwise kept (spaces, colons, slashes, parentheses, dots),
    so queries refer to them with quoted identifiers.
    """
    df = read_stored(spark, path)
    lowered = df.toDF(*[c.lower() for c in df.columns])
    lowered.createOrReplaceTempView(name)
    return lowered


def register_folder(spark: SparkSession, folder: str) -> list[str]:
    """Register every dataset stored below ``folder`` under its own name; return the names.

    The folder itself is the lasting catalog: a new session that knows only this location finds the
    same tables with their current rows.
    """
    found = stored_below(spark, folder)
    for name, path in found.items():
        register_stored(spark, name, path)
    return list(found)


def run_sql(spark: SparkSession, text: str, double_quoted_identifiers: bool = True) -> DataFrame:
    """Run SQL text; with ``double_quoted_identifiers`` a ``"long name"`` is a column, not a string.

    The setting is restored afterwards. Failures raise; they never yield an empty table.
    """
    key = "spark.sql.ansi.doubleQuotedIdentifiers"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(double_quoted_identifiers).lower())
    try:
        df = spark.sql(text)
        # Resolve now, while the setting is in force; the plan keeps the resolved columns.
        df.schema
        return df
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
