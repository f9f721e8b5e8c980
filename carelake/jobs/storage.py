"""Stored-dataset jobs: history that may not exist yet, and safe replacement of a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.session import read_table, work_path
from carelake.sources.parquet import read_stored, replace_stored


def parquet_scan_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the facility table in a new folder and read it back as history.

    A folder that does not exist reads as an empty history; any other read failure raises.
    """
    path = work_path(spark, "providers_history")
    replace_stored(read_table(spark, data_dir, "providers"), path)
    return read_stored(spark, path)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the facility table, then replace it with a rewrite computed from the stored rows.

    The rewrite (the distinct union of the stored table with itself) reads the path it replaces,
    which is safe because each replacement is a new committed version beside the old one.
    """
    path = work_path(spark, "providers_sink")
    replace_stored(read_table(spark, data_dir, "providers"), path)
    stored = read_stored(spark, path)
    replace_stored(stored.unionByName(stored).distinct(), path)
    return read_stored(spark, path)
