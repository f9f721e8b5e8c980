"""Jobs over the landing drops themselves: facility histories, trends and checks before ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.plans import drop_checks
from carelake.plans import facility_history as history
from carelake.plans import value_drift
from carelake.session import read_table, work_path


def facility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every facility's versions: which figures held from when until when."""
    return history.facility_history(read_table(spark, data_dir, "landing_files"))


def quarterly_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staffing, turnover and bed utilization per state and quarter, each facility counted once."""
    return history.quarterly_state_trend(read_table(spark, data_dir, "landing_files"))


def check_landing_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV file: broken records, changed columns and types, and whether it was sent before."""
    return drop_checks.check_drops(read_table(spark, data_dir, "landing_files"), work_path(spark, "ragged-records"))


def value_drift_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every file's numbers against the quartiles of all earlier files, from stored summaries of these."""
    files = read_table(spark, data_dir, "landing_files")
    values, path = value_drift.number_values(files), work_path(spark, "value-summaries")
    value_drift.summarise_files(files, values).write.parquet(path)
    return value_drift.value_drift(values, spark.read.parquet(path))
