"""Data-quality profiles: missing values, repeated rows and per-table quality lines.

Each profile of one table is a single job: either one flat aggregate, or one exchange that
groups whole rows (with map-side combining, so repeated rows are counted before they move).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.expressions import col


def _missing(name: str, data_type: T.DataType) -> F.Column:
    c = col(name)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows ``(table_name, column_name, missing, row_count)`` for every column of ``df``.

    NULL and floating NaN count as missing; empty strings do not.
    """
    fields = df.schema.fields
    row = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)],
    )
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, f in enumerate(fields)]
    return row.select(F.col("_rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"), "e.column_name", "e.missing", F.col("_rows").alias("row_count")
    )


def columns_with_gaps(df: DataFrame) -> set[str]:
    """Names of the columns holding at least one NULL or NaN, from one aggregate pass."""
    fields = df.schema.fields
    if not fields:
        return set()
    row = df.agg(*[F.max(_missing(f.name, f.dataType)).alias(f"g{i}") for i, f in enumerate(fields)]).collect()[0]
    return {f.name for i, f in enumerate(fields) if row[f"g{i}"]}


def _row_groups(df: DataFrame) -> DataFrame:
    """Distinct whole rows with their multiplicity ``_n`` (NULL equals NULL)."""
    return df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))


def duplicate_count(df: DataFrame, table_name: str) -> DataFrame:
    """One row ``(table_name, row_count, duplicate_rows)``: rows minus distinct whole rows."""
    return _row_groups(df).agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
    )


def quality_report(df: DataFrame, table_name: str) -> DataFrame:
    """One row: rows, repeated rows, missing cells and columns with at least one missing value."""
    fields = df.schema.fields
    grouped = _row_groups(df)
    miss = [F.when(_missing(f.name, f.dataType), F.lit(1)).otherwise(F.lit(0)) for f in fields]
    cells_in_row = sum(miss[1:], miss[0]) if miss else F.lit(0)
    row = grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        F.coalesce(F.sum(cells_in_row * F.col("_n")), F.lit(0)).cast("long").alias("missing_cells"),
        *[F.max(m).alias(f"h{i}") for i, m in enumerate(miss)],
    )
    has = [F.coalesce(F.col(f"h{i}"), F.lit(0)) for i in range(len(fields))]
    with_missing = sum(has[1:], has[0]) if has else F.lit(0)
    return row.select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        "duplicate_rows",
        "missing_cells",
        with_missing.cast("long").alias("columns_with_missing"),
    )
