"""Interquartile-range outlier fences and capping.

Fences are ``q1 - k * iqr`` and ``q3 + k * iqr`` with ``k = 1.5``. Capping moves a value below
the lower fence up to it and one above the upper fence down to it; NULL stays NULL and no row is
dropped. When ``q1 == q3`` both fences equal that value, so the whole column collapses onto it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.expressions import col, nan_to_null, numeric_columns
from carelake.functions.stats import approx_quantiles, exact_quantiles, multi_table_quantiles

IQR_FACTOR = 1.5


@dataclass(frozen=True)
class Fences:
    """Quartiles and fences of one column; all ``None`` for a column without values."""

    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None


def _fences(q1: float | None, q3: float | None, factor: float) -> Fences:
    if q1 is None or q3 is None:
        return Fences(None, None, None, None)
    iqr = q3 - q1
    return Fences(q1, q3, q1 - factor * iqr, q3 + factor * iqr)


def iqr_fences(
    df: DataFrame, columns: list[str] | None = None, factor: float = IQR_FACTOR, exclude: tuple[str, ...] = ()
) -> dict[str, Fences]:
    """Exact, linearly interpolated quartiles and fences per numeric column."""
    cols = columns if columns is not None else numeric_columns(df, exclude)
    qs = exact_quantiles(df, cols, [0.25, 0.75])
    return {c: _fences(q[0], q[1], factor) for c, q in qs.items()}


def iqr_fences_of_tables(
    tables: dict[str, DataFrame], factor: float = IQR_FACTOR
) -> dict[str, dict[str, Fences]]:
    """Exact fences of every numeric column of several tables, computed in one set of jobs."""
    qs = multi_table_quantiles({n: (df, numeric_columns(df)) for n, df in tables.items()}, [0.25, 0.75])
    return {n: {c: _fences(q[0], q[1], factor) for c, q in cols.items()} for n, cols in qs.items()}


def iqr_fences_approx(
    df: DataFrame,
    columns: list[str] | None = None,
    rel_error: float = 0.001,
    factor: float = IQR_FACTOR,
    exclude: tuple[str, ...] = (),
) -> dict[str, Fences]:
    """Quartiles within ``rel_error * n`` ranks from one sketch aggregate, and their fences."""
    cols = columns if columns is not None else numeric_columns(df, exclude)
    qs = approx_quantiles(df, cols, [0.25, 0.75], rel_error)
    return {c: _fences(q[0], q[1], factor) for c, q in qs.items()}


def cap_column(c: F.Column, fences: Fences) -> F.Column:
    """Cap a double column to its fences with ``when`` (``least``/``greatest`` would turn NULL into a fence)."""
    if fences.lower is None:
        return c
    lo, hi = F.lit(float(fences.lower)), F.lit(float(fences.upper))
    return F.when(c < lo, lo).when(c > hi, hi).otherwise(c)


def cap_outliers(df: DataFrame, fences: dict[str, Fences]) -> DataFrame:
    """Numeric columns named in ``fences`` as double, capped to their fences; others unchanged."""
    out = []
    for c in df.columns:
        if c in fences:
            v = nan_to_null(col(c).cast("double"), T.DoubleType())
            out.append(cap_column(v, fences[c]).alias(c))
        else:
            out.append(col(c))
    return df.select(*out)


def fences_frame(spark, table_name: str, fences: dict[str, Fences]) -> DataFrame:
    """Fences as rows ``(table_name, column_name, q1, q3, lower_fence, upper_fence)``."""
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("q1", T.DoubleType(), True),
            T.StructField("q3", T.DoubleType(), True),
            T.StructField("lower_fence", T.DoubleType(), True),
            T.StructField("upper_fence", T.DoubleType(), True),
        ]
    )
    rows = [(table_name, c, f.q1, f.q3, f.lower, f.upper) for c, f in fences.items()]
    return spark.createDataFrame(rows, schema)


def outlier_counts(df: DataFrame, fences: dict[str, Fences], table_name: str) -> DataFrame:
    """Per column: values under the lower fence, over the upper fence, and present values.

    All columns are counted in one aggregate pass.
    """
    aggs = []
    names = list(fences)
    for i, c in enumerate(names):
        f = fences[c]
        v = nan_to_null(col(c).cast("double"), T.DoubleType())
        if f.lower is None:
            below, above = F.lit(0).cast("long"), F.lit(0).cast("long")
        else:
            below = F.count_if(v < F.lit(float(f.lower)))
            above = F.count_if(v > F.lit(float(f.upper)))
        aggs.append(F.struct(F.lit(c).alias("column_name"), below.alias("below"), above.alias("above"), F.count(v).alias("present")).alias(f"s{i}"))
    if not aggs:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, below bigint, above bigint, present bigint"
        )
    row = df.agg(*aggs)
    return row.select(F.explode(F.array(*[F.col(f"s{i}") for i in range(len(names))])).alias("s")).select(
        F.lit(table_name).alias("table_name"), "s.column_name", "s.below", "s.above", "s.present"
    )
