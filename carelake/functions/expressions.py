"""Column expressions shared by the metric and cleaning code.

All helpers build built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """Backtick-quote a column name so spaces, dots, colons and parentheses stay literal."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """A column reference by its exact name, even when the name holds dots."""
    return F.col(quote(name))


def round_places(c: Column | str, places: int) -> Column:
    """Round half away from zero to ``places`` decimals as ``round(x * 10^d) / 10^d``.

    Scaling first makes doubles such as 0.285 round the same way in every engine.
    """
    scale = float(10**places)
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c * F.lit(scale)) / F.lit(scale)


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as doubles, NULL when either side is NULL or the divisor is zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pearson(y: Column, x: Column) -> Column:
    """Population Pearson correlation over complete pairs, NULL for constant or one-row groups.

    Spark's ``corr`` raises on a zero variance under ANSI mode; this form divides the population
    covariance by the product of population standard deviations with ``try_divide``.
    """
    both = y.isNotNull() & x.isNotNull()
    yy = F.when(both, y.cast("double"))
    xx = F.when(both, x.cast("double"))
    return F.try_divide(F.covar_pop(yy, xx), F.stddev_pop(yy) * F.stddev_pop(xx))


def slope(y: Column, x: Column) -> Column:
    """Least-squares slope of ``y`` on ``x`` over complete pairs, NULL when ``x`` is constant."""
    both = y.isNotNull() & x.isNotNull()
    yy = F.when(both, y.cast("double"))
    xx = F.when(both, x.cast("double"))
    return F.try_divide(F.covar_pop(yy, xx), F.var_pop(xx))


def format_percent(ratio_pct: Column, places: int = 1) -> Column:
    """Text such as ``82.1%`` for a percentage value; NULL stays NULL."""
    return F.when(ratio_pct.isNotNull(), F.format_string(f"%.{places}f%%", ratio_pct))


def nan_to_null(c: Column, data_type: T.DataType) -> Column:
    """Floating NaN becomes NULL; other types pass through."""
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


def is_numeric_type(data_type: T.DataType) -> bool:
    """Integer or floating types; booleans, dates and decimals-as-text are not numeric."""
    return isinstance(
        data_type,
        (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType),
    )


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    """Names of the integer and floating columns of ``df`` (never booleans), minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name not in skip]


def other_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    """Names of the non-numeric columns of ``df`` (text, dates, booleans, ...)."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if not is_numeric_type(f.dataType) and f.name not in skip]


def nulls_cleared(df: DataFrame) -> DataFrame:
    """Turn floating NaN into NULL in every floating column, keeping column order and names."""
    return df.select(
        *[nan_to_null(col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]
    )
