"""Missing-value imputation: exact medians for numbers, modes for everything else.

Statistics are computed once per call (a few small distributed aggregates) and then applied as
literals, so the filling itself is a single narrow projection with no join or shuffle.
"""

from __future__ import annotations

import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.expressions import col, nan_to_null, numeric_columns, other_columns
from carelake.functions.stats import approx_quantiles, exact_medians, exact_modes
from carelake.operators.profile import columns_with_gaps

UNKNOWN = "Unknown"
"""Fill value of a text column that has no values at all."""


def _replace(df: DataFrame, exprs: dict[str, F.Column]) -> DataFrame:
    """Replace the named columns in place, keeping every other column and the column order."""
    return df.select(*[exprs[c].alias(c) if c in exprs else col(c) for c in df.columns])


def _literal(value: Any, data_type: T.DataType) -> F.Column:
    """The value in the column's type; timestamps go by ISO text, which no local time zone shifts."""
    return F.lit(value.isoformat() if isinstance(value, datetime.datetime) else value).cast(data_type)


def fill_values(df: DataFrame, values: dict[str, Any], as_double: tuple[str, ...] = ()) -> DataFrame:
    """Replace NULL (and NaN) in each column by the given value; ``as_double`` columns become double."""
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs: dict[str, F.Column] = {}
    for c, v in values.items():
        if c in as_double:
            current = nan_to_null(col(c).cast("double"), T.DoubleType())
            exprs[c] = current if v is None else F.coalesce(current, F.lit(float(v)))
        else:
            current = nan_to_null(col(c), types[c])
            exprs[c] = current if v is None else F.coalesce(current, _literal(v, types[c]))
    return _replace(df, exprs)


def _with_gaps(df: DataFrame, columns: list[str]) -> list[str]:
    """The given columns that hold at least one NULL or NaN (one aggregate pass)."""
    gaps = columns_with_gaps(df.select(*[col(c) for c in columns])) if columns else set()
    return [c for c in columns if c in gaps]


def fill_median(df: DataFrame, columns: list[str] | None = None, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Numeric columns as double with NULL/NaN replaced by the column's exact median.

    A column with no values stays NULL. Medians are computed only for columns with gaps.
    """
    cols = columns if columns is not None else numeric_columns(df, exclude)
    medians = {c: None for c in cols} | exact_medians(df, _with_gaps(df, cols))
    return fill_values(df, medians, as_double=tuple(cols))


def fill_median_approx(
    df: DataFrame, columns: list[str] | None = None, rel_error: float = 0.001, exclude: tuple[str, ...] = ()
) -> DataFrame:
    """Like :func:`fill_median` but with a median within ``rel_error * n`` ranks (one sketch pass)."""
    cols = columns if columns is not None else numeric_columns(df, exclude)
    medians = {c: q[0] for c, q in approx_quantiles(df, cols, [0.5], rel_error).items()}
    return fill_values(df, medians, as_double=tuple(cols))


def mode_fill_values(df: DataFrame, columns: list[str], unknown_text: bool = True) -> dict[str, Any]:
    """Fill value per column: its mode, or ``Unknown`` for a text column without any value."""
    modes = exact_modes(df, columns)
    if unknown_text:
        types = {f.name: f.dataType for f in df.schema.fields}
        for c in columns:
            if modes[c] is None and isinstance(types[c], T.StringType):
                modes[c] = UNKNOWN
    return modes


def fill_mode(
    df: DataFrame, columns: list[str] | None = None, exclude: tuple[str, ...] = (), unknown_text: bool = True
) -> DataFrame:
    """Non-numeric columns with NULL replaced by the column's mode (ties to the smallest value).

    A text column that has no values becomes ``Unknown`` when ``unknown_text`` is set; other
    columns without values stay NULL. Modes are computed only for columns with gaps, so complete
    columns (often long texts) are never grouped by value.
    """
    cols = columns if columns is not None else other_columns(df, exclude)
    values = {c: None for c in cols} | mode_fill_values(df, _with_gaps(df, cols), unknown_text)
    return fill_values(df, values)
