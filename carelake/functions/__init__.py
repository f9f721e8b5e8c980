"""Column expressions and distributed statistics."""

from carelake.functions.expressions import (
    col,
    format_percent,
    is_numeric_type,
    nan_to_null,
    nulls_cleared,
    numeric_columns,
    other_columns,
    pearson,
    quote,
    round_places,
    safe_ratio,
    slope,
)

__all__ = [
    "col",
    "format_percent",
    "is_numeric_type",
    "nan_to_null",
    "nulls_cleared",
    "numeric_columns",
    "other_columns",
    "pearson",
    "quote",
    "round_places",
    "safe_ratio",
    "slope",
]
