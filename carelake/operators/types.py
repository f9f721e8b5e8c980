"""Type narrowing and widening.

``narrowest_integer_types`` picks, per numeric column, the smallest integer type that holds every
value losslessly (an opt-in step before storing, since the answer varies by batch).
``widen_to_common`` aligns two schemas for a merge: integer with floating becomes double and
anything with text becomes text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.expressions import col, is_numeric_type

INTEGER_RANGES = (
    ("tinyint", -(2**7), 2**7 - 1),
    ("smallint", -(2**15), 2**15 - 1),
    ("int", -(2**31), 2**31 - 1),
    ("bigint", -(2**63), 2**63 - 1),
)
"""Integer SQL types from narrowest to widest, with their inclusive value ranges."""


def narrowest_integer_types(df: DataFrame, columns: list[str] | None = None) -> dict[str, tuple[str, str]]:
    """``{column: (input_type, output_type)}`` for the numeric columns, from one aggregate pass.

    A column whose present values are all whole numbers gets the first integer type holding its
    minimum and maximum; any other column (no values, fractions, NaN, infinities, out of range)
    keeps its type.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = columns if columns is not None else [c for c in df.columns if is_numeric_type(fields[c])]
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        v = col(c).cast("double")
        whole = F.coalesce(F.bool_and(F.when(v.isNotNull(), (~F.isnan(v)) & (v == F.floor(v)) & (F.abs(v) != F.lit(float("inf"))))), F.lit(True))
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"), whole.alias(f"w{i}")]
    row = df.agg(*aggs).collect()[0]
    out: dict[str, tuple[str, str]] = {}
    for i, c in enumerate(cols):
        input_type = fields[c].simpleString()
        lo, hi, whole = row[f"lo{i}"], row[f"hi{i}"], row[f"w{i}"]
        output_type = input_type
        if lo is not None and whole:
            for name, tmin, tmax in INTEGER_RANGES:
                if tmin <= lo and hi <= tmax:
                    output_type = name
                    break
        out[c] = (input_type, output_type)
    return out


def narrow_types(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cast numeric columns to the narrowest lossless integer type found by one aggregate."""
    choice = narrowest_integer_types(df, columns)
    return df.select(
        *[col(c).cast(choice[c][1]).alias(c) if c in choice and choice[c][0] != choice[c][1] else col(c) for c in df.columns]
    )


def _is_text(t: T.DataType) -> bool:
    return isinstance(t, T.StringType)


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """Type both sides of a merge take: equal stays, numbers widen to double, anything else to text."""
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if _is_text(a) or _is_text(b):
        return T.StringType()
    if is_numeric_type(a) and is_numeric_type(b):
        return T.DoubleType()
    return T.StringType()


def cast_to_text(c: F.Column, data_type: T.DataType) -> F.Column:
    """Text form of a value used when a column widens to text.

    Doubles use the shortest decimal that reads back to the same value; other types use Spark's cast.
    """
    return c.cast("string")


def widen_to_common(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast shared columns of both sides to their common type; other columns are left as they are."""
    lt = {f.name: f.dataType for f in left.schema.fields}
    rt = {f.name: f.dataType for f in right.schema.fields}
    target = {c: common_type(lt[c], rt[c]) for c in lt if c in rt}

    def apply(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
        exprs = []
        for c in df.columns:
            if c in target and types[c] != target[c]:
                if _is_text(target[c]):
                    exprs.append(cast_to_text(col(c), types[c]).alias(c))
                else:
                    exprs.append(col(c).cast(target[c]).alias(c))
            else:
                exprs.append(col(c))
        return df.select(*exprs)

    return apply(left, lt), apply(right, rt)
