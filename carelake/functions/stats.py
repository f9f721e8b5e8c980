"""Distributed column statistics: exact quantiles, modes and approximate quantiles.

Exact quantiles
---------------
Spark's ``percentile`` keeps every distinct value of a group in one buffer, so an ungrouped
percentile over a large, high-cardinality column finishes in a single task. ``exact_quantiles``
instead looks the wanted ranks up in a distributed running count:

1. rows are counted per distinct value and sorted by column and value over all partitions;
2. each partition's total tells how many rows stand before the next one, so a running sum within
   partitions gives the ranks every value covers;
3. only the values at the wanted ranks, two per quantile at most, reach the driver.

These steps serve every size and every value, infinities included. Columns known to be short, such as those of
one received file, are ranked by one window each instead, with the same result. Quantiles interpolate linearly
between the neighbouring order statistics: ``v[floor(h)] + (v[ceil(h)] - v[floor(h)]) * frac(h)``
with ``h = p * (n - 1)``.

Modes
-----
``exact_modes`` counts 128-bit hashes of the values per column (map-side combined, so a hot value
costs one small row per partition) and then looks up only the values with the highest count. Long
texts are never grouped or sorted as keys.
"""

from __future__ import annotations

import datetime
import math
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.expressions import col, nan_to_null
from carelake.session import shared_dir

SHORT_COLUMN = 1 << 20
"""Number of values up to which one task sorts a whole column."""


def long_doubles(df: DataFrame, columns: list[str], offset: int = 0) -> DataFrame:
    """Numeric columns in long form ``(cid, value)``: ``offset`` + column position, and the value.

    Only non-NULL values are kept; NaN counts as missing. Names never pass through the SQL
    parser, so any header is safe.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    entries = [
        F.struct(
            F.lit(offset + i).alias("cid"),
            nan_to_null(col(c).cast("double"), T.DoubleType()).alias("value"),
        )
        for i, c in enumerate(columns)
        if c in fields
    ]
    return (
        df.select(F.explode(F.array(*entries)).alias("kv"))
        .select("kv.cid", "kv.value")
        .where(F.col("value").isNotNull())
    )


def exact_quantiles(
    df: DataFrame,
    columns: list[str],
    probs: list[float],
) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated quantiles of each column at each probability.

    Returns ``{column: [q(p) for p in probs]}``; a column without values gives ``None``s.
    NULL and NaN are skipped; repeated values count once per row.
    """
    if not columns or not probs:
        return {c: [None] * len(probs) for c in columns}
    by_id = quantiles_of_values(long_doubles(df, columns), len(columns), probs)
    return {c: by_id[i] for i, c in enumerate(columns)}


def multi_table_quantiles(
    tables: dict[str, tuple[DataFrame, list[str]]],
    probs: list[float],
) -> dict[str, dict[str, list[float | None]]]:
    """Exact quantiles of columns of several tables, computed together in the same few jobs."""
    parts, ids, offset = [], [], 0
    for name, (df, columns) in tables.items():
        if columns:
            parts.append(long_doubles(df, columns, offset))
        ids += [(name, c) for c in columns]
        offset += len(columns)
    out: dict[str, dict[str, list[float | None]]] = {name: {} for name in tables}
    if not parts:
        return out
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    by_id = quantiles_of_values(values, offset, probs)
    for i, (name, c) in enumerate(ids):
        out[name][c] = by_id[i]
    return out


def quantiles_of_values(
    values: DataFrame,
    n_columns: int,
    probs: list[float],
    longest: int | None = None,
) -> dict[int, list[float | None]]:
    """Exact quantiles per ``cid`` of a long ``(cid, value)`` table of non-NULL doubles.

    ``longest`` is the highest number of values that a column can have, if it is known.
    """
    columns = list(range(n_columns))
    result: dict = {c: [None] * len(probs) for c in columns}
    if not columns or not probs:
        return result
    short = longest is not None and longest <= SHORT_COLUMN
    ranked = _short_values_at_ranks(values, probs) if short else _values_at_ranks(values, probs)
    found = {(r.cid, r.rank): r for r in ranked.collect()}
    sizes = {cid: r.n for (cid, _), r in found.items()}
    for i in columns:
        if i not in sizes:
            continue
        qs = []
        for p in probs:
            h = p * (sizes[i] - 1)
            lo, hi = (found[(i, k)].value for k in (math.floor(h), math.ceil(h)))
            qs.append(lo if lo == hi else lo + (hi - lo) * (h - math.floor(h)))
        result[i] = qs
    return result


def _wanted_ranks(probs: list[float]) -> F.Column:
    """The ranks next to each probability among ``n`` values, from 0."""
    places = [F.lit(p) * (F.col("n") - F.lit(1)) for p in probs]
    return F.array_distinct(F.array(*[f(h) for h in places for f in (F.floor, F.ceil)]))


def _short_values_at_ranks(values: DataFrame, probs: list[float]) -> DataFrame:
    """:func:`_values_at_ranks` for columns that a single task can sort, without the jobs that divide a column."""
    column = Window.partitionBy("cid")
    # Adding 0.0 turns -0.0 into 0.0, as counting the values does.
    ranked = values.select("cid", (F.col("value") + F.lit(0.0)).alias("value")).select(
        "cid",
        F.count(F.lit(1)).over(column).alias("n"),
        (F.row_number().over(column.orderBy("value")) - F.lit(1)).cast("long").alias("rank"),
        "value",
    )
    return ranked.where(F.array_contains(_wanted_ranks(probs), F.col("rank")))


def _values_at_ranks(values: DataFrame, probs: list[float]) -> DataFrame:
    """``(cid, n, rank, value)`` at the ranks next to each probability; ``n`` is the column's row count."""
    counted = values.groupBy("cid", "value").agg(F.count(F.lit(1)).alias("c"))
    shared_dir(values.sparkSession)
    # Written once, so that every later step sees the same partitions.
    placed = counted.repartitionByRange("cid", "value").withColumn("part", F.spark_partition_id()).checkpoint()
    column = Window.partitionBy("cid")
    parts = placed.groupBy("cid", "part").agg(F.sum("c").alias("size"))
    parts = parts.select(
        "cid",
        "part",
        (F.sum("size").over(column.orderBy("part")) - F.col("size")).alias("before"),
        F.sum("size").over(column).alias("n"),
    )
    running = F.sum("c").over(Window.partitionBy("cid", "part").orderBy("value"))
    ranked = placed.join(parts, ["cid", "part"]).withColumn("end", F.col("before") + running)
    here = F.filter(_wanted_ranks(probs), lambda r: (r >= F.col("end") - F.col("c")) & (r < F.col("end")))
    return ranked.select("cid", "n", F.explode(here).alias("rank"), "value")


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values for an even count)."""
    return {c: q[0] for c, q in exact_quantiles(df, columns, [0.5]).items()}


def approx_quantiles(
    df: DataFrame, columns: list[str], probs: list[float], rel_error: float = 0.001
) -> dict[str, list[float | None]]:
    """Quantiles within ``rel_error * n`` ranks, from mergeable sketches in one aggregate.

    Values are taken from the data (no interpolation). Memory per column is bounded by the
    sketch size, independent of the row count.
    """
    if not columns:
        return {}
    accuracy = int(math.ceil(1.0 / rel_error))
    fields = {f.name: f.dataType for f in df.schema.fields}
    aggs = [
        F.percentile_approx(nan_to_null(col(c).cast("double"), T.DoubleType()), probs, accuracy).alias(f"q{i}")
        for i, c in enumerate(columns)
        if c in fields
    ]
    row = df.agg(*aggs).collect()[0]
    out: dict[str, list[float | None]] = {}
    for i, c in enumerate(columns):
        qs = row[f"q{i}"]
        out[c] = list(qs) if qs is not None else [None] * len(probs)
    return out


def exact_modes(df: DataFrame, columns: list[str]) -> dict[str, Any]:
    """Most frequent non-NULL value per column, ties to the smallest value; ``None`` if no values.

    Text order is by code points; false comes before true. A timestamp comes back in UTC, with its
    zone, so that it means the same moment whatever the time zones of session and machine.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    modes: dict[str, Any] = {c: None for c in columns}
    present = [(i, c) for i, c in enumerate(columns) if c in types]
    if not present:
        return modes
    entries = [F.when(col(c).isNotNull(), F.struct(F.lit(i).alias("cid"), *_value_hashes(col(c)))) for i, c in present]
    hashes = df.select(F.explode(F.array_compact(F.array(*entries))).alias("e")).select("e.*")
    shared_dir(df.sparkSession)
    counts = hashes.groupBy("cid", "h1", "h2").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    # Every column reads only itself, all in one job; of the values counted most often the smallest remains.
    smallest = []
    for cid, most in counts.groupBy("cid").agg(F.max("c")).collect():
        winners = counts.where((F.col("cid") == cid) & (F.col("c") == most))
        values = df.select(col(columns[cid]).alias("value"), *_value_hashes(col(columns[cid]))).where("value is not null")
        smallest.append(values.join(winners, ["h1", "h2"], "left_semi").agg(F.min("value").alias(str(cid))))
    if smallest:
        found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), smallest)
        for cid, value in found.agg(*[F.max(col(c)).alias(c) for c in found.columns]).first().asDict().items():
            c = columns[int(cid)]
            modes[c] = value.astimezone(datetime.UTC) if isinstance(types[c], T.TimestampType) else value
    return modes


def _value_hashes(value: F.Column) -> list[F.Column]:
    """Two 64-bit hashes with different seeds, which together stand for the value."""
    return [F.xxhash64(value).alias("h1"), F.xxhash64(F.lit(1), value).alias("h2")]
