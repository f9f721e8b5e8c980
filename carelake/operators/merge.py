"""Whole-row set operations for incremental loading.

A row's identity is all of its values: there is no key, nothing is updated or deleted, and a
facility whose measures changed is stored once per distinct version. Columns are aligned by name
(never by position), NULL equals NULL, and text compares exactly.

Before comparing, both sides are widened to common types (integer with floating to double,
anything with text to text) and a column missing on one side is NULL there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.expressions import col
from carelake.operators.types import widen_to_common


def align(history: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with the same columns, in history's order then the batch's new columns, and types."""
    h, b = widen_to_common(history, batch)
    columns = list(h.columns) + [c for c in b.columns if c not in set(h.columns)]
    htypes = {f.name: f.dataType for f in h.schema.fields}
    btypes = {f.name: f.dataType for f in b.schema.fields}

    def full(df: DataFrame, own: dict, other: dict) -> DataFrame:
        return df.select(
            *[col(c) if c in own else F.lit(None).cast(other[c]).alias(c) for c in columns]
        )

    return full(h, htypes, btypes), full(b, btypes, htypes)


def new_rows(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Rows of ``batch`` (repeats kept) equal to no row of ``history``, as a null-safe anti join.

    Every column takes part in the join key with ``<=>``, so Spark plans an equi-join (hash or
    sort-merge on all columns) rather than a nested loop. History is de-duplicated first.
    """
    if not history.columns:
        return batch
    h, b = align(history, batch)
    return anti_join_rows(b, h, list(h.columns))


def anti_join_rows(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``left`` whose ``columns`` equal those of no ``right`` row (NULL equals NULL).

    ``left`` may carry extra columns, which are kept and not compared. ``right`` is reduced to its
    distinct rows first, so repeated stored rows do not inflate the join.
    """
    keys = right.select(*[col(c).alias(f"_h{i}") for i, c in enumerate(columns)]).distinct()
    cond = [col(c).eqNullSafe(F.col(f"_h{i}")) for i, c in enumerate(columns)]
    return left.join(keys, cond, "left_anti")


def union_by_name(history: DataFrame, batch: DataFrame) -> DataFrame:
    """All rows of both sides, repeats kept, columns aligned by name and widened."""
    if not history.columns:
        return batch
    h, b = align(history, batch)
    return h.unionByName(b)


def incremental_merge(history: DataFrame, batch: DataFrame) -> DataFrame:
    """The distinct union of history and batch: merging the same batch twice equals once."""
    return union_by_name(history, batch).distinct()


def row_hash(columns: list[str]) -> Column:
    """A 64-bit hash of whole rows in which NULL positions count (``(a, NULL)`` differs from ``(NULL, a)``)."""
    parts = []
    for c in columns:
        parts += [col(c), col(c).isNull()]
    return F.xxhash64(*parts)


def anti_join_rows_hashed(
    left: DataFrame, right: DataFrame, columns: list[str], hash_of=row_hash
) -> DataFrame:
    """Same result as :func:`anti_join_rows`, moving only hashes of ``right`` through the shuffle.

    Rows of ``left`` whose hash occurs nowhere in ``right`` are new without further checks. Only
    the rest, usually a small share, is compared in full with the ``right`` rows of the same
    hash, so a large ``right`` side (stored history) contributes one narrow hash column plus the
    few rows whose hashes match, instead of every whole row.
    """
    h = hash_of(columns)
    tagged = left.withColumn("_rh", h)
    stored = right.select(*[col(c) for c in columns]).withColumn("_rh", h)
    hashes = stored.select("_rh").distinct()
    unseen = tagged.join(hashes, "_rh", "left_anti")
    seen = tagged.join(hashes, "_rh", "left_semi")
    candidates = stored.join(seen.select("_rh").distinct(), "_rh", "left_semi")
    keys = candidates.select(F.col("_rh").alias("_kh"), *[col(c).alias(f"_h{i}") for i, c in enumerate(columns)]).distinct()
    cond = [F.col("_rh") == F.col("_kh")] + [col(c).eqNullSafe(F.col(f"_h{i}")) for i, c in enumerate(columns)]
    confirmed = seen.join(keys, cond, "left_anti")
    return unseen.unionByName(confirmed).drop("_rh")
