"""Whole-row merge operators against brute force on small rows with NULLs and repeats."""

from __future__ import annotations

from carelake.operators.merge import incremental_merge, new_rows, union_by_name


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_new_rows_null_safe_and_keeps_repeats(spark):
    history = spark.createDataFrame([(1, None), (2, "b")], "k long, v string")
    batch = spark.createDataFrame([(1, None), (3, "c"), (3, "c"), (2, "B")], "k long, v string")
    assert _rows(new_rows(batch, history)) == sorted([(3, "c"), (3, "c"), (2, "B")], key=repr)


def test_merge_laws(spark):
    history = spark.createDataFrame([(1, None), (2, "b"), (2, "b")], "k long, v string")
    batch = spark.createDataFrame([(1, None), (3, "c"), (3, "c")], "k long, v string")
    once = incremental_merge(history, batch)
    assert _rows(once) == sorted([(1, None), (2, "b"), (3, "c")], key=repr)
    assert _rows(incremental_merge(once, batch)) == _rows(once)


def test_union_by_name_adds_new_column(spark):
    history = spark.createDataFrame([("x",)], "a string")
    batch = spark.createDataFrame([("y", 1)], "a string, b long")
    out = union_by_name(history, batch)
    assert out.columns == ["a", "b"]
    assert _rows(out) == sorted([("x", None), ("y", 1)], key=repr)


def test_widening_number_with_text(spark):
    history = spark.createDataFrame([(1, 0.25)], "k long, r double")
    batch = spark.createDataFrame([(1, "0.25"), (2, "n/a")], "k long, r string")
    out = incremental_merge(history, batch)
    assert dict(out.dtypes)["r"] == "string"
    assert _rows(out) == sorted([(1, "0.25"), (2, "n/a")], key=repr)


def test_hashed_anti_join_equals_plain_including_collisions(spark):
    from pyspark.sql import functions as F

    from carelake.operators.merge import anti_join_rows, anti_join_rows_hashed

    left = spark.createDataFrame([(1, None), (2, "b"), (3, "c"), (3, "c"), (None, None), (4, "d")], "k long, v string")
    right = spark.createDataFrame([(1, None), (2, "B"), (3, "c"), (None, None), (None, None)], "k long, v string")
    cols = ["k", "v"]
    plain = sorted(map(tuple, anti_join_rows(left, right, cols).collect()), key=repr)
    hashed = sorted(map(tuple, anti_join_rows_hashed(left, right, cols).collect()), key=repr)
    # A constant hash makes every row collide, so only the exact comparison decides.
    colliding = sorted(
        map(tuple, anti_join_rows_hashed(left, right, cols, hash_of=lambda c: F.lit(7).cast("long")).collect()), key=repr
    )
    assert plain == hashed == colliding == sorted([(2, "b"), (4, "d")], key=repr)
