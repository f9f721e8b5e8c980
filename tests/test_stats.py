"""Distributed statistics against brute force, and the hand-worked cleaning cases."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.functions.stats import approx_quantiles, exact_modes, exact_quantiles, quantiles_of_values
from carelake.operators.clean import clean_table
from carelake.operators.impute import fill_median, fill_mode
from carelake.operators.outliers import cap_outliers, iqr_fences


def brute_quantile(values, p):
    v = sorted(x for x in values if x is not None and not math.isnan(x))
    if not v:
        return None
    h = p * (len(v) - 1)
    lo, hi = v[math.floor(h)], v[math.ceil(h)]
    frac = h - math.floor(h)
    return lo if frac == 0 or lo == hi else lo + (hi - lo) * frac


values_strategy = st.lists(
    st.one_of(
        st.none(),
        st.integers(min_value=-50, max_value=50).map(float),
        st.floats(min_value=-1e12, max_value=1e12, allow_nan=False),
    ),
    min_size=0,
    max_size=60,
)


@settings(max_examples=25, deadline=None)
@given(values=values_strategy)
def test_exact_quantiles_match_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"]
    for p, q in zip([0.25, 0.5, 0.75], got):
        expected = brute_quantile(values, p)
        if expected is None:
            assert q is None
        else:
            assert q == pytest.approx(expected, rel=1e-12, abs=1e-12)


def test_exact_quantiles_skewed_and_wide_range(spark):
    rows = [(0.0,)] * 300 + [(1e-300,), (5e-300,), (1e300,), (-1e300,)] + [(float(i),) for i in range(50)]
    df = spark.createDataFrame(rows, "x double")
    vals = [r[0] for r in rows]
    got = exact_quantiles(df, ["x"], [0.01, 0.25, 0.5, 0.99])["x"]
    for p, q in zip([0.01, 0.25, 0.5, 0.99], got):
        assert q == pytest.approx(brute_quantile(vals, p))


def test_interpolated_quartiles_hand_case(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x long")
    f = iqr_fences(df)["x"]
    assert (f.q1, f.q3) == (1.75, 4.75)
    capped = [r.x for r in cap_outliers(df, {"x": f}).collect()]
    assert sorted(capped) == [1.0, 2.0, 3.0, 9.25]


def test_fractional_median_fill(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "x long")
    assert sorted(r.x for r in fill_median(df).collect()) == [1.0, 1.5, 2.0]


def test_all_null_columns(spark):
    df = spark.createDataFrame([(None, None), (None, None)], "n double, s string")
    out = fill_mode(fill_median(df)).collect()
    assert [r.n for r in out] == [None, None]
    assert [r.s for r in out] == ["Unknown", "Unknown"]


def test_zero_iqr_collapses_column(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 0, 0, 0, 500])], "k long, x double")
    out = cap_outliers(df, iqr_fences(df, ["x"]))
    assert sorted(r.x for r in out.collect()) == [0.0] * 5


def test_cleaning_order_hand_case(spark):
    rows = [("r1", 1.0, "b"), ("r2", 2.0, "b"), ("r3", None, "a"), ("r3", 3.0, None), ("r4", 4.0, "a"), ("r5", 100.0, None)]
    df = spark.createDataFrame(rows, "k string, x double, c string")
    out = sorted(tuple(r) for r in clean_table(df).collect())
    assert out == [("r1", 1.0, "b"), ("r2", 2.0, "b"), ("r3", 3.0, "a"), ("r4", 4.0, "a"), ("r5", 7.0, "a")]


def test_capping_can_create_repeats_which_stay(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 100, 200]], "x double")
    out = [r.x for r in clean_table(df).collect()]
    assert len(out) == 9
    assert sorted(out)[-2:] == [13.0, 13.0]


def test_modes_tie_to_smallest_and_types(spark):
    import datetime as dt

    rows = [("b", dt.date(2024, 1, 2), True), ("a", dt.date(2024, 1, 1), False), ("b", dt.date(2024, 1, 1), True), ("a", dt.date(2024, 1, 2), False), (None, None, None)]
    df = spark.createDataFrame(rows, "s string, d date, f boolean")
    modes = exact_modes(df, ["s", "d", "f"])
    assert modes == {"s": "a", "d": dt.date(2024, 1, 1), "f": False}


def test_approx_quantiles_within_rank_error(spark):
    n = 5000
    df = spark.range(n).selectExpr("cast((id * 7919) % 5000 as double) as x")
    q = approx_quantiles(df, ["x"], [0.25, 0.5, 0.75], rel_error=0.001)["x"]
    for p, v in zip([0.25, 0.5, 0.75], q):
        assert abs(v - p * n) <= 0.001 * n + 1


def test_exact_quantiles_with_infinities_over_several_partitions(spark):
    inf = float("inf")
    values = [-inf, inf, inf] + [float(i % 7001) for i in range(20_000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = exact_quantiles(spark.createDataFrame([(v,) for v in values], "x double"), ["x"], [0.0, 0.25, 0.5, 0.75, 1.0])["x"]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == [-inf, *(brute_quantile(values, p) for p in (0.25, 0.5, 0.75)), inf]


def test_timestamp_mode_is_kept_exactly_across_time_zones(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql(
            "select i, timestamp_seconds(if(i < 3, 1730610000, if(i < 4, 5, null))) as t,"
            " if(i < 2, timestamp_ntz'2024-03-10 02:30:00', null) as n from range(6) as r(i)"
        )
        filled = fill_mode(df).selectExpr("unix_seconds(t) as t", "cast(n as string) as n").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(r.t for r in filled) == [5] + [1730610000] * 5
    assert {r.n for r in filled} == {"2024-03-10 02:30:00"}


def test_modes_of_long_texts_tie_to_the_smallest(spark):
    texts = [("x" * 5000 + str(i % 7),) for i in range(20)] + [("",), (None,)]
    df = spark.createDataFrame(texts, "t string")
    assert exact_modes(df, ["t"]) == {"t": "x" * 5000 + "0"}


def test_short_columns_have_the_same_quantiles(spark):
    values = [(0, v) for v in (3.0, -0.0, 0.0, 3.0, float("inf"), 1.1, 0.7)] + [(2, 5.5)] + [(3, k / 7) for k in range(50)]
    frame = spark.createDataFrame(values, "cid int, value double")
    probs = [0.25, 0.5, 0.75]
    divided = quantiles_of_values(frame, 4, probs)
    assert divided[1] == [None] * 3 and divided[2] == [5.5] * 3
    assert str(quantiles_of_values(frame, 4, probs, longest=50)) == str(divided)
