"""Confidence limits against redrawing the facilities one sample at a time."""

from __future__ import annotations

import math

import numpy as np
import pytest

from carelake.plans.correlation_confidence import correlation_confidence, times_drawn
from carelake.plans.metrics import state_staffing_correlation


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up facilities in a large, a small and a constant state; some ids repeat on either side, one in two states."""
    draw = np.random.default_rng(5)
    rates, hours = [], []
    for i in range(260):
        state = "TX" if i < 180 else "AK" if i < 200 else "GU"
        for _ in range(1 + (i % 9 == 0)):
            hours.append((str(i), float(draw.normal(4, 1))))
        for _ in range(1 + (i % 7 == 0)):
            rates.append((str(i), "n", state, 0.2 if state == "GU" else float(0.3 - 0.02 * hours[-1][1] + draw.normal(0, 0.03))))
    rates += [("7", "n", "AK", 0.21), ("8", "n", "TX", math.nan), ("9", "n", "TX", None), ("none", "n", "TX", 0.2)]
    hours += [("10", math.nan), ("11", None), ("alone", 3.0)]
    return spark.createDataFrame(rates, "ccn string, provider_name string, state string, readmission_rate double"), spark.createDataFrame(hours, "ccn string, nurse_hours double")


def test_limits_match_redrawn_facilities(tables):
    rates, hours = tables
    found = {r.state: r for r in correlation_confidence(rates, hours).collect()}
    xs = {}
    for ccn, x in hours.collect():
        if x is not None and not math.isnan(x):
            xs.setdefault(ccn, []).append(x)
    draw = np.random.default_rng(1)
    for state in ("TX", "AK", "GU", None):
        pairs = {}
        for ccn, _, where, y in rates.collect():
            if y is not None and not math.isnan(y) and (state is None or where == state) and ccn in xs:
                pairs.setdefault(ccn, []).extend((x, y) for x in xs[ccn])
        row, blocks = found[state], [np.array(p) for p in pairs.values()]
        assert (row.facilities, row.pairs) == (len(pairs), sum(map(len, blocks)))
        if state == "GU":
            assert row.correlation is row.low is row.high is None
            continue
        assert row.correlation == pytest.approx(np.corrcoef(np.concatenate(blocks).T)[0, 1])
        if state == "AK":
            assert row.low is row.high is None
            continue
        samples = [np.corrcoef(np.concatenate([blocks[k] for k in draw.integers(0, len(blocks), len(blocks))]).T)[0, 1] for _ in range(20000)]
        low, high = np.quantile(samples, [0.025, 0.975])
        assert abs(row.low - low) < 0.1 * (high - low) and abs(row.high - high) < 0.1 * (high - low)


def test_same_limits_in_any_order(tables):
    rates, hours = tables
    first, again = (correlation_confidence(r, h, draws=200).select("state", "low", "high").collect() for r, h in ((rates, hours), (rates.orderBy("readmission_rate").repartition(7), hours.repartition(3))))
    assert set(first) == set(again)


def test_facilities_count_once_on_average():
    times = times_drawn(np.arange(500) * 7919, 1000)
    assert abs(times.mean() - 1) < 0.01 and abs(times.var() - 1) < 0.02
    assert abs(np.corrcoef(times[:, 0], times[:, 1])[0, 1]) < 0.1 and abs(np.corrcoef(times[0], times[1])[0, 1]) < 0.15


def test_no_pairs(tables):
    rates, hours = tables
    assert [tuple(r) for r in correlation_confidence(rates.limit(0), hours).collect()] == [(None, 0, 0, None, None, None)]
    assert state_staffing_correlation(rates.limit(0), hours).isEmpty()
