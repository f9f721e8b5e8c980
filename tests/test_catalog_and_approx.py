"""Catalog SQL against DuckDB over the stored files, and approximate statistics within their rank error."""

from __future__ import annotations

import bisect
import glob
import os

import duckdb
import pytest

from carelake.jobs import cleaning


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


@pytest.mark.parametrize("table,column", [("quality_measures", "q1_score"), ("quality_measures", "four_quarter_avg"), ("health_citations", "inspection_cycle")])
def test_approximate_fences_within_rank_error(spark, sf001, table, column):
    out = {(r.table_name, r.column_name): r for r in cleaning.iqr_fences_approx(spark, sf001).collect()}
    row = out[(table, column)]
    values = sorted(
        r[0] for r in spark.read.parquet(os.path.join(sf001, f"{table}.parquet")).select(column).collect() if r[0] is not None
    )
    n = len(values)
    for p, q in ((0.25, row.q1), (0.75, row.q3)):
        lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q) - 1
        target = p * n
        assert lo <= target + 0.001 * n + 1 and hi >= target - 0.001 * n - 1
    assert row.lower_fence == pytest.approx(row.q1 - 1.5 * (row.q3 - row.q1))


def test_approximate_median_fill(spark, sf001):
    filled = cleaning.impute_median_approx(spark, sf001)
    raw = spark.read.parquet(os.path.join(sf001, "quality_measures.parquet"))
    values = sorted(r[0] for r in raw.select("q2_score").collect() if r[0] is not None)
    n = len(values)
    nulls = raw.where("q2_score is null").select("ccn", "measure_code").collect()
    assert nulls
    fills = {r.q2_score for r in filled.join(raw.where("q2_score is null").select("ccn", "measure_code").distinct(), ["ccn", "measure_code"]).collect()}
    present = set(values)
    assert len(fills) == 1 and not (fills - present)
    med = next(iter(fills))
    lo, hi = bisect.bisect_left(values, med), bisect.bisect_right(values, med) - 1
    assert lo <= n / 2 + 0.001 * n + 1 and hi >= n / 2 - 0.001 * n - 1
    assert filled.count() == raw.count()
