"""The readmission model: held-out error, laws, and facilities without data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.plans.readmission_model import predict_readmission

TABLES = ("providers", "vbp_performance", "quality_measures")


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return lambda folder: [spark.read.parquet(f"{data_root}/{folder}/{t}.parquet") for t in TABLES]


def test_error_on_held_out_facilities(tables):
    rows = predict_readmission(*tables("sf0.1")).collect()
    known = [r.actual_rate for r in rows if r.actual_rate is not None and not r.held_out]
    mean = sum(known) / len(known)
    judged = [r for r in rows if r.actual_rate is not None and r.held_out]
    error = sum((r.actual_rate - r.predicted_rate) ** 2 for r in judged)
    assert len(judged) >= 500 and error <= 0.9 * sum((r.actual_rate - mean) ** 2 for r in judged)


def test_held_out_rates_are_not_learned(tables):
    providers, performance, measures = tables("odd")
    first = predict_readmission(providers, performance, measures).collect()
    assert sorted(r.ccn for r in first) == sorted(r.ccn for r in providers.select("ccn").distinct().collect())
    assert all(0 <= r.predicted_rate <= 1 and r.held_out == (r.ccn[-1] in "05") for r in first)
    changed = F.when(F.col("ccn").rlike("[05]$"), F.lit(0.9)).otherwise(F.col("readmission_rate"))
    other = performance.withColumn("readmission_rate", changed).repartition(7).sortWithinPartitions(F.desc("ccn"))
    again = predict_readmission(providers.repartition(5), other, measures.repartition(3)).collect()
    assert {r.ccn: r.predicted_rate for r in again} == {r.ccn: r.predicted_rate for r in first}


def test_nothing_to_learn_from(tables):
    providers, performance, measures = tables("odd")
    rows = predict_readmission(providers.limit(20), performance.limit(0), measures.limit(0)).collect()
    assert rows and all(r.actual_rate is None and r.predicted_rate == 0 for r in rows)
