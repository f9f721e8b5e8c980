"""Plan checks: no Python in the query plans, pruned scans, and results independent of partitioning."""

from __future__ import annotations

import os

import pytest

from carelake.jobs import inspections, metrics
from carelake.plans import metrics as m

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize(
    "job",
    [
        metrics.state_staffing_correlation,
        metrics.state_risk_overview,
        metrics.facility_drilldown,
        metrics.unjoined_ccns,
        metrics.repeated_ccn_report,
        inspections.citations_by_state_category,
        inspections.penalty_summary_by_state,
    ],
)
def test_no_python_in_plans(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = metrics.staffing_readmission_pairs(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # The facility scan reads ccn and nurse_hours only; unused columns never appear in the plan.
    assert "nurse_hours" in plan
    assert "city" not in plan and "turnover_pct" not in plan and "ownership_type" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf001):
    providers = spark.read.parquet(os.path.join(sf001, "providers.parquet"))
    vbp = spark.read.parquet(os.path.join(sf001, "vbp_performance.parquet"))
    base = sorted(m.state_staffing_correlation(vbp, providers).collect())
    shuffled = sorted(m.state_staffing_correlation(vbp.repartition(7, "state"), providers.repartition(5)).collect())
    assert base == shuffled


def test_pair_statistics_equal_the_explicit_pairs_with_a_hot_id(spark):
    from carelake.functions.expressions import pearson, round_places, slope

    # Made-up facilities: one id repeated on both sides (a hot key), a constant state, a single pair.
    vbp_rows = [("H", "AA", 0.1 + 0.01 * i) for i in range(40)] + [("A", "AA", 0.3), ("B", "BB", 0.2), ("C", "BB", 0.2), ("D", "CC", 0.25), ("E", "AA", None)]
    prov_rows = [("H", 3.0 + 0.05 * i) for i in range(30)] + [("A", 5.0), ("B", 4.0), ("C", 3.0), ("D", 2.0), ("E", 4.4), (None, 1.0)]
    vbp = spark.createDataFrame(vbp_rows, "ccn string, state string, readmission_rate double")
    providers = spark.createDataFrame(prov_rows, "ccn string, nurse_hours double")
    got = {r.state: r.correlation_staffing_readmission for r in m.state_staffing_correlation(vbp, providers).collect()}
    pairs = vbp.where("readmission_rate is not null").join(providers.where("nurse_hours is not null"), "ccn")
    want = {
        r.state: r.c
        for r in pairs.groupBy("state").agg(round_places(pearson(pairs.readmission_rate, pairs.nurse_hours), 4).alias("c")).collect()
    }
    assert got == want and want["BB"] is None and want["CC"] is None
    what_if = m.staffing_what_if(vbp, providers).collect()[0]
    brute = pairs.agg(slope(pairs.readmission_rate, pairs.nurse_hours).alias("s")).collect()[0].s
    assert what_if.n == pairs.count() and abs(what_if.slope - brute) < 1e-12
