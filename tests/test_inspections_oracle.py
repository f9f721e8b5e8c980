"""Citation and penalty jobs equal the SQL that states their results."""

from __future__ import annotations

import pytest

from carelake.jobs import inspections as jobs
from carelake.plans import reference_sql
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["citations_by_state_category", "late_citation_arrivals", "penalty_summary_by_state", "facility_risk_profile", "quality_measure_trend", "citation_resend_report", "recurring_deficiencies", "facility_star_rating_check", "inspection_star_rating", "weekly_state_report"])
def test_inspection_view_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duck_rows(data_dir, reference_sql(name))
    assert df.columns == cols
    assert_same_rows(df.collect(), expected)
