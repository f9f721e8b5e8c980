"""Facility metrics, risk and inspection views on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from carelake.plans import inspections as i
from carelake.plans import metrics as m
from carelake.plans import risk as r
from tests.conftest import assert_same_rows

# One facility without beds, one with unknown measures, one stored twice.
PROVIDERS = [
    ("01", "Oak", "AA", "M", 100, 80.0, 3.0, 100.0, 80.0, 5, "2024-01-01"),
    ("02", "Oak", "AA", "M", 100, 90.0, 4.0, None, 50.0, 2, "2024-01-01"),
    ("03", "Elm", "AA", "N", 0, 10.0, 5.0, 50.0, None, None, "2024-01-01"),
    ("04", "Fir", "BB", "M", 50, 60.0, 3.0, None, 75.0, 1, "2024-01-01"),
    ("05", "Fir", "BB", "M", None, 40.0, None, None, 90.0, 3, "2024-01-01"),
    ("06", "Yew", "CC", "M", 200, 190.0, 3.2, 500.0, 10.0, 4, "2024-01-01"),
    ("06", "Yew", "CC", "M", 200, 190.0, 3.2, 500.0, 10.0, 4, "2024-01-01"),
]
# One id lost its leading zero, one repeats with another rate, one has no rate.
RATES = [
    ("01", "Oak", "AA", 0.30),
    ("02", "Oak", "AA", 0.20),
    ("03", "Elm", "AA", 0.10),
    ("04", "Fir", "BB", 0.25),
    ("04", "Fir", "BB", 0.15),
    ("5", "Fir", "BB", 0.20),
    ("06", "Yew", "CC", None),
]
PENALTIES = [
    ("01", "AA", dt.date(2024, 1, 1), "Fine", 100.0, None),
    ("01", "AA", dt.date(2024, 1, 1), "Fine", 100.0, None),
    ("01", "AA", dt.date(2024, 3, 1), "Payment Denial", None, 7),
    ("02", "AA", dt.date(2023, 3, 1), "Fine", None, None),
]
NEW_YEAR, FEBRUARY, JUNE = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 6, 1)
# The first deficiency was sent again after 30 days; the third row arrived four months after its survey.
CITATIONS = [
    ("01", "AA", NEW_YEAR, "F", "10", "Care", "G", FEBRUARY, dt.datetime(2024, 1, 5, 12)),
    ("01", "AA", NEW_YEAR, "F", "10", "Care", "G", FEBRUARY, dt.datetime(2024, 2, 4, 12)),
    ("01", "AA", JUNE, "F", "10", "Care", "D", None, dt.datetime(2024, 10, 5, 12)),
    ("02", "AA", NEW_YEAR, "F", "20", "Own", "B", None, dt.datetime(2024, 1, 5, 12)),
]
TAGS = [("10", "Nursing")]
MEASURES = [(1, "Long Stay", 1.0, None, 3.0, 4.0, 2.0), (1, "Long Stay", 3.0, None, None, 6.0, None)]


class Tables:
    def __init__(self, spark):
        make = spark.createDataFrame
        self.providers = make(
            PROVIDERS,
            "ccn string, provider_name string, state string, provider_type string, certified_beds long, residents_per_day double, "
            "nurse_hours double, total_fines double, turnover_pct double, overall_rating long, processing_date string",
        )
        self.vbp = make(RATES, "ccn string, provider_name string, state string, readmission_rate double")
        self.penalties = make(PENALTIES, "ccn string, state string, penalty_date date, penalty_type string, fine_amount double, denial_days long")
        self.citations = make(
            CITATIONS,
            "ccn string, state string, survey_date date, deficiency_prefix string, deficiency_tag string, deficiency_category string, "
            "scope_severity string, correction_date date, received_at timestamp",
        )
        self.tags = make(TAGS, "deficiency_tag string, deficiency_category string")
        self.measures = make(
            MEASURES,
            "measure_code long, resident_type string, q1_score double, q2_score double, q3_score double, q4_score double, four_quarter_avg double",
        )


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark)


FIGURES = {
    "bed utilization": (
        lambda t: m.facility_bed_utilization(t.providers),
        [("Fir", "BB", "M", 50, 100.0, 2.0), ("Yew", "CC", "M", 400, 380.0, 0.95), ("Oak", "AA", "M", 200, 170.0, 0.85), ("Elm", "AA", "N", 0, 10.0, None)],
    ),
    "readmission": (lambda t: m.facility_readmission(t.vbp), [("Elm", "AA", 0.1), ("Fir", "BB", 0.2), ("Oak", "AA", 0.25)]),
    "staffing hours": (lambda t: m.provider_staffing_hours(t.providers), [("Oak", 3.5), ("Elm", 5.0), ("Fir", 3.0), ("Yew", 3.2)]),
    "pairs": (
        lambda t: m.staffing_readmission_pairs(t.vbp, t.providers),
        [("Oak", "AA", 0.3, 3.0), ("Oak", "AA", 0.2, 4.0), ("Elm", "AA", 0.1, 5.0), ("Fir", "BB", 0.25, 3.0), ("Fir", "BB", 0.15, 3.0)],
    ),
    "state correlation": (lambda t: m.state_staffing_correlation(t.vbp, t.providers), [("AA", -1.0), ("BB", None)]),
    "state utilization": (
        lambda t: m.state_bed_utilization(t.providers),
        [("AA", 60.0, 66.67, 0.9), ("BB", 50.0, 50.0, 1.0), ("CC", 190.0, 200.0, 0.95)],
    ),
    "national beds": (lambda t: m.national_bed_summary(m.state_bed_utilization(t.providers)), [(95.0, 3)]),
    "extremes": (
        lambda t: m.correlation_extremes(m.state_staffing_correlation(t.vbp, t.providers)),
        [("lowest", "AA", -1.0), ("highest", "AA", -1.0)],
    ),
    "fines of low-staffed states": (lambda t: m.state_staffing_fines_risk(t.providers), [("CC", 3.2, 1000.0)]),
    "what if": (lambda t: m.staffing_what_if(t.vbp, t.providers), [(5, -0.0625, -0.16875)]),
    "state overview": (
        lambda t: m.state_risk_overview(t.providers, t.vbp),
        [("AA", 0.9, 4.0, 150.0, -1.0, False), ("BB", 1.0, 3.0, None, None, True), ("CC", 0.95, 3.2, 1000.0, None, True)],
    ),
    "adequacy": (lambda t: r.staffing_adequacy(t.providers), [(6, 5, 5 / 6)]),
    "turnover": (lambda t: r.turnover_summary(t.providers), [(52.5, 2 / 6)]),
    "turnover correlation": (lambda t: r.turnover_outcome_correlation(t.vbp, t.providers), [(4, 0.3814)]),
    "bands": (
        lambda t: r.utilization_bands(t.providers),
        [("below", 1), ("target", 1), ("above", 2), ("overcrowded", 1), ("unknown", 2)],
    ),
    "national readmission": (lambda t: r.national_readmission(t.vbp), [(0.2, 2)]),
    "national correlation": (lambda t: r.national_correlation(t.vbp, t.providers), [(5, -0.7071)]),
    "high risk": (
        lambda t: r.high_risk_facilities(m.staffing_readmission_pairs(t.vbp, t.providers)),
        [("Oak", "AA", 0.3, 3.0), ("Fir", "BB", 0.25, 3.0)],
    ),
    "risk ranking": (lambda t: r.state_risk_ranking(t.vbp, t.providers), [("BB", 0.5), ("AA", 1 / 3)]),
    "heatmap": (lambda t: r.risk_heatmap(t.providers), [("AA", 1, 1, 1), ("BB", 1, 0, 0), ("CC", 2, 0, 0)]),
    "drilldown": (
        lambda t: r.facility_drilldown(t.providers, t.vbp, "BB"),
        [
            ("04", "Fir", 50, 60.0, 3.0, None, 0.25, 3.0, 0.2),
            ("04", "Fir", 50, 60.0, 3.0, None, 0.15, 3.0, 0.2),
            ("05", "Fir", None, 40.0, None, None, None, 3.0, 0.2),
        ],
    ),
    "lost zeros": (lambda t: r.unjoined_ccns(t.vbp, t.providers), [("5", 1, True)]),
    "repeated facilities": (lambda t: r.repeated_ccn_report(t.providers), [("06", 2, 1)]),
    "citations": (
        lambda t: i.citations_by_state_category(t.citations, t.tags),
        [("AA", "Nursing", 2, 1, 1), ("AA", "Own", 1, 1, 0)],
    ),
    "late arrivals": (
        lambda t: i.late_citation_arrivals(t.citations),
        [("AA", NEW_YEAR, 2, 0, 0.0), ("AA", FEBRUARY, 1, 0, 0.0), ("AA", dt.date(2024, 10, 1), 1, 1, 1.0)],
    ),
    "penalties": (
        lambda t: i.penalty_summary_by_state(t.penalties),
        [("AA", 2024, 1, 100.0, 100.0, 1, 7), ("AA", 2023, 1, None, None, 0, None)],
    ),
    "resent": (lambda t: i.citation_resend_report(t.citations), [("01", 1, 1, 30)]),
    "recurring": (lambda t: i.recurring_deficiencies(t.citations), [("01", "F", "10", 2, NEW_YEAR, JUNE, 1, "G", False)]),
    "trend": (lambda t: i.quality_measure_trend(t.measures), [(1, "Long Stay", 2, 2.0, None, 3.0, 5.0, 2.0, 3.0)]),
    "profile": (
        lambda t: i.facility_risk_profile(t.providers, t.vbp, t.penalties, t.citations),
        [
            ("01", "Oak", "AA", 3.0, 0.8, 0.3, 2, 100.0, 2, 1, 3),
            ("02", "Oak", "AA", 4.0, 0.9, 0.2, 1, None, 1, 0, 0),
            ("03", "Elm", "AA", 5.0, None, 0.1, 0, None, 0, 0, 0),
            ("04", "Fir", "BB", 3.0, 1.2, 0.2, 0, None, 0, 0, 1),
            ("05", "Fir", "BB", None, None, None, 0, None, 0, 0, 0),
            ("06", "Yew", "CC", 3.2, 0.95, None, 0, None, 0, 0, 1),
        ],
    ),
    "star ratings": (
        lambda t: i.facility_star_rating_check(t.providers, t.vbp, t.citations),
        [
            ("01", 5, 3.0, 0.3, 1, 3, "rated above measures"),
            ("02", 2, 4.0, 0.2, 0, 0, "rated below measures"),
            ("03", None, 5.0, 0.1, 0, 0, "unrated"),
            ("04", 1, 3.0, 0.25, 0, 2, "agrees"),
            ("05", 3, None, None, 0, 0, "agrees"),
            ("06", 4, 3.2, None, 0, 1, "agrees"),
        ],
    ),
}
IN_ORDER = ("bed utilization", "readmission", "state correlation", "risk ranking")


@pytest.mark.parametrize("name", FIGURES)
def test_figures(tables, name):
    view, expected = FIGURES[name]
    found = [tuple(row) for row in view(tables).collect()]
    assert_same_rows(found, expected)
    if name in IN_ORDER:
        assert [row[0] for row in found] == [row[0] for row in expected]
