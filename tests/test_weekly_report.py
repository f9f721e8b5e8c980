"""The saved report documents, and stars worked out by hand."""

from __future__ import annotations

import datetime as dt

from carelake.plans.star_rating import inspection_star_rating
from carelake.plans.weekly_report import save_reports, weekly_state_report
from carelake.session import work_path

CITATIONS = "ccn string, state string, deficiency_tag string, deficiency_text string, scope_severity string, inspection_cycle long, received_at timestamp_ntz"
PENALTIES = "state string, penalty_date date, penalty_type string, fine_amount double"


def test_one_document_per_week(spark):
    day = lambda d: dt.datetime(2024, 1, d, 23, 30)
    cited = [("1", "TX", "F2", "a", "G", 1, day(7)), ("1", "TX", "F2", "a", "G", 1, day(30)), ("1", "TX", "F1", None, "D", 1, day(8)), ("2", "TX", "F2", None, "D", 1, day(9))]
    fined = [("NY", dt.date(2024, 1, 2), "Fine", 1500.5)] * 2 + [("NY", dt.date(2024, 1, 2), "Payment Denial", None), ("NY", dt.date(2024, 1, 3), "Fine", float("nan"))]
    tags = spark.createDataFrame([("F1", "Falls")], "deficiency_tag string, tag_description string")
    report = weekly_state_report(spark.createDataFrame(cited, CITATIONS), spark.createDataFrame(fined, PENALTIES), tags)
    rows = {(r.state, r.week_start.day): tuple(r)[2:] for r in report.collect()}
    # The copy sent again on the 30th adds no citation, but its week is reported.
    assert sorted(rows) == [(s, d) for s in ("NY", "TX") for d in (1, 8, 15, 22, 29)]
    assert rows["TX", 1] == (1, 1, "F2", None, 0.0, 0, None) and rows["TX", 8] == (2, 0, "F1", "Falls", 0.0, 0, 1)
    assert rows["NY", 1] == (0, 0, None, None, 1500.5, 1, None) and rows["TX", 15] == (0, 0, None, None, 0.0, 0, -2)

    path = work_path(spark, "weekly-report")
    save_reports(report, path)
    files = spark.read.text(path, wholetext=True)
    texts = {r.week_start.day: r.value for r in files.collect()}
    assert sorted(texts) == [1, 8, 15, 22, 29]
    assert "1 new citations, 1 of them with harm; 1,500.50 dollars of fines; 1 payment denials." in texts[1]
    assert texts[8].splitlines()[-2:] == ["| NY | 0 | +0 | 0 |  | 0.00 | 0 |", "| TX | 2 | +1 | 0 | F1: Falls | 0.00 | 0 |"]


def test_empty_tables_give_no_report(spark):
    tags = spark.createDataFrame([], "deficiency_tag string, tag_description string")
    assert weekly_state_report(spark.createDataFrame([], CITATIONS), spark.createDataFrame([], PENALTIES), tags).isEmpty()


def test_equal_scores_get_equal_stars(spark):
    # 1/2 * 4 = 1/3 * 0 + 1/6 * 4 * 3: the same score by other citations.
    when = dt.datetime(2024, 1, 1)
    cited = [("a", "TX", "F1", "x", "D", 1, when), ("a", "TX", "F1", "x", "D", 1, dt.datetime(2024, 2, 1))]
    cited += [("b", "TX", t, None, "D", 3, when) for t in ("F1", "F2", "F3")] + [("c", "TX", "F1", "", "L", 1, when), ("c", "TX", "F1", "", "L", None, when)]
    homes = [(c, s) for c, s in [("a", "TX"), ("a", "WA"), ("b", "TX"), ("c", "TX"), ("d", "TX"), ("e", None)] for _ in range(2)]
    rows = inspection_star_rating(spark.createDataFrame(homes, "ccn string, state string"), spark.createDataFrame(cited, CITATIONS)).collect()
    assert sorted(tuple(r) for r in rows) == [("a", "TX", 2.0, 4), ("b", "TX", 2.0, 4), ("c", "TX", 75.0, 2), ("d", "TX", 0.0, 5), ("e", None, 0.0, 5)]
