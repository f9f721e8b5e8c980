"""Inspection citation and penalty jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.plans import citation_follow_up as follow_up
from carelake.plans import inspections as ins
from carelake.plans import star_rating, weekly_report
from carelake.plans.ingest import ingest_files
from carelake.session import read_table, work_path


def citations_by_state_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations, facilities cited and severe citations per state and deficiency category."""
    return ins.citations_by_state_category(
        read_table(spark, data_dir, "health_citations"), read_table(spark, data_dir, "citation_tags")
    )


def late_citation_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations received more than 90 days after their survey, per state and arrival month."""
    return ins.late_citation_arrivals(read_table(spark, data_dir, "health_citations"))


def penalty_summary_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fines and payment denials per state and year."""
    return ins.penalty_summary_by_state(read_table(spark, data_dir, "penalties"))


def facility_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per facility with staffing, utilization, readmission, penalties, citations and risk signals."""
    return ins.facility_risk_profile(
        read_table(spark, data_dir, "providers"),
        read_table(spark, data_dir, "vbp_performance"),
        read_table(spark, data_dir, "penalties"),
        read_table(spark, data_dir, "health_citations"),
    )


def quality_measure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly score means per measure and resident type, and their change over the year."""
    return ins.quality_measure_trend(read_table(spark, data_dir, "quality_measures"))


def citation_resend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations delivered again later, per facility, with the longest delay."""
    return ins.citation_resend_report(read_table(spark, data_dir, "health_citations"))


def recurring_deficiencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deficiencies cited again at the same facility, whether they returned after correction or got worse."""
    return ins.recurring_deficiencies(read_table(spark, data_dir, "health_citations"))


def facility_star_rating_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall ratings that disagree with staffing, readmission and harm-level citations."""
    return ins.facility_star_rating_check(
        read_table(spark, data_dir, "providers"),
        read_table(spark, data_dir, "vbp_performance"),
        read_table(spark, data_dir, "health_citations"),
    )


def inspection_star_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """One to five stars per facility from its citations, against the facilities of its state."""
    return star_rating.inspection_star_rating(read_table(spark, data_dir, "providers"), read_table(spark, data_dir, "health_citations"))


def weekly_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """New citations, fines and payment denials per state and week; also saved as one text document per week."""
    tables = [read_table(spark, data_dir, t) for t in ("health_citations", "penalties", "citation_tags")]
    path = work_path(spark, "weekly-report")
    weekly_report.weekly_state_report(*tables).write.parquet(f"{path}/figures")
    report = spark.read.parquet(f"{path}/figures")
    weekly_report.save_reports(report, f"{path}/documents")
    return report


def citation_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the citation exports into a stored table, and follow every citation through them."""
    files = read_table(spark, data_dir, "inspection_files")
    ingest_files(spark, files, work_path(spark, "ingest"))
    return follow_up.citation_follow_up(files)
