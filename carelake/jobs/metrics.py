"""Metric jobs over a folder of Parquet tables (``providers``, ``vbp_performance``).

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.expressions import format_percent as _format_percent
from carelake.operators.clean import clean_table
from carelake.plans import correlation_confidence as confidence
from carelake.plans import metrics as m
from carelake.plans import readmission_model
from carelake.plans import risk as r
from carelake.session import read_table, work_path
from carelake.sources.export import export_csv, read_exported_csv


def _providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "providers")


def _vbp(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vbp_performance")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.staffing_readmission_pairs(_vbp(spark, data_dir), _providers(spark, data_dir))


def facility_bed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beds, residents and utilization per facility name, state and type, highest first."""
    return m.facility_bed_utilization(_providers(spark, data_dir))


def facility_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean readmission rate per facility name and state, lowest first."""
    return m.facility_readmission(_vbp(spark, data_dir))


def provider_staffing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nurse hours per resident per day per facility name."""
    return m.provider_staffing_hours(_providers(spark, data_dir))


def staffing_readmission_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate paired with nurse hours for every ccn-matched row pair."""
    return _pairs(spark, data_dir)


def state_staffing_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state Pearson correlation of readmission rate and nurse hours, lowest first."""
    return m.state_staffing_correlation(_vbp(spark, data_dir), _providers(spark, data_dir))


def state_bed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state mean residents, mean beds and their ratio."""
    return m.state_bed_utilization(_providers(spark, data_dir))


def national_bed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted national mean of the state utilization ratios, as a percentage."""
    return m.national_bed_summary(m.state_bed_utilization(_providers(spark, data_dir)))


def correlation_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """States with the lowest and highest staffing-readmission correlation."""
    return m.correlation_extremes(state_staffing_correlation(spark, data_dir))


def state_staffing_fines_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-staffed states that report fines, highest fines first."""
    return m.state_staffing_fines_risk(_providers(spark, data_dir))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The low-staffing fines view in long format for charting."""
    return m.chart_series(state_staffing_fines_risk(spark, data_dir), ["avg_nurse_hours", "total_fines"])


def staffing_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Associated readmission change for 15 percent more staffing."""
    return m.staffing_what_if(_vbp(spark, data_dir), _providers(spark, data_dir), uplift=0.15)


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display label of the national utilization percentage."""
    summary = national_bed_summary(spark, data_dir)
    return summary.select(
        _format_percent(summary["national_utilization_pct"]).alias("label"), "states_covered"
    )


def state_risk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per state: utilization, staffing, fines, correlation and a low-staffing flag."""
    return m.state_risk_overview(_providers(spark, data_dir), _vbp(spark, data_dir))


def staffing_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of reporting facility rows below the 4.1 hour staffing benchmark."""
    return r.staffing_adequacy(_providers(spark, data_dir))


def turnover_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean turnover and share of facility rows above 75 percent turnover."""
    return r.turnover_summary(_providers(spark, data_dir))


def turnover_outcome_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """National correlation of turnover and readmission."""
    return r.turnover_outcome_correlation(_vbp(spark, data_dir), _providers(spark, data_dir))


def utilization_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility rows per bed utilization band."""
    return r.utilization_bands(_providers(spark, data_dir))


def national_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """National mean readmission rate and rows at or above 22 percent."""
    return r.national_readmission(_vbp(spark, data_dir))


def national_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staffing-readmission correlation over all matched pairs."""
    return r.national_correlation(_vbp(spark, data_dir), _providers(spark, data_dir))


def high_risk_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs with low staffing and high readmission."""
    return r.high_risk_facilities(_pairs(spark, data_dir))


def state_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine states with the largest share of high-risk pairs."""
    return r.state_risk_ranking(_vbp(spark, data_dir), _providers(spark, data_dir), top=9)


def risk_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility rows per state and staffing band."""
    return r.risk_heatmap(_providers(spark, data_dir))


def facility_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """California facilities with matched readmission rates and state means."""
    return r.facility_drilldown(_providers(spark, data_dir), _vbp(spark, data_dir), state="CA")


def unjoined_ccns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance ccns without a facility, flagging ids that lost leading zeros."""
    return r.unjoined_ccns(_vbp(spark, data_dir), _providers(spark, data_dir))


def repeated_ccn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities stored more than once, as copies or as differing versions."""
    return r.repeated_ccn_report(_providers(spark, data_dir))


def result_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the state correlation as CSV with a header and read it back, typed."""
    result = state_staffing_correlation(spark, data_dir)
    path = work_path(spark, "state_staffing_correlation_csv")
    export_csv(result, path)
    return read_exported_csv(spark, path, result.schema)


def cleaned_state_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """State staffing-readmission correlation after both tables are cleaned with their own statistics."""
    providers = clean_table(_providers(spark, data_dir), exclude=("ccn",))
    vbp = clean_table(_vbp(spark, data_dir), exclude=("ccn",))
    return m.state_staffing_correlation(vbp, providers)


def correlation_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staffing-readmission correlation per state and nationwide, with its 95 % limits."""
    return confidence.correlation_confidence(_vbp(spark, data_dir), _providers(spark, data_dir))


def predict_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted readmission rate of every facility, also of those without a published one."""
    return readmission_model.predict_readmission(_providers(spark, data_dir), _vbp(spark, data_dir), read_table(spark, data_dir, "quality_measures"))
