"""Facility metrics: bed utilization, readmission, staffing and their state-level correlation.

Every function takes the facility dimension (``providers``) and/or the facility performance table
(``vbp``) with the column names ``ccn``, ``provider_name``, ``state``, ``provider_type``,
``certified_beds``, ``residents_per_day``, ``nurse_hours``, ``total_fines``, ``turnover_pct`` and
``readmission_rate``, raw or cleaned, and returns a lazy DataFrame. Rounding is half away from
zero; sorts put NULLs last and break ties on the group keys so results are deterministic.

Aggregations run as partial (map-side) aggregates followed by one exchange on the group keys.
Statistics over ccn-matched pairs (correlations, the what-if slope) are computed from per-facility
moments and never form the pairs; only the pairs query itself joins row to row, and that join is
left to adaptive execution, which broadcasts a side only under the measured size threshold and
splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.expressions import round_places, safe_ratio
from carelake.plans.pair_moments import pair_stats, pearson_of_pairs, slope_of_pairs

LOW_STAFFING_HOURS = 3.5
"""Hours per resident per day below which a state or facility counts as low-staffed."""

MIN_STAFFING_HOURS = 4.1
"""Minimum staffing benchmark in hours per resident per day."""

HIGH_READMISSION_RATE = 0.22
"""Readmission rate (a fraction) at or above which a facility counts as high-readmission."""

HIGH_TURNOVER_PCT = 75.0
"""Nursing staff turnover percentage above which a facility counts as high-turnover."""


def facility_bed_utilization(providers: DataFrame) -> DataFrame:
    """Per provider name, state and type: summed beds and residents, and their ratio (2 places).

    The ratio is NULL for a zero or missing bed sum. Highest utilization first.
    """
    agg = providers.groupBy("provider_name", "state", "provider_type").agg(
        F.sum("certified_beds").alias("no_of_certified_beds"),
        F.sum("residents_per_day").alias("total_avg_residents_per_day"),
    )
    return agg.withColumn(
        "bed_utilization_rate",
        round_places(safe_ratio(F.col("total_avg_residents_per_day"), F.col("no_of_certified_beds")), 2),
    ).orderBy(
        F.desc_nulls_last("bed_utilization_rate"),
        F.asc_nulls_last("provider_name"),
        F.asc_nulls_last("state"),
        F.asc_nulls_last("provider_type"),
    )


def facility_readmission(vbp: DataFrame) -> DataFrame:
    """Per provider name and state: mean of the present readmission rates (2 places), lowest first."""
    return (
        vbp.where(F.col("readmission_rate").isNotNull())
        .groupBy("provider_name", "state")
        .agg(round_places(F.avg("readmission_rate"), 2).alias("avg_readmission_rate"))
        .orderBy(
            F.asc_nulls_last("avg_readmission_rate"),
            F.asc_nulls_last("provider_name"),
            F.asc_nulls_last("state"),
        )
    )


def provider_staffing_hours(providers: DataFrame) -> DataFrame:
    """Per provider name (namesakes in different states merge): mean nurse hours, 2 places."""
    return providers.groupBy("provider_name").agg(
        round_places(F.avg("nurse_hours"), 2).alias("avg_staffing_hours_per_resident")
    )


def _pairs(vbp: DataFrame, providers: DataFrame, vbp_measure: str, provider_measure: str) -> DataFrame:
    """Inner join of present measures on the certification number compared as exact text."""
    left = vbp.where(F.col(vbp_measure).isNotNull()).select(
        F.col("ccn").cast("string").alias("ccn"), "provider_name", "state", vbp_measure
    )
    right = providers.where(F.col(provider_measure).isNotNull()).select(
        F.col("ccn").cast("string").alias("ccn"), provider_measure
    )
    return left.join(right, "ccn", "inner")


def staffing_readmission_pairs(vbp: DataFrame, providers: DataFrame) -> DataFrame:
    """Every (performance row, facility row) pair with equal ccn text and both measures present.

    Name and state come from the performance table; repeated ids multiply rows.
    """
    return _pairs(vbp, providers, "readmission_rate", "nurse_hours").select(
        "provider_name", "state", "readmission_rate", "nurse_hours"
    )


def state_staffing_correlation(vbp: DataFrame, providers: DataFrame) -> DataFrame:
    """Per state of the matched pairs: Pearson correlation of readmission and staffing (4 places).

    Computed from per-facility moments (:mod:`carelake.plans.pair_moments`), so a facility id
    repeated on both sides never multiplies rows. Lowest first, NULLs last, ties by state.
    """
    stats = pair_stats(vbp, providers, "readmission_rate", "nurse_hours", ["state"])
    return stats.select(
        "state", round_places(pearson_of_pairs(), 4).alias("correlation_staffing_readmission")
    ).orderBy(F.asc_nulls_last("correlation_staffing_readmission"), F.asc_nulls_last("state"))


def state_bed_utilization(providers: DataFrame) -> DataFrame:
    """Per state: mean residents and mean beds (2 places) and the ratio of unrounded means (3 places)."""
    agg = providers.groupBy("state").agg(
        F.avg("residents_per_day").alias("_res"), F.avg("certified_beds").alias("_beds")
    )
    return agg.select(
        "state",
        round_places(F.col("_res"), 2).alias("avg_residents"),
        round_places(F.col("_beds"), 2).alias("avg_beds"),
        round_places(safe_ratio(F.col("_res"), F.col("_beds")), 3).alias("avg_bed_utilization_ratio"),
    )


def national_bed_summary(state_utilization: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded state ratios as a percentage (1 place), and the state count."""
    return state_utilization.agg(
        round_places(F.avg("avg_bed_utilization_ratio") * F.lit(100.0), 1).alias("national_utilization_pct"),
        F.count(F.lit(1)).alias("states_covered"),
    )


def correlation_extremes(state_correlation: DataFrame) -> DataFrame:
    """The states with the lowest and the highest correlation; ties go to the first state by name.

    One aggregate finds both (no sort); no rows when every correlation is NULL.
    """
    c = F.col("correlation_staffing_readmission")
    present = state_correlation.where(c.isNotNull())
    one = present.agg(
        F.min(F.struct(c.alias("v"), F.col("state").alias("s"))).alias("lo"),
        F.min(F.struct((-c).alias("v"), F.col("state").alias("s"))).alias("hi"),
    )
    rows = one.select(
        F.explode(
            F.array(
                F.struct(F.lit("lowest").alias("extreme"), F.col("lo.s").alias("state"), F.col("lo.v").alias("correlation")),
                F.struct(F.lit("highest").alias("extreme"), F.col("hi.s").alias("state"), (-F.col("hi.v")).alias("correlation")),
            )
        ).alias("r")
    ).select("r.*")
    return rows.where(F.col("state").isNotNull()).select(
        "extreme", "state", (F.col("correlation") + F.lit(0.0)).alias("correlation")
    )


def state_staffing_fines_risk(providers: DataFrame, max_hours: float = LOW_STAFFING_HOURS) -> DataFrame:
    """States whose unrounded mean nurse hours is below ``max_hours`` and that report fines.

    Only rows with hours count. Highest fines first; there is no fines threshold.
    """
    agg = (
        providers.where(F.col("nurse_hours").isNotNull())
        .groupBy("state")
        .agg(F.avg("nurse_hours").alias("_hours"), F.sum("total_fines").alias("total_fines"))
    )
    return (
        agg.where((F.col("_hours") < F.lit(max_hours)) & F.col("total_fines").isNotNull())
        .select("state", round_places(F.col("_hours"), 2).alias("avg_nurse_hours"), "total_fines")
        .orderBy(F.desc_nulls_last("total_fines"), F.asc_nulls_last("state"))
    )


def chart_series(state_view: DataFrame, measures: list[str], id_column: str = "state") -> DataFrame:
    """Long format of a per-state view for charting: one (state, measure, value) row per measure."""
    return state_view.select(
        id_column, *[F.col(m).cast("double").alias(m) for m in measures]
    ).unpivot(id_column, measures, "measure", "value")


def staffing_what_if(vbp: DataFrame, providers: DataFrame, uplift: float = 0.15) -> DataFrame:
    """Associated relative change in readmission for ``uplift`` more staffing (not a causal effect).

    Over all matched pairs: slope = covar_pop(rate, hours) / var_pop(hours); relative change =
    slope * uplift * mean hours / mean rate. NULL for fewer than two pairs, constant hours, or a
    zero mean rate. Computed from per-facility moments, without forming the pairs.
    """
    stats = pair_stats(vbp, providers, "readmission_rate", "nurse_hours", [])
    with_slope = stats.select(
        F.col("pairs").alias("n"), slope_of_pairs().alias("slope"), "mean_x", "mean_y"
    )
    return with_slope.select(
        "n",
        "slope",
        F.try_divide(F.col("slope") * F.lit(uplift) * F.col("mean_x"), F.col("mean_y")).alias("relative_change"),
    )


def state_risk_overview(providers: DataFrame, vbp: DataFrame, max_hours: float = LOW_STAFFING_HOURS) -> DataFrame:
    """One row per state seen in either table: utilization ratio, hours, fines, correlation, low flag."""
    prov = providers.groupBy("state").agg(
        F.avg("residents_per_day").alias("_res"),
        F.avg("certified_beds").alias("_beds"),
        F.avg("nurse_hours").alias("_hours"),
        F.sum("total_fines").alias("total_fines"),
    )
    corr = state_staffing_correlation(vbp, providers).select("state", "correlation_staffing_readmission")
    states = providers.select("state").union(vbp.select("state")).distinct()
    joined = states.join(prov, "state", "left").join(corr, "state", "left")
    return joined.select(
        "state",
        round_places(safe_ratio(F.col("_res"), F.col("_beds")), 3).alias("avg_bed_utilization_ratio"),
        round_places(F.col("_hours"), 2).alias("avg_nurse_hours"),
        "total_fines",
        "correlation_staffing_readmission",
        F.when(F.col("_hours").isNotNull(), F.col("_hours") < F.lit(max_hours)).alias("low_staffing"),
    )


def state_dashboard(providers: DataFrame, vbp: DataFrame) -> DataFrame:
    """One row per state: bed utilization, staffing correlation, and hours and fines of states at risk.

    A figure is NULL where its own view lacks the state, so hours and fines appear only for low-staffed
    states that report fines. Rows without a state count as one state.
    """
    views = [
        state_bed_utilization(providers),
        state_staffing_correlation(vbp, providers),
        state_staffing_fines_risk(providers),
    ]
    figures = [c for view in views for c in view.columns if c != "state"]
    stacked = views[0]
    for view in views[1:]:
        stacked = stacked.unionByName(view, allowMissingColumns=True)
    # Each view has one row per state, so the greatest value is the only one.
    return stacked.groupBy("state").agg(*[F.max(c).alias(c) for c in figures])
