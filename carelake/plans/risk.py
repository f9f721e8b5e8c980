"""National summaries and facility risk views built on the facility metrics.

Thresholds are parameters; the defaults are the staffing benchmark (4.1 hours), the low-staffing
line (3.5 hours), the high-readmission line (0.22) and the high-turnover line (75 percent).
These views define their own rules: they are associations in the data, not causal effects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.expressions import round_places, safe_ratio
from carelake.plans.pair_moments import pair_stats, pearson_of_pairs
from carelake.plans.metrics import (
    HIGH_READMISSION_RATE,
    HIGH_TURNOVER_PCT,
    LOW_STAFFING_HOURS,
    MIN_STAFFING_HOURS,
)

UTILIZATION_BANDS = ("below", "target", "above", "overcrowded", "unknown")
"""Bed utilization bands: under 85%, 85-90%, over 90% up to 100%, over 100%, not computable."""


def staffing_adequacy(providers: DataFrame, benchmark: float = MIN_STAFFING_HOURS) -> DataFrame:
    """Facility rows reporting hours, those below ``benchmark``, and their share."""
    h = F.col("nurse_hours")
    agg = providers.agg(
        F.count(h).alias("facilities"), F.count_if(h < F.lit(benchmark)).alias("below")
    )
    return agg.select("facilities", "below", safe_ratio(F.col("below"), F.col("facilities")).alias("share"))


def turnover_summary(providers: DataFrame, high_pct: float = HIGH_TURNOVER_PCT) -> DataFrame:
    """Mean nursing staff turnover and the share of reporting rows above ``high_pct``."""
    t = F.col("turnover_pct")
    agg = providers.agg(
        F.avg(t).alias("avg_turnover"),
        F.count_if(t > F.lit(high_pct)).alias("_high"),
        F.count(t).alias("_n"),
    )
    return agg.select("avg_turnover", safe_ratio(F.col("_high"), F.col("_n")).alias("share_high"))


def turnover_outcome_correlation(vbp: DataFrame, providers: DataFrame) -> DataFrame:
    """National correlation of facility turnover with readmission over ccn-matched pairs (4 places)."""
    stats = pair_stats(vbp, providers, "readmission_rate", "turnover_pct", [])
    return stats.select(F.col("pairs").alias("n"), round_places(pearson_of_pairs(), 4).alias("correlation"))


def utilization_band(residents: "F.Column", beds: "F.Column") -> "F.Column":
    """Band of residents / beds: below (<0.85), target (0.85-0.90), above (to 1.0), overcrowded, unknown."""
    u = F.when(beds != F.lit(0), safe_ratio(residents, beds))
    return (
        F.when(u.isNull(), F.lit("unknown"))
        .when(u < F.lit(0.85), F.lit("below"))
        .when(u <= F.lit(0.90), F.lit("target"))
        .when(u <= F.lit(1.0), F.lit("above"))
        .otherwise(F.lit("overcrowded"))
    )


def utilization_bands(providers: DataFrame) -> DataFrame:
    """Facility rows per utilization band; all five bands appear, empty ones with 0.

    One aggregate counts every band at once, so no join against a band list is needed.
    """
    band = utilization_band(F.col("residents_per_day"), F.col("certified_beds"))
    counted = providers.select(band.alias("band")).agg(
        *[F.count_if(F.col("band") == F.lit(b)).alias(b) for b in UTILIZATION_BANDS]
    )
    return counted.unpivot([], list(UTILIZATION_BANDS), "band", "facilities")


def national_readmission(vbp: DataFrame, high_rate: float = HIGH_READMISSION_RATE) -> DataFrame:
    """National mean readmission rate and the rows at or above ``high_rate``."""
    r = F.col("readmission_rate")
    return vbp.agg(F.avg(r).alias("avg_rate"), F.count_if(r >= F.lit(high_rate)).alias("high_facilities"))


def national_correlation(vbp: DataFrame, providers: DataFrame) -> DataFrame:
    """Correlation of readmission and staffing over all matched pairs, without grouping (4 places)."""
    stats = pair_stats(vbp, providers, "readmission_rate", "nurse_hours", [])
    return stats.select(F.col("pairs").alias("n"), round_places(pearson_of_pairs(), 4).alias("correlation"))


def _high_risk(max_hours: float, high_rate: float) -> "F.Column":
    return (F.col("nurse_hours") < F.lit(max_hours)) & (F.col("readmission_rate") >= F.lit(high_rate))


def high_risk_facilities(
    pairs: DataFrame, max_hours: float = LOW_STAFFING_HOURS, high_rate: float = HIGH_READMISSION_RATE
) -> DataFrame:
    """Matched pairs with low staffing and high readmission, repeats kept."""
    return pairs.where(_high_risk(max_hours, high_rate))


def state_risk_ranking(
    vbp: DataFrame,
    providers: DataFrame,
    top: int = 9,
    max_hours: float = LOW_STAFFING_HOURS,
    high_rate: float = HIGH_READMISSION_RATE,
) -> DataFrame:
    """The ``top`` states by share of high-risk pairs among their matched pairs; ties by state name.

    High-risk pairs are counted per facility as (rows with a high rate) x (rows with low hours),
    so the pairs themselves are never formed.
    """
    stats = pair_stats(
        vbp,
        providers,
        "readmission_rate",
        "nurse_hours",
        ["state"],
        y_flags={"high": F.col("readmission_rate") >= F.lit(high_rate)},
        x_flags={"low": F.col("nurse_hours") < F.lit(max_hours)},
    )
    scored = stats.select("state", (F.col("high__low") / F.col("pairs")).alias("risk_score"))
    return scored.orderBy(F.desc_nulls_last("risk_score"), F.asc_nulls_last("state")).limit(top)


def risk_heatmap(
    providers: DataFrame, low_hours: float = LOW_STAFFING_HOURS, benchmark: float = MIN_STAFFING_HOURS
) -> DataFrame:
    """Rows with hours per state and staffing band: low, mid and adequate (absent bands are 0)."""
    h = F.col("nurse_hours")
    return (
        providers.where(h.isNotNull())
        .groupBy("state")
        .agg(
            F.count_if(h < F.lit(low_hours)).alias("low"),
            F.count_if((h >= F.lit(low_hours)) & (h < F.lit(benchmark))).alias("mid"),
            F.count_if(h >= F.lit(benchmark)).alias("adequate"),
        )
    )


def facility_drilldown(providers: DataFrame, vbp: DataFrame, state: str = "CA") -> DataFrame:
    """One state's facility rows with their matched readmission rates and the state means.

    A facility without a match keeps one row with a NULL rate; several matches give several rows.
    The state means are one-row aggregates joined on the state key, so no window gathers a whole
    state into one task.
    """
    st = F.lit(state)
    prov = providers.where(F.col("state") == st)
    rates = vbp.select(F.col("ccn").cast("string").alias("ccn"), "readmission_rate")
    facility = prov.select(
        F.col("ccn").cast("string").alias("ccn"),
        "state",
        "provider_name",
        "certified_beds",
        "residents_per_day",
        "nurse_hours",
        "total_fines",
    ).join(rates, "ccn", "left")
    hours = prov.groupBy("state").agg(F.avg("nurse_hours").alias("state_avg_nurse_hours"))
    rate = (
        vbp.where(F.col("state") == st)
        .groupBy("state")
        .agg(F.avg("readmission_rate").alias("state_avg_readmission_rate"))
    )
    out = facility.join(F.broadcast(hours), "state", "left").join(F.broadcast(rate), "state", "left")
    return out.select(
        "ccn",
        "provider_name",
        "certified_beds",
        "residents_per_day",
        "nurse_hours",
        "total_fines",
        "readmission_rate",
        "state_avg_nurse_hours",
        "state_avg_readmission_rate",
    )


def _strip_zeros(c: "F.Column") -> "F.Column":
    return F.regexp_replace(c, "^0+", "")


def unjoined_ccns(vbp: DataFrame, providers: DataFrame) -> DataFrame:
    """Performance ccns that match no facility exactly, with their row count and a lost-zero flag.

    ``padded_match`` is true when a facility ccn equals the id with leading zeros added. Candidate
    facility ids are found by an equi-join on the id stripped of leading zeros, then confirmed.
    """
    prov_ids = providers.select(F.col("ccn").cast("string").alias("ccn")).distinct()
    counts = vbp.groupBy(F.col("ccn").cast("string").alias("ccn")).agg(F.count(F.lit(1)).alias("vbp_rows"))
    missing = counts.join(prov_ids, "ccn", "left_anti")
    candidates = prov_ids.select(F.col("ccn").alias("p_ccn"), _strip_zeros(F.col("ccn")).alias("key"))
    padded = (
        missing.select("ccn", _strip_zeros(F.col("ccn")).alias("key"))
        .join(candidates, "key", "inner")
        .where(
            (F.length("p_ccn") > F.length("ccn"))
            & (F.col("p_ccn") == F.lpad(F.col("ccn"), F.length("p_ccn"), "0"))
        )
        .select("ccn")
        .distinct()
        .withColumn("padded_match", F.lit(True))
    )
    return missing.join(padded, "ccn", "left").select(
        "ccn", "vbp_rows", F.coalesce(F.col("padded_match"), F.lit(False)).alias("padded_match")
    )


def repeated_ccn_report(providers: DataFrame) -> DataFrame:
    """Facilities stored more than once: their row count and number of distinct whole rows.

    Whole rows are counted first (NULL equals NULL), then rolled up per ccn, so repeated rows are
    pre-aggregated before the second exchange.
    """
    versions = providers.groupBy(*[F.col(f"`{c}`") for c in providers.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("ccn")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
    )
