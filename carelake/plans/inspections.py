"""Inspection citation and penalty views.

Citations arrive with repeats: exact copies, and copies sent again later that differ only in
``received_at``. The citation counts here drop both, so a deficiency counts once however often it
was delivered. Scope/severity letters G to L mark actual harm or immediate jeopardy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.expressions import col, nan_to_null, safe_ratio

SEVERE_LETTERS = ("G", "H", "I", "J", "K", "L")
"""Scope/severity letters of deficiencies with actual harm or immediate jeopardy."""

LATE_DAYS = 90
"""Days after the survey after which a citation's arrival counts as late."""


def distinct_citations(citations: DataFrame) -> DataFrame:
    """One row per deficiency: exact repeats and re-sent copies (equal except arrival) removed."""
    keep = [c for c in citations.columns if c != "received_at"]
    return citations.select(*[col(c) for c in keep]).distinct()


def citation_arrivals(citations: DataFrame) -> DataFrame:
    """One row per deficiency with its first arrival as ``received_at``; its text is replaced by a digest.

    Like :func:`distinct_citations`, but long texts are compared by their digests, so they aren't shuffled.
    """
    same = [F.sha2(col(c), 256).alias(c) if c == "deficiency_text" else col(c) for c in citations.columns if c != "received_at"]
    return citations.groupBy(*same).agg(F.min("received_at").alias("received_at"))


def citations_by_state_category(citations: DataFrame, tags: DataFrame) -> DataFrame:
    """Per state and deficiency category: citations, facilities cited and severe citations.

    The category comes from the tag lookup, or from the citation itself when its tag is not
    listed. Counting runs after de-duplication; the lookup join is left to the planner, which
    broadcasts the tag table only under the size threshold.
    """
    cited = distinct_citations(citations).select("state", "ccn", "deficiency_tag", "deficiency_category", "scope_severity")
    lookup = tags.select("deficiency_tag", F.col("deficiency_category").alias("_tag_category"))
    joined = cited.join(lookup, "deficiency_tag", "left")
    category = F.coalesce(F.col("_tag_category"), F.col("deficiency_category"))
    return (
        joined.groupBy("state", category.alias("deficiency_category"))
        .agg(
            F.count(F.lit(1)).alias("citations"),
            F.count_distinct("ccn").alias("facilities"),
            F.count_if(F.col("scope_severity").isin(*SEVERE_LETTERS)).alias("severe_citations"),
        )
    )


def late_citation_arrivals(citations: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per state and arrival month: rows received, rows received more than ``late_days`` after the survey."""
    late = F.col("received_at") > F.timestamp_add("DAY", F.lit(late_days), F.col("survey_date").cast("timestamp"))
    return (
        citations.groupBy("state", F.trunc(F.to_date("received_at"), "month").alias("arrival_month"))
        .agg(F.count(F.lit(1)).alias("citations"), F.count_if(late).alias("late_citations"))
        .withColumn("late_share", safe_ratio(F.col("late_citations"), F.col("citations")))
    )


def penalty_summary_by_state(penalties: DataFrame) -> DataFrame:
    """Per state and penalty year: fines, their total and largest amount, denials and denial days.

    Exact repeated penalty rows are counted once.
    """
    p = penalties.distinct()
    fine = F.col("penalty_type") == F.lit("Fine")
    denial = F.col("penalty_type") == F.lit("Payment Denial")
    return p.groupBy("state", F.year("penalty_date").alias("penalty_year")).agg(
        F.count_if(fine).alias("fines"),
        F.sum(F.when(fine, F.col("fine_amount"))).alias("fine_total"),
        F.max(F.when(fine, F.col("fine_amount"))).alias("largest_fine"),
        F.count_if(denial).alias("denials"),
        F.sum(F.when(denial, F.col("denial_days"))).alias("denial_days"),
    )


def _signal(cond: F.Column) -> F.Column:
    """1 when the condition holds, 0 when it fails or cannot be evaluated."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def facility_risk_profile(
    providers: DataFrame,
    vbp: DataFrame,
    penalties: DataFrame,
    citations: DataFrame,
    max_hours: float = 3.5,
    high_rate: float = 0.22,
) -> DataFrame:
    """One row per facility of the dimension: staffing, utilization, readmission, penalties, citations.

    Every table is first reduced to one row per ``ccn`` (partial aggregates, so a facility with
    thousands of rows costs one row per partition), and only these per-facility rows are joined,
    so repeated ids never multiply rows. ``risk_signals`` counts low staffing, high readmission and
    any harm-level citation (0 to 3); a missing measure raises no signal. Exact repeated facility rows
    count once, utilization covers rows with both beds and residents, and name and state come from
    the same row.
    """
    used = F.col("residents_per_day").isNotNull() & F.col("certified_beds").isNotNull()
    prov = (
        providers.distinct()
        .groupBy(F.col("ccn").cast("string").alias("ccn"))
        .agg(
            F.min(F.struct("provider_name", "state")).alias("_named"),
            F.avg("nurse_hours").alias("nurse_hours"),
            safe_ratio(
                F.sum(F.when(used, F.col("residents_per_day"))), F.sum(F.when(used, F.col("certified_beds")))
            ).alias("bed_utilization"),
        )
        .select("ccn", "_named.*", "nurse_hours", "bed_utilization")
    )
    rates = vbp.groupBy(F.col("ccn").cast("string").alias("ccn")).agg(
        F.avg("readmission_rate").alias("readmission_rate")
    )
    pens = penalties.distinct().groupBy(F.col("ccn").cast("string").alias("ccn")).agg(
        F.count(F.lit(1)).alias("penalties"),
        F.sum(F.when(F.col("penalty_type") == F.lit("Fine"), F.col("fine_amount"))).alias("fines_total"),
    )
    cites = distinct_citations(citations).groupBy(F.col("ccn").cast("string").alias("ccn")).agg(
        F.count(F.lit(1)).alias("citations"),
        F.count_if(F.col("scope_severity").isin(*SEVERE_LETTERS)).alias("severe_citations"),
    )
    joined = prov.join(rates, "ccn", "left").join(pens, "ccn", "left").join(cites, "ccn", "left")
    return joined.select(
        "ccn",
        "provider_name",
        "state",
        "nurse_hours",
        "bed_utilization",
        "readmission_rate",
        F.coalesce(F.col("penalties"), F.lit(0)).alias("penalties"),
        "fines_total",
        F.coalesce(F.col("citations"), F.lit(0)).alias("citations"),
        F.coalesce(F.col("severe_citations"), F.lit(0)).alias("severe_citations"),
        (
            _signal(F.col("nurse_hours") < F.lit(max_hours))
            + _signal(F.col("readmission_rate") >= F.lit(high_rate))
            + _signal(F.coalesce(F.col("severe_citations"), F.lit(0)) > F.lit(0))
        ).alias("risk_signals"),
    )


def quality_measure_trend(measures: DataFrame) -> DataFrame:
    """Per measure code and resident type: quarterly score means and the change from Q1 to Q4.

    Each mean skips missing scores; ``change`` is NULL when either quarter has no score.
    """
    agg = measures.groupBy("measure_code", "resident_type").agg(
        F.count(F.lit(1)).alias("facility_rows"),
        *[F.avg(f"q{k}_score").alias(f"q{k}_mean") for k in range(1, 5)],
        F.avg("four_quarter_avg").alias("four_quarter_mean"),
    )
    return agg.withColumn("change", F.col("q4_mean") - F.col("q1_mean"))


def citation_resend_report(citations: DataFrame) -> DataFrame:
    """Per facility: deficiencies delivered more than once at different times, and the longest delay.

    A deficiency is a citation row without its arrival time. ``resent_citations`` counts those
    that arrived at two or more distinct times, ``extra_arrivals`` the arrivals beyond the first,
    and ``max_delay_days`` the longest gap in whole days between first and last arrival.
    """
    keep = [c for c in citations.columns if c != "received_at"]
    per_citation = citations.groupBy(*[col(c) for c in keep]).agg(
        F.count_distinct("received_at").alias("_arrivals"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"),
    )
    resent = per_citation.where(F.col("_arrivals") > F.lit(1))
    return resent.groupBy("ccn").agg(
        F.count(F.lit(1)).alias("resent_citations"),
        F.sum(F.col("_arrivals") - F.lit(1)).alias("extra_arrivals"),
        F.max(F.datediff(F.to_date("_last"), F.to_date("_first"))).alias("max_delay_days"),
    )


def recurring_deficiencies(citations: DataFrame) -> DataFrame:
    """Deficiencies a facility was cited for on two or more survey dates, and how they came back.

    ``returns`` counts the survey dates on which the deficiency was found again after an earlier
    citation of it had been reported as corrected. ``worsened`` compares the gravest scope/severity
    letter of the last survey with that of the first. Repeated and re-sent rows change nothing.
    """
    key = ["ccn", "deficiency_prefix", "deficiency_tag"]
    # Letters are compared by code, so that the aggregates keep fixed-size buffers and need no sort.
    surveys = citations.where("survey_date is not null").groupBy(*key, "survey_date").agg(
        F.max(F.ascii("scope_severity")).alias("severity"), F.min("correction_date").alias("corrected")
    )
    earlier = Window.partitionBy(*key).orderBy("survey_date").rowsBetween(Window.unboundedPreceding, -1)
    found = surveys.withColumn("back", F.min("corrected").over(earlier) < F.col("survey_date"))
    summary = found.groupBy(*key).agg(
        F.count(F.lit(1)).alias("surveys"),
        F.min("survey_date").alias("first_survey"),
        F.max("survey_date").alias("last_survey"),
        F.count_if("back").alias("returns"),
        F.char(F.max("severity")).alias("worst_severity"),
        F.coalesce(F.max_by("severity", "survey_date") > F.min_by("severity", "survey_date"), F.lit(False)).alias("worsened"),
    )
    return summary.where("surveys > 1")


def facility_star_rating_check(
    providers: DataFrame,
    vbp: DataFrame,
    citations: DataFrame,
    max_hours: float = 3.5,
    high_rate: float = 0.22,
    high_rating: int = 4,
    low_rating: int = 2,
    many_signals: int = 2,
) -> DataFrame:
    """Per facility: its stored overall rating beside its measures, and whether the two disagree.

    Rating and hours are the smallest present values among the facility's latest rows; the
    readmission rate is its highest. ``signals`` counts low staffing, high readmission and any
    harm-level citation. A facility is ``rated above measures`` with a high rating in spite of
    ``many_signals``, ``rated below measures`` with a low rating, both measures present and no signal,
    and ``unrated`` without a rating. Repeated rows change nothing.
    """
    per_date = providers.groupBy("ccn", "processing_date").agg(
        F.min("overall_rating").alias("overall_rating"),
        F.min(nan_to_null(F.col("nurse_hours"), T.DoubleType())).alias("nurse_hours"),
    )
    newest_first = Window.partitionBy("ccn").orderBy(F.desc_nulls_last("processing_date"))
    latest = per_date.withColumn("_age", F.row_number().over(newest_first)).where("_age = 1")
    rates = vbp.groupBy("ccn").agg(F.max(nan_to_null(F.col("readmission_rate"), T.DoubleType())).alias("readmission_rate"))
    harmful = distinct_citations(citations.where(F.col("scope_severity").isin(*SEVERE_LETTERS)))
    harm = harmful.groupBy("ccn").agg(F.count(F.lit(1)).alias("harm_citations"))
    rating, signals = F.col("overall_rating"), F.col("signals")
    measured = F.col("nurse_hours").isNotNull() & F.col("readmission_rate").isNotNull()
    return (
        latest.join(rates, "ccn", "left")
        .join(harm, "ccn", "left")
        .select("ccn", "overall_rating", "nurse_hours", "readmission_rate", F.coalesce("harm_citations", F.lit(0)).alias("harm_citations"))
        .withColumn(
            "signals",
            _signal(F.col("nurse_hours") < max_hours)
            + _signal(F.col("readmission_rate") >= high_rate)
            + _signal(F.col("harm_citations") > 0),
        )
        .withColumn(
            "verdict",
            F.when(rating.isNull(), "unrated")
            .when((rating >= high_rating) & (signals >= many_signals), "rated above measures")
            .when((rating <= low_rating) & (signals == 0) & measured, "rated below measures")
            .otherwise("agrees"),
        )
    )
