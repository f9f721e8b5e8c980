"""Predict a facility's readmission rate from its other data, by least squares fitted in one aggregate.

Each input is cut to its usual range and scaled to 0..1; it enters with its square and with a flag for a
missing value, so a facility with gaps gets a prediction as well. The fit needs only the sums of products
of these terms, which Spark adds up over all facilities; the system that the driver solves has a fixed size. The sums are
exact decimals, so the same tables give the same coefficients however their rows are spread.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.expressions import nan_to_null, safe_ratio
from carelake.functions.stats import exact_quantiles

MEASURES = ("nurse_hours", "turnover_pct", "certified_beds", "residents_per_day", "total_fines", "overall_rating")
INPUTS = ("nurse_hours", "turnover_pct", "utilization", "certified_beds", "total_fines", "overall_rating", "long_stay", "short_stay")
USUAL = [0.01, 0.99]
"""Quantiles between which an input counts as it is; values beyond them count as the nearer one."""

RIDGE = 10.0
"""Weight of the penalty on the coefficients, in facilities: it matters while few facilities have a rate."""


def facility_inputs(providers: DataFrame, quality_measures: DataFrame) -> DataFrame:
    """``ccn`` and the model's inputs, one row per facility.

    Of several versions of a facility the latest processing date counts. Quality measures enter as the means of
    their scores for long and for short stays.
    """
    kinds = dict(providers.dtypes)
    figures = [nan_to_null(F.col(c).cast("double"), providers.select(F.col(c).cast("double")).schema[0].dataType).alias(c) for c in MEASURES if c in kinds]
    latest = providers.groupBy("ccn").agg(F.max(F.struct("processing_date", *figures)).alias("p")).select("ccn", "p.*")
    # Exact sums, so that the order of the rows doesn't matter.
    score = F.when(~F.isnan("four_quarter_avg"), F.col("four_quarter_avg").try_cast("decimal(18,6)"))
    stays = [F.avg(F.when(F.col("resident_type") == kind, score)).cast("double").alias(c) for c, kind in (("long_stay", "Long Stay"), ("short_stay", "Short Stay"))]
    scores = quality_measures.dropDuplicates(["ccn", "measure_code"]).groupBy("ccn").agg(*stays)
    utilization = safe_ratio(F.col("residents_per_day"), F.col("certified_beds"))
    return latest.join(scores, "ccn", "left").select("ccn", *[utilization.alias(c) if c == "utilization" else c for c in INPUTS])


def _terms(ranges: dict[str, list[float | None]]) -> list[F.Column]:
    """The model's terms: 1, and for each input its scaled value, the square of it, and whether it is missing."""
    terms = [F.lit(1.0)]
    for name in INPUTS:
        low, high = ranges[name]
        if low is None or low == high:
            continue
        scaled = F.least(F.greatest((F.col(name) - F.lit(low)) / F.lit(high - low), F.lit(0.0)), F.lit(1.0))
        value = F.coalesce(scaled, F.lit(0.0))
        terms += [value, value * value, F.col(name).isNull().cast("double")]
    return terms


def fit(rows: DataFrame, terms: list[F.Column], target: str) -> np.ndarray:
    """Coefficients of the terms that predict ``target`` with the least squared error."""
    size = len(terms)
    names = [f"t{i}" for i in range(size)] + ["y"]
    values = rows.select(*[t.cast("decimal(18,12)").alias(n) for t, n in zip([*terms, F.col(target)], names)])
    pairs = [(i, j) for i in range(size) for j in range(i, size + 1)]
    sums = values.agg(*[F.sum((F.col(names[i]) * F.col(names[j])).cast("decimal(38,18)")) for i, j in pairs]).first()
    if sums[0] is None:
        return np.zeros(size)
    products = np.zeros((size + 1, size + 1))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = float(total)
    penalty = np.eye(size) * RIDGE
    penalty[0, 0] = 0
    return np.linalg.solve(products[:size, :size] + penalty, products[:size, size])


def predict_readmission(providers: DataFrame, performance: DataFrame, quality_measures: DataFrame) -> DataFrame:
    """``(ccn, held_out, actual_rate, predicted_rate)`` for every facility.

    ``actual_rate`` is the facility's highest published rate. Facilities whose id ends in 0 or 5 are held out of
    the fit. Predictions lie between 0 and 1 and are never NULL; without any facility to learn from they are 0.
    """
    rate = F.max(nan_to_null(F.col("readmission_rate"), performance.schema["readmission_rate"].dataType))
    rates = performance.groupBy("ccn").agg(rate.alias("actual_rate"))
    held_out = F.col("ccn").rlike("[05]\\z").alias("held_out")
    rows = facility_inputs(providers, quality_measures).join(rates, "ccn", "left").select("*", held_out)
    learned = rows.where("actual_rate is not null and not held_out")
    terms = _terms(exact_quantiles(learned, list(INPUTS), USUAL))
    weights = fit(learned, terms, "actual_rate")
    prediction = sum((t * F.lit(float(w)) for t, w in zip(terms, weights)), F.lit(0.0))
    return rows.select("ccn", "held_out", "actual_rate", F.least(F.greatest(prediction, F.lit(0.0)), F.lit(1.0)).alias("predicted_rate"))
