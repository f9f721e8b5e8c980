"""Confidence limits of the staffing-readmission correlation, by redrawing the facilities many times.

In each draw a facility counts a random number of times, Poisson distributed with mean one, with all its pairs;
this is how often it turns up when facilities are drawn with replacement. A facility's pairs enter as one
row of moments, and one pass adds up all draws at once, so neither pairs nor drawn samples are ever formed. The
numbers come from a hash of the facility's id, and the moments are added as whole numbers, so the
same tables give the same limits in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.expressions import nulls_cleared
from carelake.plans.pair_moments import facility_moments, pair_stats, pearson_of_pairs

DRAWS = 2000
MIN_FACILITIES = 30
LIMITS = (0.025, 0.975)
# Chances that a facility counts at most 0, 1, 2, ... times.
_POISSON = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 16)]))
_UNIT = float(1 << 20)
SUMS = ("n", "x", "y", "xx", "yy", "xy")


def times_drawn(ids: np.ndarray, draws: int) -> np.ndarray:
    """How often each facility counts in each draw, from the 64-bit hash of its id: ``(draws, facilities)``."""
    x = ids.view(np.uint64)[None, :] + np.arange(1, draws + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return np.searchsorted(_POISSON, (x >> np.uint64(11)) * 2.0**-53, side="right").astype(np.float64)


def drawn_sums(blocks: DataFrame, draws: int) -> DataFrame:
    """``(state, draw, n, x, y, xx, yy, xy)``: the moments of every draw, per state.

    ``blocks`` is ``(state, id, n, x, y, xx, yy, xy)`` with one row of whole-numbered moments per facility and state.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str | None, np.ndarray] = {}
        for batch in batches:
            states = np.array(batch["state"].to_pylist(), object)
            moments = np.stack([batch[c].to_numpy() for c in SUMS], axis=1)
            for cut in range(0, len(states), 2048):
                part = slice(cut, cut + 2048)
                drawn = times_drawn(batch["id"].to_numpy()[part], draws)
                for state in set(states[part]):
                    mine = states[part] == state
                    totals[state] = totals.get(state, 0.0) + drawn[:, mine] @ moments[part][mine]
        for state, sums in totals.items():
            columns = [pa.array([state] * draws, pa.string()), pa.array(np.arange(draws, dtype=np.int32)), *map(pa.array, sums.T.copy())]
            yield pa.RecordBatch.from_arrays(columns, ["state", "draw", *SUMS])

    schema = ", ".join(["state string, draw int", *[f"{c} double" for c in SUMS]])
    return blocks.mapInArrow(run, schema).groupBy("state", "draw").agg(*[F.sum(c).alias(c) for c in SUMS])


def correlation_confidence(vbp: DataFrame, providers: DataFrame, draws: int = DRAWS, min_facilities: int = MIN_FACILITIES) -> DataFrame:
    """``(state, facilities, pairs, correlation, low, high)`` per state, and with a NULL state for the nation.

    The pairs are those of the staffing-readmission correlation, NaN counted as NULL. ``low`` and ``high`` hold the
    middle 95 % of the correlations over all draws that have one. They are NULL without a correlation
    and for fewer than ``min_facilities`` facilities, too few to tell.
    """
    vbp, providers = nulls_cleared(vbp), nulls_cleared(providers)
    left = facility_moments(vbp, "readmission_rate", ["state"], {}, "y")
    matched = left.join(facility_moments(providers, "nurse_hours", [], {}, "x"), "ccn")
    ends = matched.agg(F.min("xlo"), F.max("xhi"), F.min("ylo"), F.max("yhi")).first()
    x_low, x_high, y_low, y_high = (0.0 if v is None else float(v) for v in ends)
    x = (F.col("mx") - F.lit(x_low)) / F.lit((x_high - x_low) or 1.0)
    y = (F.col("my") - F.lit(y_low)) / F.lit((y_high - y_low) or 1.0)
    n = (F.col("nx") * F.col("ny")).cast("double")
    within_x = F.col("ny") * F.col("qx") / F.lit((x_high - x_low) ** 2 or 1.0)
    within_y = F.col("nx") * F.col("qy") / F.lit((y_high - y_low) ** 2 or 1.0)
    moments = {"n": n, "x": n * x, "y": n * y, "xx": within_x + n * x * x, "yy": within_y + n * y * y, "xy": n * x * y}
    blocks = matched.select("state", F.xxhash64("ccn").alias("id"), *[F.round(m * F.lit(_UNIT)).alias(c) for c, m in moments.items()])

    sums = drawn_sums(blocks, draws)
    everywhere = sums.groupBy("draw").agg(*[F.sum(c).alias(c) for c in SUMS]).select(F.lit(True).alias("nation"), F.lit(None).cast("string").alias("state"), *SUMS)
    sums = sums.select(F.lit(False).alias("nation"), "state", *SUMS).unionByName(everywhere)
    spread_x, spread_y = (F.col(f"{c}{c}") / F.col("n") - (F.col(c) / F.col("n")) ** 2 for c in "xy")
    together = F.col("xy") / F.col("n") - F.col("x") / F.col("n") * F.col("y") / F.col("n")
    drawn = F.when((F.col("n") > 0) & (spread_x > 1e-9) & (spread_y > 1e-9), together / F.sqrt(spread_x * spread_y))
    drawn = sums.where("n > 0").select("nation", "state", drawn.alias("c")).groupBy("nation", "state").agg(F.percentile("c", list(LIMITS)).alias("limits"))

    stats = ["pairs", pearson_of_pairs().alias("correlation")]
    states = pair_stats(vbp, providers, "readmission_rate", "nurse_hours", ["state"]).select(F.lit(False).alias("nation"), "state", *stats)
    nation = pair_stats(vbp, providers, "readmission_rate", "nurse_hours", []).select(F.lit(True).alias("nation"), F.lit(None).cast("string").alias("state"), *stats)
    counts = matched.groupBy("state").agg(F.count_distinct("ccn").alias("facilities")).select(F.lit(False).alias("nation"), "state", "facilities")
    counts = counts.unionByName(matched.agg(F.count_distinct("ccn").alias("facilities")).select(F.lit(True).alias("nation"), F.lit(None).cast("string").alias("state"), "facilities"))

    def same(one: DataFrame, other: DataFrame, how: str) -> DataFrame:
        other = other.withColumnsRenamed({"nation": "_nation", "state": "_state"})
        return one.join(other, (F.col("nation") == F.col("_nation")) & F.col("state").eqNullSafe(F.col("_state")), how).drop("_nation", "_state")

    found = same(same(states.unionByName(nation), counts, "inner"), drawn, "left")
    told = F.col("correlation").isNotNull() & (F.col("facilities") >= F.lit(min_facilities))
    return found.select("state", "facilities", "pairs", "correlation", *[F.when(told, F.get("limits", F.lit(i))).alias(c) for i, c in enumerate(("low", "high"))])
