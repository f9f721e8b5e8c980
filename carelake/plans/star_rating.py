"""Inspection stars: every facility's citations weighed by harm and age, and ranked within its state."""

from __future__ import annotations

from fractions import Fraction
from math import lcm

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.plans.inspections import citation_arrivals

POINTS = {"D": 4, "E": 8, "F": 16, "G": 20, "H": 35, "I": 45, "J": 50, "K": 100, "L": 150}
"""Points of a citation by its scope and severity; other letters have none."""

CYCLE_WEIGHTS = {1: Fraction(1, 2), 2: Fraction(1, 3), 3: Fraction(1, 6)}
"""Weight of each inspection cycle, the latest first; other cycles don't count."""

STAR_LIMITS = {5: Fraction(3, 30), 4: Fraction(10, 30), 3: Fraction(17, 30), 2: Fraction(24, 30)}
"""Stars for a facility of whose state less than this share has a lower score; one star beyond the last."""


def _looked_up(column: str, values: dict) -> F.Column:
    """The whole number that ``values`` gives for a column's value, else 0."""
    found = F.lit(0).cast("long")
    for key, value in values.items():
        found = F.when(F.col(column) == F.lit(key), F.lit(int(value)).cast("long")).otherwise(found)
    return found


def inspection_star_rating(
    providers: DataFrame,
    citations: DataFrame,
    points: dict[str, int] = POINTS,
    weights: dict[int, Fraction] = CYCLE_WEIGHTS,
    limits: dict[int, Fraction] = STAR_LIMITS,
) -> DataFrame:
    """``(ccn, state, score, stars)`` per facility; a lower score is better.

    The score adds up the points of all citations, each times its cycle's weight; copies sent again count once. Scores and
    shares are compared as whole numbers, so equal scores in a state always get equal stars. Facilities are
    ranked through the counts of each state's different scores, so that no state's facilities are sorted in one task.
    """
    unit = lcm(*[w.denominator for w in weights.values()])
    part = _looked_up("scope_severity", points) * _looked_up("inspection_cycle", {c: w * unit for c, w in weights.items()})
    scores = citation_arrivals(citations).groupBy("ccn").agg(F.sum(part).alias("parts"))
    rated = providers.groupBy("ccn").agg(F.min("state").alias("state")).join(scores, "ccn", "left").fillna(0, ["parts"])

    state = Window.partitionBy("state")
    lower = F.coalesce(F.sum("n").over(state.orderBy("parts").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = rated.groupBy("state", "parts").agg(F.count("*").alias("n")).withColumns({"lower": lower, "all": F.sum("n").over(state)})
    stars = F.lit(1)
    for star, limit in sorted(limits.items()):
        stars = F.when(F.col("lower") * limit.denominator < F.col("all") * limit.numerator, F.lit(star)).otherwise(stars)
    levels = levels.select(F.col("state").alias("of"), F.col("parts").alias("level"), stars.alias("stars"))
    same = rated["state"].eqNullSafe(levels["of"]) & (rated["parts"] == levels["level"])
    return rated.join(levels, same).select("ccn", "state", (F.col("parts") / F.lit(unit)).alias("score"), "stars")
