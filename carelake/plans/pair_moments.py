"""Statistics over ccn-matched row pairs without forming the pairs.

Joining a performance table (values ``y``) and a facility table (values ``x``) on the
certification number yields ``n_y * n_x`` pairs for an id with ``n_y`` and ``n_x`` rows, so one
id holding a large share of both tables would blow the join up quadratically. The pairs of one
id form a block whose moments factor:

* size ``n_y * n_x``, means equal to the two sides' means,
* ``M2_x = n_y * M2_x(side)``, ``M2_y = n_x * M2_y(side)``, and a co-moment of zero (every x
  meets every y of the block, so the centred products cancel).

Each side is reduced to one row per id (and group) by partial aggregation, only those rows are
joined, and the blocks are combined around the group means (the parallel form of Welford's
update): ``M2 = sum(M2_b + n_b (mean_b - mean)^2)`` and ``C = sum(n_b (mx_b - mx)(my_b - my))``.
A measure is constant exactly when its minimum equals its maximum, which gives NULL correlations
for constant and single-pair groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.session import shared_dir


def facility_moments(df: DataFrame, value: str, keys: list[str], flags: dict[str, Column], tag: str) -> DataFrame:
    """One row per facility id (and ``keys``) with the moments of its values, named with ``tag``."""
    v = F.col(value).cast("double")
    return df.where(F.col(value).isNotNull() & F.col("ccn").isNotNull()).groupBy(
        F.col("ccn").cast("string").alias("ccn"), *keys
    ).agg(
        F.count(F.lit(1)).alias(f"n{tag}"),
        F.avg(v).alias(f"m{tag}"),
        (F.var_pop(v) * F.count(F.lit(1))).alias(f"q{tag}"),
        F.min(v).alias(f"{tag}lo"),
        F.max(v).alias(f"{tag}hi"),
        *[F.count_if(cond).alias(f"{tag}_{name}") for name, cond in flags.items()],
    )


def pair_stats(
    ys: DataFrame,
    xs: DataFrame,
    y: str,
    x: str,
    group: list[str],
    y_flags: dict[str, Column] | None = None,
    x_flags: dict[str, Column] | None = None,
) -> DataFrame:
    """Per group (columns of ``ys``): pairs, means, ``m2x``, ``m2y``, ``cxy``, minima and maxima.

    For every flag pair ``(a, b)`` of row conditions on ``ys`` and ``xs`` the output also counts
    the pairs where both hold, as ``a__b``. Without ``group`` the result is one row.
    """
    y_flags = y_flags or {}
    x_flags = x_flags or {}
    keys = group if group else ["_all"]
    left = facility_moments(ys, y, group, y_flags, "y")
    right = facility_moments(xs, x, [], x_flags, "x")
    blocks = left.join(right, "ccn")
    if not group:
        blocks = blocks.withColumn("_all", F.lit(0))
    nb = F.col("ny") * F.col("nx")
    blocks = blocks.select(
        *keys,
        nb.alias("nb"),
        F.col("mx"),
        F.col("my"),
        (F.col("ny") * F.col("qx")).alias("qx"),
        (F.col("nx") * F.col("qy")).alias("qy"),
        "xlo",
        "xhi",
        "ylo",
        "yhi",
        *[(F.col(f"y_{a}") * F.col(f"x_{b}")).alias(f"{a}__{b}") for a in y_flags for b in x_flags],
    )
    # The blocks (one row per facility id and group) feed two aggregations; checkpointing them
    # to the shared folder scans each source table once and cuts the lineage.
    shared_dir(blocks.sparkSession)
    blocks = blocks.checkpoint(eager=True)
    total_aggs = [
        F.coalesce(F.sum("nb"), F.lit(0)).alias("pairs"),
        (F.sum(F.col("nb") * F.col("mx")) / F.sum("nb")).alias("mean_x"),
        (F.sum(F.col("nb") * F.col("my")) / F.sum("nb")).alias("mean_y"),
        F.min("xlo").alias("x_min"),
        F.max("xhi").alias("x_max"),
        F.min("ylo").alias("y_min"),
        F.max("yhi").alias("y_max"),
        *[F.coalesce(F.sum(f"{a}__{b}"), F.lit(0)).alias(f"{a}__{b}") for a in y_flags for b in x_flags],
    ]
    centred_aggs = [
        F.sum(F.col("qx") + F.col("nb") * (F.col("mx") - F.col("mean_x")) ** 2).alias("m2x"),
        F.sum(F.col("qy") + F.col("nb") * (F.col("my") - F.col("mean_y")) ** 2).alias("m2y"),
        F.sum(F.col("nb") * (F.col("mx") - F.col("mean_x")) * (F.col("my") - F.col("mean_y"))).alias("cxy"),
    ]
    if group:
        totals = blocks.groupBy(*keys).agg(*total_aggs)
        # One row per group: small, joined back to the blocks on the group keys.
        centred = blocks.join(totals.select(*keys, "mean_x", "mean_y"), keys).groupBy(*keys).agg(*centred_aggs)
        return totals.join(centred, keys)
    # Without groups both aggregates are single rows, also when there are no pairs at all.
    totals = blocks.agg(*total_aggs).withColumn("_all", F.lit(0))
    centred = blocks.join(totals.select("_all", "mean_x", "mean_y"), "_all").agg(*centred_aggs).withColumn("_all", F.lit(0))
    return totals.join(centred, "_all").drop("_all")


def _varies() -> Column:
    return (
        (F.col("pairs") >= F.lit(2))
        & (F.col("x_min") != F.col("x_max"))
        & (F.col("y_min") != F.col("y_max"))
        & (F.col("m2x") > F.lit(0.0))
        & (F.col("m2y") > F.lit(0.0))
    )


def pearson_of_pairs() -> Column:
    """Population correlation of the pairs; NULL for fewer than two pairs or a constant measure."""
    return F.when(_varies(), F.col("cxy") / F.sqrt(F.col("m2x") * F.col("m2y")))


def slope_of_pairs() -> Column:
    """Least-squares slope of y on x; NULL for fewer than two pairs or a constant x."""
    ok = (F.col("pairs") >= F.lit(2)) & (F.col("x_min") != F.col("x_max")) & (F.col("m2x") > F.lit(0.0))
    return F.when(ok, F.col("cxy") / F.col("m2x"))
