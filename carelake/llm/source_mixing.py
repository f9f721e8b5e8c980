"""Mix document sources to target weights by Poisson replication.

Every source gets a target share of the mixed corpus. A source's repetition rate is the size it should
have divided by the size it has, and each of its documents is repeated a Poisson number of times with
that mean: 0 drops it from this epoch, 2 shows it twice. The Poisson number comes from inverting the
distribution at a uniform value hashed from the document id and a seed, so a rerun, or a task repeated
after a lost executor, makes the same corpus. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from carelake.llm.tables import stored

# Largest mean of one Poisson draw. Higher rates are the sum of several independent draws.
MAX_MEAN = 1_000.0


def temperature_weights(docs: DataFrame, source: str = "source", text: str = "text", power: float = 0.5) -> DataFrame:
    """``(source, weight)``: each source's bytes to a power below 1, so that small sources gain share."""
    return docs.groupBy(F.col(source).alias("source")).agg(
        F.pow(F.sum(F.coalesce(F.octet_length(text), F.lit(0))).cast("double"), F.lit(power)).alias("weight")
    )


def poisson_table(rate: Column) -> Column:
    """Cumulative Poisson probabilities for 0, 1, 2, ... until less than 1e-16 is left above."""
    # The largest count needed lies below rate + 9 * sqrt(rate) + 20 for that tail.
    last = F.ceil(rate + 9 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.negate(rate).alias("log_p"), F.exp(F.negate(rate)).alias("sum"), F.array(F.exp(F.negate(rate))).alias("table"))

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.ln(rate) - F.ln(k.cast("double"))
        total = state["sum"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("sum"), F.concat(state["table"], F.array(total)).alias("table"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["table"])


def uniform(*key: Column | str, seed: int) -> Column:
    """A value in (0, 1) fixed by the key and the seed."""
    return (F.shiftrightunsigned(F.xxhash64(*key, F.lit(seed)), 11).cast("double") + 0.5) / F.lit(float(2**53))


def repetition_rates(docs: DataFrame, weights: DataFrame, source: str = "source", text: str = "text", epochs: float = 1.0) -> DataFrame:
    """One row per source: ``source, size, weight, rate``.

    ``rate`` is the mean number of copies per document that gives the source its weight in a corpus of
    ``epochs`` times the present bytes. A source without a weight, or with one that is null or not
    positive, has rate 0. Null is a source like any other. Repeated weight rows add up.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)).cast("long")).alias("size"))
    wanted = weights.where("weight > 0").groupBy(F.col("source").alias("wanted")).agg(F.sum("weight").cast("double").alias("weight"))
    # Only sources that hold text count, so the shares of the rest still add up to one.
    joined = sizes.join(wanted, F.col("source").eqNullSafe(F.col("wanted")), "left").select(
        "source", "size", F.when(F.col("size") > 0, F.coalesce("weight", F.lit(0.0))).otherwise(0.0).alias("weight")
    )
    # One small row per source, written once. Its known size lets the planner send it to the documents, which
    # then stay where they are, so that a source with most of the rows is no heavier for any task.
    joined = stored(joined, "source-sizes")
    total = joined.agg(F.sum("size").alias("s"), F.sum("weight").alias("w")).first()
    if not total.s or not total.w:
        return joined.withColumn("rate", F.lit(0.0))
    share = F.col("weight") / F.lit(float(total.w))
    rate = F.when(F.col("size") > 0, share * F.lit(float(epochs * total.s)) / F.col("size")).otherwise(0.0)
    return joined.withColumn("rate", rate)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    epochs: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """The documents, each repeated by its source's Poisson rate, in a random global order.

    ``weights`` is ``(source, weight)``; see :func:`repetition_rates` for gaps in it. All columns of
    ``docs`` are kept as they are, whatever their names. Rows with the same id (repeats, or null ids)
    also draw by their text, so different texts draw apart and equal rows draw alike. An empty table
    stays empty.

    The order is random within and between output partitions: rows are dealt by a hash of id and copy
    number and sorted by it, so one large source spreads evenly over all tasks.
    """
    rates = repetition_rates(docs, weights, source, text, epochs).where("rate > 0")
    draws = F.greatest(F.ceil(F.col("rate") / F.lit(MAX_MEAN)).cast("int"), F.lit(1))
    rates = rates.select(F.col("source").alias("s"), draws.alias("draws"), poisson_table(F.col("rate") / draws).alias("table"))
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    key = F.xxhash64(doc_id, text).alias("key")
    drawn = docs.select(columns, F.col(source).alias("source"), key).join(rates, F.col("source").eqNullSafe(F.col("s")))
    # Every draw becomes a row of its own, so that a document with very many copies needs no long list of them.
    drawn = drawn.select("doc", "key", "table", F.explode(F.sequence(F.lit(1), F.col("draws"))).alias("draw"))
    u = F.when(F.col("draw") == 1, uniform("key", seed=seed)).otherwise(uniform("key", "draw", seed=seed))
    copies = F.size(F.filter("table", lambda p: p < u))
    rows = drawn.select("doc", "key", "draw", copies.alias("copies")).where("copies > 0")
    rows = rows.select("doc", "key", "draw", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    place = F.xxhash64("key", "draw", "copy", F.lit(seed + 1))
    return rows.select("doc", place.alias("place")).repartition("place").sortWithinPartitions("place").select("doc.*")
