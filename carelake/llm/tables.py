"""Intermediate tables in the shared folder, and connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from carelake.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to the shared work folder and read it back.

    This cuts the lineage at a table every executor can read, so a lost executor costs only its own
    unfinished tasks.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of undirected links between long ids.

    Returns ``(id, component_id)`` for every id that has a link to another id; the component id is the
    smallest id reachable. Links that are null on a side, or join an id with itself, are ignored; no
    links give no rows. Alternating star contraction keeps every step linear in the number of links,
    also when one id has very many.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = stored(edges.where("u <> v and v is not null").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = stored(small.select("e.*").where("u <> v").distinct(), "links")
