"""Near-duplicate embeddings by randomly rotated binary codes with stored correction factors.

After one random rotation shared by all, a unit vector o is stored also as its signs o', a unit vector
itself, and the factor <o, o'>. For another vector q, <o', q> / <o, o'> estimates <o, q> without bias, and

    |<o, q> - <o, o'> <o', q>|  <=  sqrt(1 - <o, o'>^2) * sqrt(1 - <o', q>^2)

always holds. Pairs whose upper bound lies below the threshold are settled by the codes; only the others
are computed again from the vectors in double precision. So no link is lost, and none is reported wrongly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from carelake.llm.tables import components, stored

BLOCK = 2048


def rotation(size: int, seed: int = 7) -> np.ndarray:
    """A random rotation of the space, the same for the same seed."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotated vectors, their packed sign codes and their correction factors."""
    turned = unit @ turn.T
    return turned, np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(unit.shape[1])


def upper_bounds(codes: np.ndarray, factors: np.ndarray, turned: np.ndarray) -> np.ndarray:
    """An upper bound of the inner product of every coded vector with every rotated vector."""
    size = turned.shape[1]
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
    seen = np.clip(signs @ turned.astype(np.float32).T, -1, 1)
    factor = factors.astype(np.float32)[:, None]
    # The small term covers rounding in single precision.
    return factor * seen + np.sqrt(np.maximum(0, 1 - factor**2)) * np.sqrt(1 - seen**2) + np.float32(1e-4)


def _compare(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links within a pair of blocks: per vector their number, and the smallest id reachable here."""
    first, second = group["i"].iat[0], group["j"].iat[0]
    group = group.sort_values("vec_id", ignore_index=True)
    sizes = group["vector"].map(len)
    linked = []
    for size in sizes.unique():
        linked.append(_compare_size(group[sizes == size], first == second, first, int(size), threshold))
    return pd.concat(linked, ignore_index=True)


def _compare_size(group: pd.DataFrame, within: bool, first: int, size: int, threshold: float) -> pd.DataFrame:
    vectors = np.array(group["vector"].tolist(), np.float64).reshape(len(group), size)
    unit = vectors / np.linalg.norm(vectors / np.abs(vectors).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(vectors).max(axis=1, keepdims=True)
    turned, codes, factors = encode(unit, rotation(size))
    ids, copies = group["vec_id"].to_numpy(), group["copies"].to_numpy()
    here = np.flatnonzero(group["block"].to_numpy() == first)
    there = here if within else np.flatnonzero(group["block"].to_numpy() != first)
    links, root = np.zeros(len(group), np.int64), np.arange(len(group))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for start in range(0, len(here), 256):
        rows = here[start : start + 256]
        a, b = np.nonzero(upper_bounds(codes[rows], factors[rows], turned[there]) >= threshold)
        a, b = rows[a], there[b]
        if within:
            a, b = a[a < b], b[a < b]
        for cut in range(0, len(a), 1 << 16):
            x, y = a[cut : cut + (1 << 16)], b[cut : cut + (1 << 16)]
            near = np.einsum("ij,ij->i", unit[x], unit[y]) >= threshold
            x, y = x[near], y[near]
            np.add.at(links, x, copies[y])
            np.add.at(links, y, copies[x])
            for u, v in zip(x.tolist(), y.tolist()):
                u, v = find(u), find(v)
                root[max(u, v)] = min(u, v)
    found = np.flatnonzero(links)
    return pd.DataFrame({"vec_id": ids[found], "links": links[found], "root": [ids[find(x)] for x in found.tolist()]})


def link_embeddings(
    embeddings: DataFrame, threshold: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", block: int = BLOCK
) -> DataFrame:
    """Per vector: ``vec_id, n_links, component_id, kept``.

    Vectors of one label are linked when their cosine is at least ``threshold``. ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest id reachable, and ``kept`` marks the
    vector that stands for its component. A null label, a null, empty or zero vector, one with null or
    non-finite parts, and vectors of different lengths link with nothing. Ids are unique; a row with a null
    id comes back unlinked.

    Equal vectors are joined into one first. The vectors of a label are then dealt into blocks of about
    ``block``, and every pair of blocks is one small task, so a large label spreads over all executors and
    no task grows with the data. Tasks report sums per vector, never pairs.
    """
    rows = embeddings.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)
    # Adding zero turns -0.0 into 0.0, so equal vectors have equal keys.
    good = rows.where(usable).withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
    unique = stored(good.groupBy("label", "vector").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vectors")

    blocks = unique.groupBy("label").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = unique.join(blocks, "label").withColumn("block", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = dealt.select("label", F.col("rep").alias("vec_id"), "vector", "copies", "block", other)
    pairs = pairs.select("*", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).drop("other")
    found = pairs.groupBy("label", "i", "j").applyInPandas(lambda g: _compare(g, threshold), "vec_id long, links long, root long")
    found = stored(found, "vector-links")

    links = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "rep")
    groups = components(found, "vec_id", "root").withColumnRenamed("id", "rep")
    reps = unique.join(links, "rep", "left").join(groups, "rep", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component_id", "rep").alias("component_id")
    )
    linked = good.join(reps, ["label", "vector"]).select("vec_id", "links", "component_id")
    result = rows.select("vec_id").join(linked, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
