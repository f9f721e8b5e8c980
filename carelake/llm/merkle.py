"""A Merkle manifest of a table: one root digest for all rows, and for every row the proof that it belongs there.

The rows of each group form a tree of their own, ordered by id, in which every three neighbouring nodes become
one; the groups' roots form a last tree in the same way. All digests are SHA-256.

A proof is the list of siblings on the way up. Instead of walking every row up level by level, nodes hold the
siblings towards an ancestor, and joins of the nodes with themselves double the distance to it. The rows follow
with one join for each doubling, so their number grows with the logarithm of the trees' height. The nodes
that many rows join are few by then, so Spark broadcasts them once they are small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from carelake.llm.tables import stored

WIDTH = 3
NO_STEPS = "cast(array() as array<struct<left: binary, right: binary>>)"


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 (hex) of a row's values, each as its length in UTF-8 bytes, a colon and its text; null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: str | Column, path: str | Column) -> Column:
    """The root (hex) that follows from a row's digest (hex) and the siblings on its path."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda digest, step: F.sha2(F.concat(_hex(step.left), digest, _hex(step.right)), 256))


def path_digest(path: str | Column) -> Column:
    """SHA-256 (hex) of all siblings of a path in order, as hex text."""
    return F.sha2(F.array_join(F.transform(path, lambda step: _hex(F.concat(step.left, step.right))), ""), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``(tree, n, place, digest, row)``: each row's place among the ``n`` of its tree, by ``id`` and digest.

    Ranges are sorted one per task; a row's place is its place in the range plus the rows in the ranges before.
    """
    order = ["tree", "id", "digest"]
    ranges = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    ranges = stored(ranges.select("tree", "digest", "row", "at", F.shiftright("at", 33).alias("part")), "merkle-order")
    parts = ranges.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part")) - F.col("size")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    return ranges.join(parts, ["tree", "part"]).select("tree", "n", (F.col("at") + F.col("shift")).alias("place"), "digest", "row")


def _steps(groups: DataFrame, level: int) -> DataFrame:
    """Every member of the groups on a level, with its siblings to the left and right as its path."""
    digests = [F.coalesce(F.get("members", F.lit(i)).digest, F.lit(b"")) for i in range(WIDTH)]
    left = F.concat(*[F.when(F.col("pos") > i, d).otherwise(F.lit(b"")) for i, d in enumerate(digests)])
    right = F.concat(*[F.when(F.col("pos") < i, d).otherwise(F.lit(b"")) for i, d in enumerate(digests)])
    rows = groups.select("tree", "members", F.posexplode("members").alias("pos", "member"))
    path = F.array(F.struct(left.alias("left"), right.alias("right")))
    return rows.select("tree", F.lit(level).alias("level"), path.alias("path"), "member.*").drop("digest")


def _lengthen(nodes: DataFrame, above: DataFrame, distance: int) -> DataFrame:
    """Append to each node's path that of its ancestor ``distance`` levels up, if it has one with a path."""
    ahead = above.select(
        F.col("tree").alias("ahead_tree"), F.col("level").alias("ahead_level"), F.col("place").alias("ahead_place"), F.col("path").alias("ahead_path")
    )
    meets = (
        (F.col("tree") == F.col("ahead_tree"))
        & (F.col("level") + F.lit(distance) == F.col("ahead_level"))
        & (F.expr(f"place div {WIDTH**distance}L") == F.col("ahead_place"))
    )
    path = F.concat("path", F.coalesce("ahead_path", F.expr(NO_STEPS)))
    return nodes.join(ahead, meets, "left").select(*[path.alias(c) if c == "path" else F.col(c) for c in nodes.columns])


def _climb(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the trees over ``(tree, id, digest, row)``.

    Returns ``(tree, row, path)`` for every leaf, and ``(tree, digest)`` for every tree's root.
    """
    nodes = stored(_numbered(leaves), "merkle-leaves")
    most = nodes.agg(F.max("n")).first()[0] or 0
    roots = nodes.where("n = 1").select("tree", "digest")
    lowest = nodes.where("n = 1").select("tree", F.lit(0).alias("level"), F.expr(NO_STEPS).alias("path"), "place", "row")
    steps, height = [], 0
    while most > 1:
        member = F.struct(*[c for c in ("place", "digest", "row") if c in nodes.columns])
        groups = nodes.where("n > 1").groupBy("tree", "n", F.expr(f"place div {WIDTH}").alias("above"))
        groups = stored(groups.agg(F.sort_array(F.collect_list(member)).alias("members")), "merkle-level")
        steps.append(_steps(groups, height))
        digest = F.sha2(F.array_join(F.transform("members", lambda m: _hex(m.digest)), ""), 256)
        nodes = groups.select("tree", F.expr(f"(n + {WIDTH - 1}) div {WIDTH}").alias("n"), F.col("above").alias("place"), F.unhex(digest).alias("digest"))
        roots = roots.unionByName(nodes.where("n = 1").select("tree", "digest"))
        most, height = -(-most // WIDTH), height + 1

    if steps:
        lowest = lowest.unionByName(steps[0])
    above = reduce(DataFrame.unionByName, steps[1:]) if height > 1 else None
    distance = 1
    while distance < height:
        level = F.col("level") % (2 * distance)
        lowest = _lengthen(lowest, above.where(F.col("level") == distance), distance)
        if 2 * distance < height:
            above = stored(_lengthen(above.where(level == 0), above.where(level == distance), distance), "merkle-paths")
        distance *= 2
    return lowest.select("tree", "row", "path"), roots


def prove(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """The manifest: every column of ``rows`` plus ``subroot``, ``root`` (hex) and ``path``.

    ``leaf`` names the column with the rows' digests (hex, from ``row_digest``), ``group`` the text column
    whose values get a tree each (null is a group of its own and comes first), and ``order`` the id that orders a tree.
    ``path`` lists the siblings ``(left, right)`` of every level, first those in the row's own tree and then
    those of its group's root. Rows with a null id come first, rows with equal ids are ordered by their digests,
    and equal rows each get a leaf. Columns of ``rows`` called like the new ones are replaced. An empty table has no root
    and gives no rows. All columns must be of types that can be ordered.
    """
    rows = rows.drop("subroot", "root", "path")
    tree = F.coalesce(F.concat(F.lit("+"), group), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("id"), F.unhex(leaf).alias("digest"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    proven, roots = _climb(stored(leaves, "merkle-rows"))
    tops, root = _climb(roots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest", F.struct(F.col("tree").alias("group"), "digest").alias("row")))
    tops = tops.select(F.col("row.group").alias("tree"), _hex(F.col("row.digest")).alias("subroot"), F.col("path").alias("rest"))
    top = root.first()
    root_digest = F.lit(top.digest.hex() if top else None).cast("string")
    return proven.join(tops, "tree").select("row.*", "subroot", root_digest.alias("root"), F.concat("path", "rest").alias("path"))


def verify(manifest: DataFrame, order: str, leaf: str, received: str) -> DataFrame:
    """Check rows against a manifest from ``prove``.

    ``received`` names the digest column of the rows as they are now. Returns the id, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (a digest of the proof), ``folded_root``, which follows from the received row and the proof,
    and ``verified``: whether that is the root.
    """
    folded = manifest.withColumn("folded_root", fold(received, "path")).withColumn("proof_sha256", path_digest("path"))
    return folded.select(order, F.col(leaf).alias("leaf"), "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
