"""Near-duplicate documents: MinHash signatures joined by Hamming distance, confirmed on full shingle sets.

Every document becomes a signature of 35 small MinHash symbols; the share of equal symbols estimates the
similarity of two shingle sets. The signature is cut into 7 chunks of 5 symbols. If two signatures differ
in at most 13 symbols, one chunk holds at most one difference (pigeonhole), so the chunk's five keys with
one symbol left out have one in common. An equi-join on those keys therefore finds every pair within the
distance; pairs that lie beyond it are still found unless all seven chunks hold two differences: about 3
in a million pairs of similarity 0.85 are missed, and about 9 in 100,000 of similarity 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from carelake.llm import text as tx
from carelake.llm.tables import components, stored

CHUNKS, SYMBOLS = 7, 5
_FACTORS = np.random.Generator(np.random.PCG64(35)).integers(1, 2**63, CHUNKS * SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16-bit MinHash symbols of a non-empty shingle set."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096]
        np.minimum(least, (part[None, :] * _FACTORS[:, None]).min(axis=1), out=least)
    return (tx.mix(least) >> np.uint64(48)).astype(np.uint64)


def chunk_keys(symbols: np.ndarray) -> np.ndarray:
    """For every chunk, its keys with each symbol left out in turn: the one allowed error."""
    chunks = symbols.reshape(CHUNKS, SYMBOLS)
    keys = []
    for out in range(SYMBOLS):
        total = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(SYMBOLS) + np.uint64(out + 1)
        for k in range(SYMBOLS):
            if k != out:
                total = tx.mix(total * np.uint64(0x9E3779B97F4A7C15) + chunks[:, k])
        keys.append(total)
    return np.concatenate(keys).view(np.int64)


def _shingles(value: bytes | None, words: int) -> np.ndarray:
    data = tx.as_bytes(value, lower=True)
    return tx.shingles(tx.span_hashes(data, *tx.word_bounds(data)), words)


def sketch(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """Per document: ``doc_id, n_shingles``, a digest of the shingle set and its chunk keys (null if empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for value in batch["text"]:
                found = _shingles(value.as_py(), words)
                sizes.append(len(found))
                digests.append(f"{int(found.sum()):x}.{int(tx.mix(found ^ np.uint64(97)).sum()):x}" if len(found) else None)
                keys.append(chunk_keys(signature(found)) if len(found) else None)
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.string()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "keys"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, digest string, keys array<long>")


def shingle_sets(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """Per document: ``doc_id`` and the full shingle set as sorted 64-bit hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_shingles(value.as_py(), words).view(np.int64) for value in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets share at least ``percent`` of their union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", shared.alias("shared"), (F.size("x") + F.size("y")).alias("sum"))
    return both.where(F.lit(100) * F.col("shared") >= F.lit(percent) * (F.col("sum") - F.col("shared"))).select("a", "b")


def _similar_sizes(n: Column | str, m: Column | str, percent: int) -> Column:
    """Sets further apart in size than this cannot reach the similarity."""
    return F.lit(100) * F.least(n, m) >= F.lit(percent) * F.greatest(n, m)


def _can_reach(common: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of n and m shingles that share at most ``common`` can reach the similarity."""
    return F.lit(100) * common >= F.lit(percent) * (n + m - common)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 85) -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of distinct ``words``-word shingles, A-Z lower-cased, share at
    least ``percent`` % of their union. ``component_id`` is the smallest id reachable and ``kept`` marks that
    document. A shorter text is one shingle; a null text, or one without words, has none and links with
    nothing. Ids are unique longs; rows with a null id come back unlinked and kept.

    The steps keep large groups of copies linear:

    1. Documents with equal sets are one from here on.
    2. A document can only have links if enough of its shingles occur in other candidates of the key
       join. Documents with too many shingles of their own are settled.
    3. In every bucket of the key join, each document is compared with one other only, the one with
       the fewest shingles of its own: among edited copies of a text, the one most like all others.
    4. In buckets that still hold several components, the documents outside the bucket's largest
       component are compared with all others of the bucket that they can still reach by those counts.
    """
    sketches = stored(sketch(docs, doc_id, text, words), "sketches")
    filled = sketches.where("digest is not null and doc_id is not null")
    unique = filled.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("rep"), F.first("keys").alias("keys"))
    unique = stored(unique.select("rep", "n_shingles", "keys", "digest"), "unique-sets")

    keys = unique.select("rep", F.col("n_shingles").alias("n"), F.explode("keys").alias("key"))
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    buckets = stored(keys.join(shared, "key").select("key", "rep", "n"), "buckets")

    wanted = buckets.select("rep").distinct()
    sets = docs.join(wanted, docs[doc_id] == wanted["rep"], "left_semi")
    sets = stored(shingle_sets(sets, doc_id, text, words), "shingle-sets")

    # Shingles that at least two candidates hold, counted per candidate.
    held = sets.select("doc_id", F.explode("shingles").alias("s"))
    own = held.groupBy("s").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")).where("n = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    sizes = sets.select("doc_id", F.size("shingles").alias("n"))
    # A document shares at most ``common`` shingles with any other.
    common = (F.col("n") - F.coalesce("own", F.lit(0))).alias("common")
    open_ = sizes.join(own, "doc_id", "left").select(F.col("doc_id").alias("rep"), "n", common)
    open_ = open_.where(F.lit(100) * F.col("common") >= F.lit(percent) * F.col("n")).select("rep", "common").distinct()
    buckets = stored(buckets.join(open_, "rep"), "open-buckets")

    near = _similar_sizes("n", "m", percent)
    first = buckets.groupBy("key").agg(F.min(F.struct((F.col("n") - F.col("common")).alias("own"), "rep", "n")).alias("low"))
    first = buckets.join(first, "key").select(F.least("low.rep", "rep").alias("a"), F.greatest("low.rep", "rep").alias("b"), "n", F.col("low.n").alias("m"))
    links = stored(_confirmed(first.where((F.col("a") < F.col("b")) & near).select("a", "b").distinct(), sets, percent), "confirmed")

    group = components(links).withColumnRenamed("id", "rep")
    placed = buckets.join(group, "rep", "left").select("key", "rep", "n", "common", F.coalesce("component_id", "rep").alias("c"))
    parts = placed.groupBy("key", "c").agg(F.count("*").alias("count"), F.min("n").alias("least"))
    largest = parts.groupBy("key").agg(F.max(F.struct("count", "c")).alias("top"), F.count("*").alias("parts"), F.min("least").alias("least"))
    largest = largest.where("parts > 1").select("key", F.col("top.c").alias("top"), "least")
    # Too many shingles of its own rule a document out against everything of the bucket's sizes.
    split = placed.join(largest, "key").where(_can_reach(F.col("common"), F.col("n"), F.greatest("least", F.col("n") * percent / 100), percent))
    split = stored(split.join(unique.select("rep", "keys"), "rep"), "split-buckets")
    outside = split.where("c <> top").select("key", F.col("rep").alias("a"), "n", F.col("c").alias("ca"), F.col("common").alias("x"), F.col("keys").alias("kx"))
    others = split.select("key", F.col("rep").alias("b"), F.col("n").alias("m"), F.col("c").alias("cb"), "top", F.col("common").alias("y"), F.col("keys").alias("ky"))
    reach = near & _can_reach(F.least("x", "y"), F.col("n"), F.col("m"), percent)
    reach &= (F.col("ca") != F.col("cb")) & ((F.col("a") < F.col("b")) | (F.col("cb") == F.col("top")))
    # Of the buckets that two documents share, only the first reports them.
    rest = outside.join(others, "key").where(reach & (F.array_min(F.array_intersect("kx", "ky")) == F.col("key")))
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = _confirmed(rest, sets, percent)

    group = components(links.unionByName(more)).withColumnRenamed("id", "rep")
    of_set = unique.join(group, "rep", "left").select("digest", F.col("n_shingles").alias("n"), F.coalesce("component_id", "rep").alias("component_id"))
    result = sketches.join(of_set, (sketches["digest"] == of_set["digest"]) & (sketches["n_shingles"] == of_set["n"]) & sketches["doc_id"].isNotNull(), "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 85) -> DataFrame:
    """The documents without those that :func:`near_duplicates` does not keep; columns unchanged."""
    gone = near_duplicates(docs, doc_id, text, words, percent).where("not kept").select(F.col("doc_id").alias("gone"))
    return docs.join(gone, docs[doc_id] == gone["gone"], "left_anti")
