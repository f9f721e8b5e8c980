"""Remove passages that an earlier document already holds: every byte of a repeated 50-byte string.

Comparing all strings of 50 bytes would shuffle the corpus fifty times over. Instead every such string
names an anchor, the 20 bytes in it with the lowest hash. Equal strings have equal anchors, and
neighbouring strings mostly share theirs, so a text becomes one row per run of strings with the same
anchor, about one for 16 bytes:

1. Runs are grouped by anchor. A run whose bytes also stand in a document with a smaller id is removed
   whole; an anchor found in one document only is settled.
2. What is left are the edges of shared passages, where texts begin to differ. Only there are single
   strings compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from carelake.llm import text as tx
from carelake.llm.tables import stored

LENGTH = 50
ANCHOR = 20
_ZERO = np.zeros(0, np.int64)


def anchor_runs(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: anchor hash, hash of all bytes of the run, first string, end string."""
    if len(data) < length:
        return _ZERO, _ZERO, _ZERO, _ZERO
    up, down = tx.powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(tx._BYTE_VALUES[data] * up[:-1], out=sums[1:])
    grams = tx.mix((sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(data) - ANCHOR + 1])
    # The place in the low half makes the leftmost of equal hashes the lowest.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, covered = length - ANCHOR + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    end = np.append(first[1:], len(least))
    anchors = grams[(least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return anchors.view(np.int64), tx.span_hashes(data, first, end + (length - 1)).view(np.int64), first, end


def _runs(docs: DataFrame, length: int) -> DataFrame:
    """``(anchor, bytes, doc_id, first, size)`` per run.

    Where a few megabytes of documents hold the same run more than once, only the smallest document's stands for
    it; the others are known to be removed and carry a negative size and an anchor of their own. So even a
    line found in every document reaches the shuffle once for each such portion under its anchor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in tx.portions(whole)):
            ids = batch["doc_id"].to_numpy()
            found = [anchor_runs(tx.as_bytes(value.as_py()), length) for value in batch["text"]]
            if not found:
                continue
            anchors, spans, first, end = (np.concatenate(part) for part in zip(*found))
            doc = np.repeat(ids, [len(f[0]) for f in found])
            size = end - first
            order = np.argsort(anchors ^ spans, kind="stable")
            key = (anchors ^ spans)[order]
            starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else _ZERO
            if len(key):
                least = np.repeat(np.minimum.reduceat(doc[order], starts), np.diff(np.append(starts, len(key))))
                later = order[doc[order] > least]
                size[later] *= -1
                anchors[later] = tx.mix((doc[later] * 1_000_003 + first[later]).view(np.uint64)).view(np.int64)
            for cut in range(0, len(anchors), 1 << 18):
                part = slice(cut, cut + (1 << 18))
                columns = anchors[part], (spans[part] & 0x7FFFFFFF).astype(np.int32), doc[part], (first[part] << 8) | (size[part] & 0xFF)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "bytes", "doc_id", "place"])

    return docs.mapInArrow(run, "anchor long, bytes int, doc_id long, place long")


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, places)``: for every document with repeated strings, which strings are repeated.

    ``docs`` is ``(doc_id long, text binary)``. A place holds the first string of a run in its upper bits and,
    in the lower 32, one bit for every repeated string of the run.
    """
    runs = _runs(docs.where("doc_id is not null and length(text) >= %d" % length), length).repartition("anchor")
    same, group = Window.partitionBy("anchor", "bytes"), Window.partitionBy("anchor")
    runs = runs.withColumn("earliest", F.min("doc_id").over(same)).withColumn("low", F.min("doc_id").over(group)).withColumn("high", F.max("doc_id").over(group))
    size = F.col("place").bitwiseAND(F.lit(0xFF))
    known = size >= 128
    first, size = F.shiftright("place", 8), F.when(known, 256 - size).otherwise(size).cast("int")
    whole = known | (F.col("doc_id") > F.col("earliest"))
    # A run that the smallest document of its anchor holds has no earlier match.
    open_ = ~whole & (F.col("doc_id") > F.col("low"))
    mixed = F.col("low") < F.col("high")
    kept = runs.where(known | mixed).select("anchor", "doc_id", first.alias("first"), size.alias("size"), whole.alias("whole"), open_.alias("open"))
    kept = stored(kept, "repeated-runs")
    all_bits = F.expr("shiftleft(1L, size) - 1")
    settled = kept.where("whole").select("doc_id", "first", all_bits.alias("bits"))

    # Runs that may share some strings with an earlier document, and the runs they may share them with.
    edges = kept.where("not whole").withColumn("any", F.max("open").over(group)).where("any").select("anchor", F.col("doc_id").alias("id"), "first", "size")
    cut = edges.join(docs, F.col("id") == docs["doc_id"]).select("anchor", "id", "first", F.expr(f"substring(text, cast(first as int) + 1, size + {length - 1})").alias("part"), "size")
    cut = cut.repartition("anchor").select("anchor", "id", "first", "part", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("i"))
    strings = cut.select("anchor", "id", "first", "i", F.expr(f"xxhash64(substring(part, i + 1, {length}))").alias("string"))
    strings = strings.withColumn("earliest", F.min("id").over(Window.partitionBy("anchor", "string"))).where("id > earliest")
    partly = strings.groupBy("anchor", "id", "first").agg(F.bit_or(F.expr("shiftleft(1L, i)")).alias("bits")).select(F.col("id").alias("doc_id"), "first", "bits")

    place = F.shiftleft("first", 32).bitwiseOR(F.col("bits")).alias("place")
    return settled.unionByName(partly).select("doc_id", place).groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def removed_bytes(size: int, places: list[int] | None, length: int = LENGTH) -> np.ndarray:
    """Which bytes of a text of ``size`` bytes the repeated strings cover."""
    places = np.array(places if places is not None else [], np.int64)
    change = np.zeros(size + 1, np.int64)
    for i in range(length - ANCHOR + 1):
        starts = (places[(places >> i) & 1 == 1] >> 32) + i
        np.add.at(change, starts, 1)
        np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0


def _with_places(docs: DataFrame, doc_id: str, text: str, length: int) -> DataFrame:
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    places = repeated_strings(plain, length).withColumnRenamed("doc_id", "place_id")
    return plain.join(places, plain["doc_id"] == places["place_id"], "left").select("doc_id", "text", "places")


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.

    Removed is every byte covered by a string of ``length`` bytes that also starts in a document with a
    smaller id, judged on the texts as given; matches do not cross documents. ``n_spans`` counts the removed
    stretches and ``kept_sha256`` is the digest of the bytes that stay. A null text is empty, a text shorter
    than ``length`` stays whole, and so does one with a null id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, places in zip(batch["text"], batch["places"]):
                data = tx.as_bytes(value.as_py())
                gone = removed_bytes(len(data), places.as_py(), length)
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(len(gone) and gone[0])
                rows.append((len(data), int(gone.sum()), int(spans), hashlib.sha256(data[~gone]).hexdigest()))
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.int64()] * 3 + [pa.string()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(list(c), k) for c, k in zip(columns, kinds))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_places(docs, doc_id, text, length).mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """The documents with repeated passages cut from their texts; other columns unchanged.

    A character that loses some of its bytes goes whole. Ids are unique longs. A null text stays null.
    """
    schema = docs.schema
    places = repeated_strings(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text")), length)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(doc_id).cast("long").alias("id"))
    rows = rows.join(places, rows["id"] == places["doc_id"], "left").select("doc", "places")

    @F.udf("string", useArrow=True)
    def cut(value: str | None, found: list[int] | None) -> str | None:
        if value is None or found is None:
            return value
        data = np.frombuffer(value.encode(), np.uint8)
        return data[~removed_bytes(len(data), found, length)].tobytes().decode(errors="ignore")

    return rows.select(F.col("doc").withField(text, cut(F.col("doc")[text], "places")).alias("doc")).select("doc.*").to(schema)
