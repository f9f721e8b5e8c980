"""Cut word passages that stand earlier in the corpus, by parsing every document relative to the text before it.

A document becomes a list of factors, each a stretch of ``window`` words or more that an earlier place holds,
and the words between them. The reference is all text before a document (and before the place itself), so it
cannot be one local index. It is filed in blocks by content:

1. Each window of 20 words names an anchor, the eight words in it with the lowest hash. Neighbouring windows
   mostly share theirs, and a stretch of such windows is a phrase, the unit of parsing: about one for seven
   words. Equal windows have equal anchors, so a reference block that holds all phrases of an anchor holds
   every place that a window can be copied from.
2. A phrase that its block holds earlier as a whole is a match.
3. Where a copied passage begins or ends in the middle of a phrase, the phrase differs from its source. All
   windows of such phrases are looked up one by one.
4. Matches are joined greedily, left to right: a factor goes on while its source does.

Copies within one batch of documents are settled there, and an anchor with many phrases in one batch sends most
of them straight to step 3. So neither a passage nor an anchor that a third of the documents share
gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from carelake.llm import text as tx
from carelake.llm.tables import stored

WINDOW = 20
GRAM = 8
# Phrases of one anchor that a batch leaves to the anchor's block. Two are enough to tell the block that it is mixed.
CROWDED = 8
MATCH = "first int, size int, source_id long, source_start int"
FACTORS = "array<struct<start: int, length: int, source_id: long, source_start: int>>"


def _sequence_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the words in each span."""
    up, down = tx.powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return tx.mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def phrases(words: np.ndarray, firsts: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of windows with one anchor: anchor hash, first window, end window.

    ``words`` holds the word hashes of several texts, ``firsts`` where each text starts, and the end. Windows
    stay within a text.
    """
    if len(words) < window:
        return words[:0], firsts[:0], firsts[:0]
    grams = tx.ngram_hashes(words, GRAM)
    # The place in the low half makes the leftmost of equal hashes the lowest.
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, covered = window - GRAM + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    ends = np.repeat(firsts[1:], np.diff(firsts))[: len(least)]
    windows = np.flatnonzero(np.arange(len(least)) + window <= ends)
    anchors = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (np.diff(windows) != 1))[: len(windows)])
    sizes = np.diff(np.append(new, len(windows)))
    return grams[anchors[new]], windows[new], windows[new] + sizes


def _earlier_in_batch(keys: np.ndarray) -> np.ndarray:
    """For every key the position of its first occurrence."""
    order = np.argsort(keys, kind="stable")
    new = np.append(True, keys[order[1:]] != keys[order[:-1]])[: len(keys)]
    first = np.empty(len(keys), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))] if len(keys) else 0
    return first


def _rows(columns: dict[str, np.ndarray], nulls: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size; ``nulls`` marks missing values."""
    size = len(next(iter(columns.values())))
    for cut in range(0, size, 1 << 17):
        part = slice(cut, cut + (1 << 17))
        arrays = [pa.array(c[part], mask=nulls[n][part] if n in nulls else None) for n, c in columns.items()]
        yield pa.RecordBatch.from_arrays(arrays, list(columns))


def _by_id(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.take(pc.sort_indices(batch["doc_id"]))


def _phrase_rows(docs: DataFrame, window: int) -> DataFrame:
    """``(anchor, phrase, doc_id, first, size, state, source_id, source_start)`` per phrase.

    ``state`` 0 asks the phrase's block for an earlier copy, 1 means that the batch held one, and 2 that the
    windows are to be looked up one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_by_id, batches):
            ids = batch["doc_id"].to_numpy()
            for low, high, data, begins, ends, firsts in tx.word_blocks(batch["text"]):
                words = tx.span_hashes(data, begins, ends)
                anchors, first, end = phrases(words, firsts, window)
                whole = _sequence_hashes(words, first, end + (window - 1))
                text = np.searchsorted(firsts, first, side="right") - 1
                doc, place = ids[low:high][text], first - firsts[text]
                source = _earlier_in_batch(anchors ^ whole)
                copied = (doc != doc[source]) | (place != place[source])
                # Places within an anchor's group of phrases that are new to the batch.
                new = np.flatnonzero(~copied)
                order = new[np.argsort(anchors[new], kind="stable")]
                edge = np.append(True, anchors[order[1:]] != anchors[order[:-1]])[: len(order)]
                rank = np.arange(len(order)) - np.maximum.accumulate(np.where(edge, np.arange(len(order)), 0)) if len(order) else order
                state = copied.astype(np.int8)
                state[order[rank >= CROWDED]] = 2
                spread = tx.mix((doc * 1_000_003 + place).view(np.uint64))
                columns = {
                    "anchor": np.where(state > 0, spread, anchors).view(np.int64),
                    "phrase": whole.view(np.int64),
                    "doc_id": doc,
                    "first": place.astype(np.int32),
                    "size": (end - first).astype(np.int32),
                    "state": state,
                    "source_id": doc[source],
                    "source_start": place[source].astype(np.int32),
                }
                yield from _rows(columns, {"source_id": ~copied, "source_start": ~copied})

    return docs.mapInArrow(run, f"anchor long, phrase long, doc_id long, first int, size int, state byte, source_id long, source_start int")


def _window_rows(docs: DataFrame, window: int) -> DataFrame:
    """``(h1, h2, doc_id, first, source_id, source_start)`` per window of the phrases in ``open``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_by_id, batches):
            ids = batch["doc_id"].to_numpy()
            for low, high, data, begins, ends, firsts in tx.word_blocks(batch["text"]):
                words = tx.span_hashes(data, begins, ends)
                wanted = batch["open"][low:high]
                counts = pc.list_value_length(wanted).to_numpy(zero_copy_only=False)
                spans = wanted.flatten()
                start = spans.field("first").to_numpy() + np.repeat(firsts[:-1], counts)
                size = spans.field("size").to_numpy().astype(np.int64)
                at = np.repeat(start, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                at = np.sort(at)
                text = np.searchsorted(firsts, at, side="right") - 1
                doc, place = ids[low:high][text], (at - firsts[text]).astype(np.int32)
                one = _sequence_hashes(words, at, at + window)
                two = _sequence_hashes(tx.mix(words), at, at + window)
                source = _earlier_in_batch(one ^ (two << np.uint64(1)))
                copied = (doc != doc[source]) | (place != place[source])
                spread = tx.mix((doc * 1_000_003 + place).view(np.uint64))
                columns = {"h1": np.where(copied, spread, one).view(np.int64), "h2": two.view(np.int64), "doc_id": doc, "first": place, "source_id": doc[source], "source_start": place[source]}
                yield from _rows(columns, {"source_id": ~copied, "source_start": ~copied})

    return docs.mapInArrow(run, "h1 long, h2 long, doc_id long, first int, source_id long, source_start int")


def matches(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(doc_id, matches)``: for each document with copied windows, where they start and where they are copied from.

    ``docs`` is ``(doc_id long, text string)``. A match is ``(first, size, source_id, source_start)``: ``size``
    windows from word ``first`` on also start, in order, at word ``source_start`` of document ``source_id``.
    """
    place = F.struct("doc_id", "first")
    earlier = F.col("source").isNotNull() & (F.col("source") < place)
    result = [F.col("source.doc_id").alias("source_id"), F.col("source.first").alias("source_start")]

    block, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "phrase")
    found = _phrase_rows(docs.where("doc_id is not null and text is not null"), window).repartition("anchor")
    source = F.when(F.col("state") == 0, F.min(place).over(same))
    found = found.withColumn("source", source).withColumn("mixed", F.min("phrase").over(block) < F.max("phrase").over(block))
    known = F.when(F.col("state") == 1, F.struct(F.col("source_id").alias("doc_id"), F.col("source_start").alias("first"))).otherwise(F.col("source"))
    found = found.withColumn("source", known).withColumn("copied", F.coalesce(earlier, F.lit(False)))
    found = found.where("copied or mixed or state = 2").select("doc_id", "first", "size", "copied", *result)
    found = stored(found, "phrases")

    edges = found.where("not copied").groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("first", "size")).alias("open"))
    windows = _window_rows(docs.join(edges, F.col("doc_id") == F.col("id")).select("doc_id", "text", "open"), window)
    least = F.min(place).over(Window.partitionBy("h1", "h2"))
    windows = windows.withColumn("source", F.when(F.col("source_id").isNull(), least).otherwise(F.struct(F.col("source_id").alias("doc_id"), F.col("source_start").alias("first"))))
    windows = windows.where(earlier).select("doc_id", "first", F.lit(1).alias("size"), *result)
    every = found.where("copied").drop("copied").unionByName(windows)
    return every.groupBy("doc_id").agg(F.collect_list(F.struct("first", "size", "source_id", "source_start")).alias("matches"))


def join_matches(found: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Factors ``(start, length, source_id, source_start)`` from matches in the same form, sorted by start.

    A factor goes on while the next window is copied from the next place of its source. Where two factors
    overlap, the later one begins where the earlier ends.
    """
    if not len(found):
        return found
    first, size, source, start = found[np.argsort(found[:, 0])].T
    goes_on = (first[1:] == first[:-1] + size[:-1]) & (source[1:] == source[:-1]) & (np.diff(start) == np.diff(first))
    new = np.flatnonzero(np.append(True, ~goes_on))
    last = np.append(new[1:], len(first)) - 1
    ends = first[last] + size[last] + (window - 1)
    begins = np.maximum(first[new], np.append(0, ends[:-1]))
    return np.stack([begins, ends - begins, source[new], start[new] + begins - first[new]], axis=1)


def parse_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Per document: ``doc_id, n_words, n_removed, factors, kept``.

    ``factors`` lists the stretches of words that are copied, as ``(start, length, source_id, source_start)``
    with positions in words from 0: every word in a window of ``window`` words that also starts in a document
    with a smaller id, or earlier in the same one, judged on the texts as given. ``kept`` is the other words,
    joined by one space. Words are compared as written.

    Ids are unique whole numbers; rows that repeat an id together with its text are taken for one document and
    don't remove each other. A text with a null id, or with fewer words than a window, stays whole. A null text
    has no words and an empty ``kept``. An empty table gives an empty result. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, begins, ends, firsts in tx.word_blocks(batch["text"]):
                found = []
                for row in batch["matches"][low:high]:
                    fields = row.values.flatten() if row.is_valid else []
                    found.append(join_matches(np.stack([f.to_numpy().astype(np.int64) for f in fields], axis=1) if len(fields) else np.zeros((0, 4), np.int64), window))
                lengths = [len(f) for f in found]
                start, length, source, at = np.concatenate(found).T
                change = np.zeros(len(begins) + 1, np.int64)
                absolute = start + np.repeat(firsts[:-1], lengths)
                np.add.at(change, absolute, 1)
                np.add.at(change, absolute + length, -1)
                kept = tx.joined_words(data, begins, ends, firsts, np.cumsum(change[:-1]) == 0)
                arrays = [pa.array(start, pa.int32()), pa.array(length, pa.int32()), pa.array(source), pa.array(at, pa.int32())]
                factors = pa.StructArray.from_arrays(arrays, ["start", "length", "source_id", "source_start"])
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                removed = np.diff(np.concatenate([[0], np.cumsum(length)])[offsets])
                columns = [batch["doc_id"][low:high], pa.array(np.diff(firsts).astype(np.int64)), pa.array(removed), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), factors), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "factors", "kept"])

    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = matches(plain, window).withColumnRenamed("doc_id", "id")
    rows = plain.join(found, F.col("doc_id") == F.col("id"), "left").select("doc_id", "text", "matches")
    return rows.mapInArrow(run, f"doc_id long, n_words long, n_removed long, factors {FACTORS}, kept string")
