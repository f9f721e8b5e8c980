"""Quality rules: a likelihood ratio between trusted and raw text, and plain text statistics.

Words and word pairs, lower-cased, are hashed into buckets. Two multinomials over the buckets are
counted: one over the documents that people trust, one over the whole corpus. A document's score is the
mean of log(trusted / raw) over its words and pairs; text unlike the trusted documents scores below zero.
Every document is judged by the same fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carelake.llm import text as tx

BUCKETS = 1 << 16
MAX_TRUSTED = 50_000
MIN_SCORE = -0.1
#: Occurrences each bucket gets in advance, split as trusted text is from all: rare words then say little.
PRIOR = 30.0

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True

FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, score double"


def trusted_ids(labels: DataFrame, limit: int = MAX_TRUSTED) -> DataFrame:
    """Ids of at most ``limit`` documents labelled good, picked by a hash of the id."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def _features(data: np.ndarray) -> np.ndarray:
    data = tx.LOWER[data]
    words = tx.span_hashes(data, *tx.word_bounds(data))
    return (np.concatenate([words, tx.ngram_hashes(words, 2)]) & np.uint64(BUCKETS - 1)).astype(np.int64)


def fit_ratio(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray:
    """log(trusted / raw) of every bucket, from counts over all documents.

    ``trusted`` holds a bounded number of ids (:func:`trusted_ids`), so it is sent to every task. What
    comes back to the driver is one row per bucket. Without trusted or raw text all ratios are 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for value, good in zip(batch["text"], batch["good"].to_pylist()):
                found = np.bincount(_features(tx.as_bytes(value.as_py())), minlength=BUCKETS)
                sums[0] += found
                if good:
                    sums[1] += found
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(sums[0]), pa.array(sums[1])], ["bucket", "raw", "good"])

    marked = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text")).join(
        F.broadcast(trusted.select(F.col("doc_id").alias("id"), F.lit(True).alias("good"))), "id", "left"
    )
    rows = marked.select("text", "good").mapInArrow(count, "bucket long, raw long, good long")
    sums = rows.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("good").alias("good")).toArrow().to_pandas()
    counts = np.zeros((2, BUCKETS))
    counts[:, sums["bucket"]] = sums["raw"], sums["good"]
    raw, good = counts
    if not good.sum():
        return np.zeros(BUCKETS)
    share = good.sum() / raw.sum()
    return np.log((good + PRIOR * share) / (raw + PRIOR) / share)


def _statistics(value: bytes | None) -> tuple[int, int, int, int, int]:
    data = tx.as_bytes(value)
    starts, ends = tx.word_bounds(data)
    words = len(starts)
    if not words:
        return 0, 0, 0, 0, 0
    characters = (data & 0xC0) != 0x80
    chars = int(np.count_nonzero(characters & ~tx.SPACES[data]))
    symbols = int(np.count_nonzero(_SYMBOLS[data]))
    seen, repeated_lines = set(), 0
    for line in value.split(b"\n"):
        if line.strip(b" \t\n\v\f\r"):
            repeated_lines += line in seen
            seen.add(line)
    windows = tx.ngram_hashes(tx.span_hashes(data, starts, ends), 3)
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    covered = 0
    if equal.any():
        twice = np.zeros(words, bool)
        twice[order[1:][equal]] = True
        twice[order[:-1][equal]] = True
        covered = int(np.count_nonzero(twice | np.roll(twice, 1) | np.roll(twice, 2)))
    return words, chars, symbols, repeated_lines, covered


def _judge(column: pa.Array, ratio: np.ndarray, min_score: float) -> pa.RecordBatch:
    rows = []
    for value in column.cast(pa.large_binary()).to_pylist():
        words, *rest, repeated = _statistics(value)
        failed = words < 50 or 100 * repeated > 50 * words
        score = float(ratio[_features(tx.as_bytes(value))].mean()) if words else 0.0
        rows.append((words, *rest, repeated, failed, not failed and score >= min_score, score))
    kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]
    names = [part.split()[0] for part in FIELDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*rows) if rows else [[]] * 8, kinds)], names)


def judge_quality(docs: DataFrame, ratio: np.ndarray, doc_id: str = "doc_id", text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """Per document: its id, text statistics, score and verdict.

    * ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of ``#*$%&|<>``)
    * ``n_dup_lines``: lines with a word that equal an earlier line
    * ``n_repeat_words``: words inside a run of three words that the text holds more than once
    * ``base_failed``: under 50 words, or over half of them repeated
    * ``kept``: not failed, and the likelihood ratio is at least ``min_score``

    A null or empty text has zeros, score 0 and fails. Repeated rows are judged one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = _judge(batch["text"], shared.value, min_score)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *judged.columns], ["doc_id", *judged.schema.names])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, {FIELDS}")


def keep_quality(docs: DataFrame, ratio: np.ndarray, text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """The documents that :func:`judge_quality` keeps, all their columns unchanged, in one pass without a join."""
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(_judge(batch[text], shared.value, min_score)["kept"])

    return docs.mapInArrow(run, docs.schema)
