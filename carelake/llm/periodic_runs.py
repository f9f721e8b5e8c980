"""Find stretches of a text that repeat with a fixed period, and cut them back to their first period.

A run of period q and ``repeats`` periods agrees with itself, q words on, over at least
``(repeats - 1) * q`` words. So the lags are taken in classes q <= lag < 2q, and for each class the word
sequences of just that length are indexed. Such a sequence is longer than any lag of its class, hence its next
occurrence inside a run stands exactly one period on: pairs of neighbouring occurrences are all the
seeds there are, however often a word repeats. Every seed is extended along its lag in both directions, and a
table of how far each lag is covered keeps a run from being extended again.

Only sequences that occur twice can grow into longer ones that do, so texts without repetition are
left after one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carelake.llm import text as tx

REPEATS = 4
SHORTEST = 6
RUNS = "array<struct<start: long, length: long, period: long>>"


def _agreement(words: np.ndarray, place: int, lag: int) -> int:
    """The first position from ``place`` on whose word differs from the one ``lag`` words later."""
    step = 64
    while True:
        later = words[place + lag : place + lag + step]
        differ = np.flatnonzero(words[place : place + len(later)] != later)
        if len(differ):
            return place + int(differ[0])
        place += len(later)
        if len(later) < step:
            return place
        step *= 4


def find_runs(words: np.ndarray, repeats: int = REPEATS, shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period.

    ``words`` holds one 64-bit hash per word. A run is as long as its smallest period allows, has at least
    ``repeats`` periods (3 or more) and ``shortest`` words.
    """
    size = min(max(shortest, repeats) - 1, 2 * (repeats - 1))
    grams = tx.ngram_hashes(words, size)
    places = np.arange(len(grams))
    turned, runs, lag = words[::-1], [], 1
    while len(places):
        order = places[np.argsort(grams[places], kind="stable")]
        same, gaps = grams[order[1:]] == grams[order[:-1]], np.diff(order)
        seed = same & (gaps >= lag) & (gaps < 2 * lag)
        starts, lags = order[:-1][seed], gaps[seed]
        by_lag = np.lexsort((starts, lags))
        starts, lags = starts[by_lag], lags[by_lag]
        new = np.append(True, (np.diff(lags) != 0) | (np.diff(starts) != 1))[: len(starts)]
        covered: dict[int, int] = {}
        for start, gap in zip(starts[new].tolist(), lags[new].tolist()):
            if start < covered.get(gap, 0):
                continue
            covered[gap] = end = _agreement(words, start + size, gap)
            begin = len(words) - gap - _agreement(turned, len(words) - gap - start, gap)
            if end - begin + gap >= max(shortest, repeats * gap):
                runs.append((begin, end - begin + gap, gap))

        again = np.zeros(len(grams), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        lag *= 2
        shift = (repeats - 1) * lag - size
        size += shift
        left = max(0, len(grams) - shift)
        grams = tx.mix(grams[:left] * np.uint64(3) + grams[len(grams) - left :])
        places = np.flatnonzero(again[:left] & again[len(again) - left :])
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", repeats: int = REPEATS, shortest: int = SHORTEST) -> DataFrame:
    """Per document: ``doc_id, n_words, runs, collapsed``.

    ``runs`` lists the start (word number, from 0), length and smallest period of every stretch of at least
    ``shortest`` words that repeats ``repeats`` times or more, by start and period. ``collapsed`` is the text
    without the words that follow the first period of a run, joined by one space. Texts are taken whole and
    one by one, so repeated rows and null ids get a row each; a null text has no words, no runs and an empty
    ``collapsed``. An empty table gives an empty result. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, begins, ends, firsts in tx.word_blocks(batch["text"]):
                counts = np.diff(firsts)
                # Marked with their text, words of different texts are never equal.
                marks = tx.mix(np.arange(1, len(counts) + 1, dtype=np.uint64))
                words = tx.mix(tx.span_hashes(data, begins, ends) ^ np.repeat(marks, counts))
                runs = np.array(find_runs(words, repeats, shortest), np.int64).reshape(-1, 3)
                start, length, period = runs.T
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, start + length, -1)
                collapsed = tx.joined_words(data, begins, ends, firsts, np.cumsum(change[:-1]) == 0)
                owner = np.searchsorted(firsts, start, side="right") - 1
                found = pa.StructArray.from_arrays([pa.array(start - firsts[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"])
                offsets = pa.array(np.searchsorted(start, firsts), pa.int32())
                columns = [batch["doc_id"][low:high], pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(offsets, found), pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_words long, runs {RUNS}, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """One line per document of ``collapse_runs``: how many runs, the longest one, and digests of all of them.

    Of equally long runs the first counts, then the one with the smallest period; a document without runs has
    nulls there. ``runs_sha256`` digests one line ``start,length,period`` per run, ``collapsed_sha256`` the
    collapsed text.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
