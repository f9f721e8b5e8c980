"""Language-model scores from Brown classes: words grouped by exchange clustering.

The probability of a text is the product, over its words and one end token, of

    P(class of this word | class of the word before) * P(word | its class)

The most frequent words are dealt into classes and moved, one at a time, to the class where the class
bigrams of the corpus become most likely. Every other counted word then joins the class that fits its
neighbours best by those bigrams, in parallel tasks, and the bigrams are completed with all words. Only
words that the training texts do not hold have no class. Words are known by a 64-bit hash, A-Z
lower-cased. Counts cover every training document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.taskcontext import TaskContext

from carelake.llm import text as tx
from carelake.llm.tables import stored

#: Words that exchange clustering places; their number and the classes bound what the driver holds.
CLUSTERED = 16_384
CLASSES = 48
SWEEPS = 4
#: Words whose counts and classes every task holds; those of rarer ones are joined.
COMMON = 1 << 18
#: The classes of the text's end and of words that have no class, or none yet.
END, UNPLACED = 0, 1


def _words(value: bytes | None) -> np.ndarray:
    data = tx.as_bytes(value, lower=True)
    return tx.span_hashes(data, *tx.word_bounds(data)).view(np.int64)


def _tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, sorted, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, int)
    return values[first], np.diff(np.append(first, len(values)))


def vocabulary(training: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: the count of every word hash in the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_words(value.as_py()) for value in batch["text"]]
            words, counts = _tally(np.concatenate(found) if found else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])

    partial = training.select(F.col(text).cast("binary").alias("text")).mapInArrow(run, "word long, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Common:
    """Frequent words: sorted hashes, their counts, and a number for each, in the end its class."""

    words: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in the table, and which words are in it."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return at, self.words[at] == words

    def numbered(self, words: np.ndarray) -> np.ndarray:
        at, there = self.find(words)
        return np.where(there, self.numbers[at], UNPLACED) if len(self.words) else np.full(len(words), UNPLACED)


def most_frequent(words: DataFrame, size: int) -> pd.DataFrame:
    """The ``size`` most frequent words, most frequent first."""
    return words.orderBy(F.desc("n"), "word").limit(size).toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True])


def common_words(top: pd.DataFrame, numbers: np.ndarray) -> Common:
    order = np.argsort(top["word"].to_numpy())
    return Common(top["word"].to_numpy()[order], top["n"].to_numpy()[order], numbers[order])


def bigrams(training: DataFrame, common: Common, text: str = "text") -> DataFrame:
    """``(a, b, n)``: how often number b follows number a; texts begin and end with END."""
    shared = training.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = []
            for value in batch["text"]:
                numbers = np.concatenate([[END], shared.value.numbered(_words(value.as_py())), [END]])
                pairs.append((numbers[:-1] << 32) | numbers[1:])
            keys, counts = _tally(np.concatenate(pairs) if pairs else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array((keys >> 32).astype(np.int32)), pa.array((keys & 0xFFFFFFFF).astype(np.int32)), pa.array(counts)], ["a", "b", "n"])

    partial = training.select(F.col(text).cast("binary").alias("text")).mapInArrow(run, "a int, b int, n long")
    return partial.groupBy("a", "b").agg(F.sum("n").alias("n"))


def contexts(pairs: DataFrame, classes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For every numbered word, how often each class stands before it and after it."""
    spark = pairs.sparkSession
    table = F.broadcast(spark.createDataFrame(pd.DataFrame({"w": np.arange(len(classes), dtype=np.int32), "c": classes.astype(np.int32)})))
    sides = []
    for word, neighbour in (("b", "a"), ("a", "b")):
        rows = pairs.join(table, F.col(neighbour) == F.col("w")).groupBy(F.col(word).alias("word"), "c").agg(F.sum("n").alias("n")).toArrow()
        side = np.zeros((len(classes), count))
        side[rows["word"].to_numpy(), rows["c"].to_numpy()] = rows["n"].to_numpy()
        sides.append(side)
    return sides[0], sides[1]


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(before: np.ndarray, after: np.ndarray, classes: np.ndarray, count: int) -> np.ndarray:
    """One sweep: move each word to the class that makes the class bigrams most likely.

    END and UNPLACED keep classes of their own. The words' contexts stay as counted at the start of the sweep;
    the class bigrams follow every move.
    """
    classes = classes.copy()
    grams = np.zeros((count, count))
    np.add.at(grams, classes, after)
    totals = grams.sum(axis=1)
    for word in range(2, len(classes)):
        left, right, old = before[word], after[word], classes[word]
        size = right.sum()
        if not size:
            continue
        grams[old] -= right
        grams[:, old] -= left
        np.maximum(grams, 0, out=grams)
        totals[old] -= size
        l, r = np.flatnonzero(left), np.flatnonzero(right)
        rows, columns = grams[2:, r], grams[l, 2:]
        gain = (_xlogx(rows + right[r]) - _xlogx(rows)).sum(axis=1) + (_xlogx(columns + left[l, None]) - _xlogx(columns)).sum(axis=0)
        gain -= 2 * (_xlogx(totals[2:] + size) - _xlogx(totals[2:]))
        new = int(np.argmax(gain)) + 2
        classes[word] = new
        grams[new] += right
        grams[:, new] += left
        totals[new] += size
    return classes


def neighbours(training: DataFrame, seed: Common, text: str = "text") -> DataFrame:
    """``(word, left, right, next)``: every occurrence of a word outside ``seed``, between two classes.

    ``next`` is the word that follows if it is outside ``seed`` too.
    """
    shared = training.sparkSession.sparkContext.broadcast(seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((4, 0), np.int64)]
            for value in batch["text"]:
                words = _words(value.as_py())
                classes = np.concatenate([[END], shared.value.numbered(words), [END]])
                at = np.flatnonzero(classes[1:-1] == UNPLACED)
                found.append(np.stack([words[at], classes[at], classes[at + 2], np.append(words, 0)[at + 1]]))
            word, left, right, after = np.concatenate(found, axis=1)
            columns = [pa.array(word), pa.array(left.astype(np.int32)), pa.array(right.astype(np.int32)), pa.array(after, mask=right != UNPLACED)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "left", "right", "next"])

    return training.select(F.col(text).cast("binary").alias("text")).mapInArrow(run, "word long, left int, right int, next long")


def best_classes(word: np.ndarray, left: np.ndarray, right: np.ndarray, n: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """For words 0, 1, 2, ... that stand ``n`` times between two classes, the class :func:`exchange` would choose."""
    count = len(grams)
    slots, which = np.unique(np.concatenate([word * 2 * count + left, (word * 2 + 1) * count + right]), return_inverse=True)
    times = np.bincount(which, np.concatenate([n, n])).astype(np.int64)
    owner, side = slots // (2 * count), slots % (2 * count)
    # Few words differ in how often a class stands beside them, so each such count is worked out once.
    kinds, which = np.unique(times * 2 * count + side, return_inverse=True)
    now = np.concatenate([grams[:, 2:], grams[2:].T])[kinds % (2 * count)]
    gain = np.add.reduceat((_xlogx(now + (kinds // (2 * count))[:, None]) - _xlogx(now))[which], np.flatnonzero(np.diff(owner, prepend=-1)))
    totals, size = grams.sum(axis=1)[2:], np.bincount(word, n)[:, None]
    return np.argmax(gain - 2 * (_xlogx(totals + size) - _xlogx(totals)), axis=1) + 2


def place_others(seen: DataFrame, grams: np.ndarray) -> DataFrame:
    """``(word, n, class, around)``: the best class of every word of :func:`neighbours`, and what stands around it."""
    shared = seen.sparkSession.sparkContext.broadcast(grams)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2048):
                batch = whole.slice(start, 2048)
                around = batch["around"].flatten()
                left, right, n = (around.field(k).to_numpy() for k in range(3))
                word = np.repeat(np.arange(batch.num_rows), batch["around"].value_lengths().to_numpy())
                classes = best_classes(word, left, right, n, shared.value)
                total = np.bincount(word, n).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch["word"], pa.array(total), pa.array(classes.astype(np.int32)), batch["around"]], ["word", "n", "class", "around"])

    # Dealt by word once, for both groupings.
    counted = seen.repartition("word").groupBy("word", "left", "right").agg(F.count("*").alias("n"))
    around = counted.groupBy("word").agg(F.collect_list(F.struct("left", "right", "n")).alias("around"))
    return around.mapInArrow(run, "word long, n long, class int, around array<struct<left: int, right: int, n: long>>")


def complete(grams: np.ndarray, seen: DataFrame, placed: DataFrame) -> np.ndarray:
    """The class bigrams of all words, from those of the seed and the classes of all others."""
    grams = grams.copy()
    grams[UNPLACED] = grams[:, UNPLACED] = 0
    sides = placed.select("class", F.explode("around").alias("x")).groupBy("x.left", "class", "x.right").agg(F.sum("x.n").alias("n")).toArrow()
    left, own, right, n = (sides[k].to_numpy() for k in range(4))
    for a, b, known in ((left, own, left != UNPLACED), (own, right, right != UNPLACED)):
        np.add.at(grams, (a[known], b[known]), n[known])
    first, second = placed.select("word", F.col("class").alias("a")), placed.select(F.col("word").alias("next"), F.col("class").alias("b"))
    both = seen.where("next is not null").select("word", "next").join(first, "word").join(second, "next").groupBy("a", "b").agg(F.count("*").alias("n")).toArrow()
    np.add.at(grams, (both["a"].to_numpy(), both["b"].to_numpy()), both["n"].to_numpy())
    return grams


@dataclass(frozen=True)
class ClassModel:
    """What every scoring task holds: bounded tables, independent of the corpus size."""

    common: Common
    #: log10 P(class | class before), less log10 of the occurrences that the words of the class share.
    steps: np.ndarray
    tokens: int
    types: int
    texts: int


def fit_class_model(
    training: DataFrame, words: DataFrame, text: str = "text", sweeps: int = SWEEPS, clustered: int = CLUSTERED, classes: int = CLASSES, common: int = COMMON
) -> tuple[ClassModel, DataFrame]:
    """Cluster the words of the training texts and count the class bigrams.

    ``words`` is the stored :func:`vocabulary` of ``training``. Returns the model, and ``(word, n, class)``
    for every word beyond the ``clustered`` most frequent ones.
    """
    top = most_frequent(words, clustered)
    numbers = np.arange(2, 2 + len(top))
    pairs = stored(bigrams(training, common_words(top, numbers), text), "bigrams")
    count = classes + 2
    chosen = np.concatenate([[END, UNPLACED], 2 + np.arange(len(top)) % classes])
    before, after = contexts(pairs, chosen, count)
    for _ in range(sweeps):
        chosen = exchange(before, after, chosen, count)
        before, after = contexts(pairs, chosen, count)
    grams = np.zeros((count, count))
    np.add.at(grams, chosen, after)

    seen = stored(neighbours(training, common_words(top, chosen[numbers]), text), "neighbours")
    placed = stored(place_others(seen, grams), "placed-words")
    grams = complete(grams, seen, placed)
    placed = placed.select("word", "n", "class")
    top = pd.concat([top.assign(**{"class": chosen[numbers]}), most_frequent(placed, max(common - len(top), 0))])

    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    texts = int(grams[END].sum())
    shared = np.maximum(grams.sum(axis=0), 1)
    shared[END] = 1
    # What follows a word without a class is what follows any word.
    grams[UNPLACED] = grams.sum(axis=0)
    steps = np.log10((grams + 0.5) / (grams + 0.5).sum(axis=1, keepdims=True)) - np.log10(shared)
    return ClassModel(common_words(top, top["class"].to_numpy()), steps, int(totals.n) + texts, int(totals.v) + bool(texts), texts), placed


def score_texts(docs: DataFrame, model: ClassModel, placed: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    ``score`` is the log10 probability of the text under the class model, ``base_score`` under single words
    with one added to every count. Tokens are the words and one end; a null or empty text has only the end.
    Common words are looked up in the task; counts and classes of the others are joined from ``placed``.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m: ClassModel = shared.value
        task, row = TaskContext.get().partitionId() << 40, 0
        logs = np.log10(m.common.counts + 1.0)
        exact = np.log10(np.maximum(m.common.counts, 1))
        end = np.log10(m.texts + 1.0)
        for batch in batches:
            columns: list[list] = [[] for _ in range(5)]
            others = [np.zeros((4, 0), np.int64)]
            for value in batch["text"]:
                found = _words(value.as_py())
                at, there = m.common.find(found)
                here = at[there]
                classes = np.concatenate([[END], m.common.numbered(found), [END]])
                known = np.concatenate([[True], there, [True]])
                both = known[:-1] & known[1:]
                score = m.steps[classes[:-1][both], classes[1:][both]].sum() + exact[here].sum()
                row += 1
                for column, item in zip(columns, (task + row, len(found) + 1, len(here) + (m.texts > 0), float(logs[here].sum() + end), float(score))):
                    column.append(item)
                gaps = np.flatnonzero(~there)
                others.append(np.stack([found[gaps], gaps, np.where(known[gaps], classes[gaps], -1), np.where(known[gaps + 2], classes[gaps + 2], -1)]))
            word, place, left, right = np.concatenate(others, axis=1)
            ends = np.cumsum([part.shape[1] for part in others]).astype(np.int32)
            sides = [pa.array(side.astype(np.int32), mask=side < 0) for side in (left, right)]
            gaps = pa.StructArray.from_arrays([pa.array(word), pa.array(place.astype(np.int32)), *sides], ["word", "place", "left", "right"])
            arrays = [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.float64()] * 2)), pa.ListArray.from_arrays(ends, gaps)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "row", "n_tokens", "known", "base", "model", "others"])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    gap = "struct<word: long, place: int, left: int, right: int>"
    rows = rows.mapInArrow(run, f"doc_id {kind}, row long, n_tokens long, known long, base double, model double, others array<{gap}>")
    rows = stored(rows, "scored-texts")

    others = rows.select("row", F.explode("others").alias("o")).select("row", "o.*").join(placed, "word", "left")
    others = others.select("row", "place", "left", "right", "n", F.coalesce("class", F.lit(UNPLACED)).alias("class"))
    # Without a class on its left, a word follows another of these.
    before = F.coalesce("left", F.lag("class").over(Window.partitionBy("row").orderBy("place")))
    a, b = np.indices(model.steps.shape)
    steps = spark.createDataFrame(pd.DataFrame({"a": a.ravel().astype(np.int32), "b": b.ravel().astype(np.int32), "step": model.steps.ravel()}))
    into, out = (F.broadcast(steps.toDF(f"{k}a", f"{k}b", f"{k}step")) for k in ("in_", "out_"))
    others = others.withColumn("before", before).join(into, (F.col("before") == F.col("in_a")) & (F.col("class") == F.col("in_b")))
    others = others.join(out, (F.col("class") == F.col("out_a")) & (F.col("right") == F.col("out_b")), "left")
    others = others.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("more_base"),
        F.sum(F.col("in_step") + F.coalesce("out_step", F.lit(0.0)) + F.log10(F.coalesce("n", F.lit(1)).cast("double"))).alias("more"),
        F.count("n").alias("seen"),
    )
    joined = rows.join(others, "row", "left")
    return joined.select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * F.lit(float(np.log10(model.tokens + model.types + 1)))).alias("base_score"),
        (F.col("model") + F.coalesce("more", F.lit(0.0))).alias("score"),
    )


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether an id falls in the held-out part: the CRC-32 of its decimal text, modulo ``parts``. Null does not."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def score_held_out(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", parts: int = 7, part: int = 2) -> DataFrame:
    """Train on all documents but the held-out part, and score every document.

    Returns the columns of :func:`score_texts` after ``doc_id`` and ``held_out``.
    """
    training = docs.where(~held_out(F.col(doc_id), parts, part))
    words = stored(vocabulary(training, text), "vocabulary")
    scores = score_texts(docs, *fit_class_model(training, words, text), doc_id, text)
    return scores.select("doc_id", held_out(F.col("doc_id"), parts, part).alias("held_out"), *scores.columns[1:])
