"""SentencePiece encoding and decoding over a relational lattice of word pieces.

Texts repeat their words, so the distinct words are encoded once, in tables: every substring of a word up
to the longest piece is a row, an equi-join with the piece table keeps those that are pieces, and the edges
are grouped by word again. A fold over the word then picks the path: the best sum of scores for unigram
models (Viterbi), the best merge of two neighbours, again and again, for BPE models, whose scores are merge
ranks and do not add up.

The encoded words of highest count go to every task as a dictionary of bounded size. A word outside it is
rare; it is split where it stands, by the same rule, so no text has to be shuffled.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

SPACE = "▁"
DICTIONARY = 1 << 18
MAX_WORD = 48
PORTION = 1 << 22
"""Bytes of results that a task collects before it hands them on; a batch of long texts has many times that."""
_LETTERS = "A-Za-zÀ-ɏ"


@dataclass(frozen=True)
class Pieces:
    """A model's pieces with their scores, and the ids of the 256 byte pieces."""

    names: list[str]
    scores: dict[str, float]
    ids: dict[str, int]
    bytes: list[int]
    pattern: str = field(default="")
    unigram: bool = field(default=False)
    longest: int = field(default=0)

    def spell(self, symbols: list[str]) -> bytes:
        """Ids of the symbols as 32-bit integers; a symbol without a piece is spelled in bytes."""
        found = array("i")
        for symbol in symbols:
            known = self.ids.get(symbol)
            if known is not None:
                found.append(known)
            else:
                found.extend([self.bytes[b] for b in symbol.encode()])
        return found.tobytes()

    def split(self, word: str) -> list[str]:
        """The pieces of one word, by the rule of the model's type."""
        return self.best_path(word) if self.unigram else self.merge(word)

    def best_path(self, word: str) -> list[str]:
        """The symbols with the highest sum of scores; of equal sums, the one with the longer last piece.

        A letter that is no piece may stand for itself, at less than any piece.
        """
        best: list[tuple[float, int] | None] = [(0.0, 0)] + [None] * len(word)
        for start in range(len(word)):
            before = best[start][0]
            for end in range(start + 1, min(start + self.longest, len(word)) + 1):
                score = self.scores.get(word[start:end])
                if score is None:
                    if end > start + 1:
                        continue
                    score = self.scores[""]
                if best[end] is None or before + score > best[end][0]:
                    best[end] = before + score, start
        found, end = [], len(word)
        while end:
            found.append(word[best[end][1] : end])
            end = best[end][1]
        return found[::-1]

    def merge(self, word: str) -> list[str]:
        """Join the best-scoring neighbours of a word until none forms a piece; the leftmost of equals first."""
        if len(word) > MAX_WORD:
            return self._merge_long(word)
        parts, none = list(word), float("-inf")
        score = self.scores.get
        joins = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while joins:
            best = max(joins)
            if best == none:
                break
            i = joins.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joins[i]
            if i:
                joins[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(joins):
                joins[i] = score(parts[i] + parts[i + 1], none)
        return parts

    def _merge_long(self, word: str) -> list[str]:
        """The same with a heap of candidates, for texts without spaces."""
        parts: list[str] = list(word)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if 0 <= left and after[left] < len(parts):
                joined = parts[left] + parts[after[left]]
                if joined in self.scores:
                    heapq.heappush(heap, (-self.scores[joined], left, joined))

        for i in range(len(parts) - 1):
            offer(i)
        while heap:
            _, left, joined = heapq.heappop(heap)
            right = after[left] if parts[left] else len(parts)
            if right < len(parts) and len(parts[left]) + len(parts[right]) == len(joined) and parts[left] + parts[right] == joined:
                parts[left], parts[right] = joined, ""
                after[left] = after[right]
                if after[right] < len(parts):
                    before[after[right]] = left
                offer(left)
                offer(before[left])
        return [p for p in parts if p]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of the fields of a protocol buffer message; fixed-size values come as bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield number, message[at : at + size]
            at += size


def is_unigram(model_file: str) -> bool:
    """Whether a SentencePiece model is of the unigram type; word and letter models are refused."""
    with open(model_file, "rb") as file:
        training = next((value for number, value in _fields(file.read()) if number == 2), b"")
    # In the training settings, field 3 is the type: 1, also if absent, is unigram and 2 is BPE.
    kind = next((value for number, value in _fields(training) if number == 3), 1)
    if kind not in (1, 2):
        raise ValueError("only unigram and BPE models are supported")
    return kind == 1


def load_pieces(model_file: str) -> Pieces:
    """Read a SentencePiece model with byte pieces; control and unknown pieces take no part in encoding."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ids = {names[i]: i for i in plain}
    spelled = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    scores, unigram = {names[i]: model.get_score(i) for i in plain}, is_unigram(model_file)
    pattern, longest = word_pattern(ids), max(map(len, ids), default=1)
    if unigram:
        # What a letter without a piece costs, as in the library: 10 below the worst piece.
        scores[""] = min(scores.values(), default=0.0) - 10
    return Pieces(names, scores, ids, spelled, pattern, unigram, longest)


def word_pattern(pieces: dict[str, int]) -> str:
    """A pattern that cuts text into words no piece reaches across.

    Words begin at spaces. No piece of the model holds a line feed or, after a letter, one of the marks found
    here, so texts are also cut there: a word with a comma is then the same word.
    """
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("the model has pieces that reach across words")
    every = "\n".join(pieces)
    marks = "".join(re.escape(m) for m in ".,;:!?|#*$%&" if not re.search(f"[{_LETTERS}]{re.escape(m)}", every))
    feed = r"\n" if not any("\n" in p for p in pieces) else ""
    letters = f"{SPACE}*[{_LETTERS}]++(?=[{marks}])|" if marks else ""
    return f"{letters}{SPACE}*[^{SPACE}{feed}]+|{SPACE}+" + ("|\n" if feed else "")


def prepared(text: str) -> str:
    """A text as the model sees it: a space in front, and spaces as a visible mark."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def _numbers(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow array over the given memory. ``pa.array`` would load pandas, 35 MB in each of the Python workers."""
    return pa.Array.from_buffers(kind, len(values), [None, pa.py_buffer(values)])


def _strings(texts: list[bytes]) -> pa.StringArray:
    ends = np.cumsum([0, *map(len, texts)], dtype=np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(b"".join(texts)))


def word_counts(docs: DataFrame, pieces: Pieces, text: str = "text") -> DataFrame:
    """``(word, n)``: the words of the prepared texts."""
    pattern = pieces.pattern

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = re.compile(pattern)
        for batch in batches:
            found: Counter[str] = Counter()
            for value in batch["text"]:
                found.update(words.findall(prepared(value.as_py() or "")))
            counts = _numbers(np.fromiter(found.values(), np.int64, len(found)), pa.int64())
            yield pa.RecordBatch.from_arrays([_strings([word.encode() for word in found]), counts], ["word", "n"])

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def lattice(words: DataFrame, pieces: DataFrame) -> DataFrame:
    """``(word, edges)``: every piece inside every word, as ``(start, end, piece, score)``.

    ``pieces`` is ``(piece, score)``, a vocabulary of bounded size, and is sent to all tasks. Words without any
    piece have no row.
    """
    longest = pieces.agg(F.max(F.length("piece"))).first()[0] or 1
    starts = words.select("word", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("start"))
    sizes = F.sequence(F.lit(1), F.least(F.lit(longest), F.length("word") - F.col("start") + 1))
    parts = starts.select("word", "start", F.explode(sizes).alias("size")).select("word", "start", (F.col("start") + F.col("size")).alias("end"), F.substr("word", F.col("start"), F.col("size")).alias("piece"))
    edges = parts.join(F.broadcast(pieces), "piece")
    return edges.groupBy("word").agg(F.collect_list(F.struct("start", "end", "piece", "score")).alias("edges"))


def best_path(word: Column, edges: Column) -> Column:
    """Viterbi: the pieces with the highest sum of scores that spell the word; null if none do."""
    start = F.array(F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("longer"), F.array().cast("array<string>").alias("path")))

    def step(state: Column, end: Column) -> Column:
        into = F.filter(edges, lambda e: (e["end"] == end + 1) & F.get(state, e["start"] - 1)["score"].isNotNull())
        reached = F.transform(into, lambda e: F.struct((F.get(state, e["start"] - 1)["score"] + e["score"]).alias("score"), F.negate(e["start"]).alias("longer"), F.concat(F.get(state, e["start"] - 1)["path"], F.array(e["piece"])).alias("path")))
        return F.concat(state, F.array(F.array_max(reached)))

    return F.aggregate(F.sequence(F.lit(1), F.length(word)), start, step, lambda state: F.element_at(state, -1)["path"])


def best_merges(word: Column, edges: Column) -> Column:
    """BPE: join the neighbours that form the best-scoring piece, the leftmost of equals, until none do."""
    # Inside a fold, a plain expression is computed again for every element. So the scores travel in the state,
    # and the best pair is bound as the one element of an array.
    scores = F.map_from_entries(F.array_distinct(F.transform(edges, lambda e: F.struct(e["piece"], e["score"]))))
    letters = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.substr(word, i, F.lit(1)))

    def join(parts: Column, best: Column) -> Column:
        at = F.negate(best["at"])
        joined = F.concat(F.slice(parts, 1, at - 1), F.array(F.concat(F.get(parts, at - 1), F.get(parts, at))), F.slice(parts, at + 2, F.size(parts)))
        return F.when(best["score"].isNull(), parts).otherwise(joined)

    def step(state: Column, _: Column) -> Column:
        parts = state["parts"]
        places = F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1)))
        pairs = F.transform(places, lambda i: F.struct(F.try_element_at(state["scores"], F.concat(F.get(parts, i - 1), F.get(parts, i))).alias("score"), F.negate(i).alias("at")))
        merged = F.transform(F.array(F.array_max(pairs)), lambda best: join(parts, best))
        return F.struct(state["scores"].alias("scores"), F.get(merged, F.lit(0)).alias("parts"))

    start = F.struct(scores.alias("scores"), letters.alias("parts"))
    return F.aggregate(F.sequence(F.lit(1), F.length(word)), start, step, lambda state: state["parts"])


def encode_words(words: DataFrame, pieces: DataFrame, unigram: bool = False) -> DataFrame:
    """``(word, pieces)`` for distinct, non-empty words; see :func:`lattice` for ``pieces``.

    A letter without a piece stays a symbol of its own in BPE models. In unigram models such a word has none.
    """
    fold = best_path if unigram else best_merges
    return lattice(words, pieces).select("word", fold(F.col("word"), F.col("edges")).alias("pieces"))


def piece_table(spark: SparkSession, pieces: Pieces) -> DataFrame:
    return spark.createDataFrame(pa.table({"piece": pa.array(pieces.ids, pa.string()), "score": pa.array([pieces.scores[p] for p in pieces.ids], pa.float64())}))


class _Dictionary(dict):
    """Encoded words; a word that is missing is split on the spot and kept until the room for such words is full."""

    def __init__(self, known: dict[str, bytes], pieces: Pieces):
        super().__init__(known)
        self.pieces, self.known = pieces, len(known)

    def __missing__(self, word: str) -> bytes:
        found = self.pieces.spell(self.pieces.split(word))
        if len(word) <= MAX_WORD:
            if len(self) >= self.known + DICTIONARY:
                # The words learned since are the last ones.
                while len(self) > self.known:
                    self.popitem()
            self[word] = found
        return found


def word_dictionary(docs: DataFrame, pieces: Pieces, text: str = "text", size: int = DICTIONARY) -> dict[str, bytes]:
    """The ``size`` most frequent words of the texts with their piece ids, through the lattice."""
    words = word_counts(docs, pieces, text).where(F.length("word") <= MAX_WORD)
    # The words are few bytes but much work, so their number of tasks is given and not left to their size.
    tasks = 4 * docs.sparkSession.sparkContext.defaultParallelism
    top = words.orderBy(F.desc("n"), "word").limit(size).select("word").repartition(tasks, "word")
    found = encode_words(top, piece_table(docs.sparkSession, pieces), pieces.unigram).where("pieces is not null").toArrow()
    return {word: pieces.spell(symbols) for word, symbols in zip(found["word"].to_pylist(), found["pieces"].to_pylist())}


def encode_texts(docs: DataFrame, pieces: Pieces, text: str = "text", into: str = "piece_ids") -> DataFrame:
    """The documents with the ids of their pieces in a new column ``into`` (array of int).

    The ids are those of the SentencePiece library for the same model, without begin and end. A null text
    has null ids, an empty one none. Repeated rows and null ids are encoded like all others, and an empty table gives an empty result. Other columns stay as they are; one already called ``into`` is replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(_Dictionary(word_dictionary(docs, pieces, text), pieces))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find, get = re.compile(shared.value.pieces.pattern).findall, shared.value.__getitem__
        for values in batches:
            ids, ends, first = bytearray(), [0], 0
            for row, value in enumerate(values, 1):
                ids += b"".join(map(get, find(prepared(value.as_py() or ""))))
                ends.append(len(ids) // 4)
                if len(ids) >= PORTION or row == len(values):
                    nulls = values.slice(first, row - first).is_null()
                    yield pa.ListArray.from_arrays(_numbers(np.array(ends, np.int32), pa.int32()), _numbers(np.frombuffer(ids, np.int32), pa.int32()), mask=nulls)
                    ids, ends, first = bytearray(), [0], row

    # A deterministic function would be put into every later Python function that reads its column, and run again there.
    return docs.withColumn(into, F.arrow_udf(encode, "array<int>").asNondeterministic()(F.col(text)))


def decode_ids(pieces: Pieces, ids: np.ndarray) -> str:
    """The text of piece ids: bytes put together, marks turned into spaces, the added first space dropped."""
    spelled = {i: bytes([b]) for b, i in enumerate(pieces.bytes)}
    return _decode([spelled.get(i) or n.replace(SPACE, " ").encode() for i, n in enumerate(pieces.names)], ids)


def _decode(table: list[bytes], ids: np.ndarray) -> str:
    text = b"".join(map(table.__getitem__, ids.tolist())).decode(errors="replace")
    return text[1:] if text.startswith(" ") else text


def decode_texts(encoded: DataFrame, pieces: Pieces, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """The rows with the text of their piece ids in a new column ``into``; null ids give a null text.

    Texts come back as they were, but for the mark U+2581 itself, which becomes a space.
    """
    spelled = {i: bytes([b]) for b, i in enumerate(pieces.bytes)}
    shared = encoded.sparkSession.sparkContext.broadcast([spelled.get(i) or n.replace(SPACE, " ").encode() for i, n in enumerate(pieces.names)])

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            texts, held, first = [], 0, 0
            for row, value in enumerate(values, 1):
                texts.append(_decode(shared.value, np.from_dlpack(value.values)).encode() if value.is_valid else b"")
                held += len(texts[-1])
                if held >= PORTION or row == len(values):
                    yield pc.if_else(values.slice(first, row - first).is_valid(), _strings(texts), pa.scalar(None, pa.string()))
                    texts, held, first = [], 0, row

    return encoded.withColumn(into, F.arrow_udf(decode, "string")(F.col(ids)))
