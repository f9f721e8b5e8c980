"""Token counts with a digest cache: a text is encoded once per tokenizer version, ever.

Counts are stored under the digest of the normalised text and the digest of the tokenizer's file. A run
joins its texts' digests to the stored counts, encodes one copy of each text that is missing, and appends
those counts.

Some tokenizers drop white space and encode every word for itself. For them the words of a text are counted one by
one and each task keeps the counts of the words it has met, so that only new words are encoded.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carelake.llm.tables import stored

# Words whose counts a task keeps at most; beyond that it starts afresh.
KNOWN_WORDS = 1 << 19
CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def _encoder(name: str, model: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to their token counts, without begin, end or added special tokens."""
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def word_counter(counts: Callable[[list[str]], list[int]]) -> Callable[[list[bytes]], list[int]]:
    """Token counts of texts (UTF-8) as the sum over their words, for tokenizers that drop white space."""
    known: dict[bytes, int] = {}

    def count(texts: list[bytes]) -> list[int]:
        words = [text.split() for text in texts]
        new = list({word for text in words for word in text if word not in known})
        if len(known) + len(new) > KNOWN_WORDS:
            known.clear()
            new = list({word for text in words for word in text})
        for cut in range(0, len(new), 1024):
            part = new[cut : cut + 1024]
            known.update(zip(part, counts([word.decode() for word in part])))
        return [sum(map(known.__getitem__, text)) for text in words]

    return count


def cached_counts(cache: DataFrame, version: str) -> DataFrame:
    """``(digest, n_tokens)`` of one tokenizer version; a digest stored twice by runs side by side counts once."""
    return cache.where(F.col("tokenizer") == version).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _digests(docs: DataFrame, by_word: bool) -> DataFrame:
    """``(doc_id, mark, n_bytes, digest)`` of ``(doc_id, mark, text)``; texts with the same words are alike if ``by_word``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            digests = [hashlib.sha256(b" ".join(text.split()) if by_word else text).digest() for text in texts]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["mark"], pa.array(map(len, texts), pa.int64()), pa.array(digests, pa.binary())], ["doc_id", "mark", "n_bytes", "digest"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, mark long, n_bytes long, digest binary")


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str, doc_id: str = "doc_id", text: str = "text", by_word: bool = False) -> DataFrame:
    """Per document: ``doc_id, n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer_file`` is a ``tokenizers`` .json or a ``sentencepiece`` .model, read on the driver and sent
    to the tasks. ``cache_path`` is a shared folder of stored counts, made when missing; only missing counts
    are appended to it. ``by_word`` is for tokenizers that drop white space and encode each word for itself.
    A null text is empty and has no tokens. Null ids and repeated rows are counted like all others, and an empty table
    gives an empty result.
    """
    with open(tokenizer_file, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model).hexdigest()
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")).withColumn("mark", F.xxhash64("text"))
    keys = stored(_digests(rows, by_word), "text-digests")

    # Opening the cache for append first makes an empty one readable.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    first = F.min(F.struct("mark", "doc_id")).alias("first")
    one = keys.groupBy("digest").agg(first).join(cached_counts(cache, version), "digest", "left_anti")
    one = one.select("digest", F.col("first.mark").alias("one_mark"), F.col("first.doc_id").alias("one_id"))
    missing = rows.join(one, (F.col("mark") == F.col("one_mark")) & F.col("doc_id").eqNullSafe(F.col("one_id")))

    name, shared = os.path.basename(tokenizer_file), spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = None
        for batch in batches:
            if counts is None:
                counts = _encoder(name, shared.value)
                counts = word_counter(counts) if by_word else counts
            found: list[int] = []
            for start in range(0, len(batch), 64):
                part = batch["text"].slice(start, 64)
                found += counts((part.cast(pa.large_binary()) if by_word else part).to_pylist())
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(found, pa.int64())], ["digest", "n_tokens"])

    fresh = missing.select("text", "digest").mapInArrow(encode, "digest binary, n_tokens long")
    fresh.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache_path)

    known = cached_counts(spark.read.schema(CACHE_SCHEMA).parquet(cache_path), version)
    return keys.join(known, "digest").select("doc_id", "n_bytes", "n_tokens")
