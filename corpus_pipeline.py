"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Every stage takes ``(spark, docs, data_dir)``, where ``docs`` is what the stage before it kept and
``data_dir`` holds the tables, and returns a DataFrame. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from carelake.llm import near_dedup, quality, repeated_passages, sentence_pieces, source_mixing
from carelake.llm.tables import stored
from carelake.session import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    trusted = quality.trusted_ids(read_table(spark, data_dir, "labels"))
    return quality.keep_quality(docs, quality.fit_ratio(docs, trusted))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies: 80 % or more of their five-word shingles shared."""
    return near_dedup.drop_near_duplicates(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; ``n_chars`` follows the text."""
    return repeated_passages.without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that every source's share follows the square root of its size, in random order."""
    return source_mixing.mix_sources(docs, source_mixing.temperature_weights(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add every document's piece ids under the 32,000-piece model of ``TOKENIZER_DIR``."""
    model = sentence_pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return sentence_pieces.encode_texts(docs, model)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("sentence pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; every result is written and read again as the next stage's input."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
