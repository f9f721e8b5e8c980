"""Ready-made queries of ``(spark, data_dir)`` over the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from carelake.llm import class_model, embedding_dedup, language_id, near_dedup, quality, relative_parsing, repeated_passages as passages, sentence_pieces as pieces, source_mixing, token_counts, url_filter
from carelake.session import read_table, work_path

URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
TOKEN_LIMIT = 2048


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """One epoch of the documents with every source's share set by the square root of its size."""
    docs = read_table(spark, data_dir, "documents")
    return source_mixing.mix_sources(docs, source_mixing.temperature_weights(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents: five-word shingles, 85 % of the union shared."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives its text back."""
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = pieces.decode_texts(pieces.encode_texts(docs, model), model)
    return both.select("doc_id", "piece_ids", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, against the documents labelled good."""
    docs = read_table(spark, data_dir, "documents")
    ratio = quality.fit_ratio(docs, quality.trusted_ids(read_table(spark, data_dir, "labels")))
    return quality.judge_quality(docs, ratio)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-based language-model score of every document, a seventh of them held out of training."""
    return class_model.score_held_out(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, a quarter of them held out of training."""
    return language_id.identify_held_out(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the lower-casing word BPE vocabulary, starting from an empty cache."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(docs, model, work_path(spark, "token-counts"), by_word=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links, component and representative of every vector at cosine 0.93 within its label."""
    return embedding_dedup.link_embeddings(read_table(spark, data_dir, "embeddings"), 0.93)


def relative_parses(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 20-word windows that stand earlier in the corpus."""
    parsed = relative_parsing.parse_documents(read_table(spark, data_dir, "documents"))
    return parsed.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's url."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)
