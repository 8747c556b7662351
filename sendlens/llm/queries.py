"""The operators applied to whole tables, with production parameters.

Each function takes (spark, folder), reads the folder's tables and returns one row for each
document, page, piece or hit, as its docstring says.  Tokenizer files come from the folder
that the environment variable TOKENIZER_DIR names for the driver program.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_bpe, importance_resampling, jaccard_join, near_duplicates, packing, page_text, quality_classifier, quality_rules, repeated_bytes, repeated_words, top_k, url_rules


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's byte-level BPE ids and of their decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return byte_bpe.encode_texts(_table(spark, folder, "documents"), ranks, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    model = tokenizer_file("word_bpe_49k.json").decode()
    return packing.pack(_table(spark, folder, "documents"), model).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", F.col("queue").alias("source")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product."""
    return top_k.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_rules.judge_urls(_table(spark, folder, "pages"))


def check_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    return quality_rules.apply_rules(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


# A document's fold, from its id alone: fold 0 is never learned from.
LABEL_FOLDS = 5
GOOD_SCORE = 0.3


def label_fold() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % LABEL_FOLDS


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, by a model that has not seen the held-out labels."""
    scored = quality_classifier.score_documents(
        _table(spark, folder, "documents"), _table(spark, folder, "labels"), label_fold() != 0
    )
    return scored.select(
        "doc_id", (label_fold() == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, by shingles of two words."""
    return near_duplicates.find_components(_table(spark, folder, "documents"), shingle_words=2)


def remove_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words that are found elsewhere too."""
    return repeated_words.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 400 bytes that are found elsewhere too."""
    return repeated_bytes.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        (F.size("spans") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = page_text.extract_text(_table(spark, folder, "pages"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def draw_benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the quarter drawn by it."""
    return importance_resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents linked by shingles of five words: each one's component and number of links."""
    return jaccard_join.join_similar(_table(spark, folder, "documents"))
