"""The corpus jobs with their production settings, over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import (common, decontaminate, divergence, exact_dedup, fingerprints, language_id, lm_scoring, near_dedup,
                         packing, quality, sharding, substring_dedup, token_counts)
from tabflow.llm import spelling_variants as word_variants
from tabflow.sources.tables import load_table

SHARDS = 40
#: A document is good enough from this score on.
LEAST_QUALITY = 0.7
#: One document in four is kept for checking models, one in ten for the language model.
LEARNABLE = "coalesce(crc32(cast(doc_id AS string)) % 4 <> 2, false)"
LM_HELD_OUT = "crc32(cast(doc_id AS string)) % 10 = 0"


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file that marks word ends; its folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have identical texts, and which one of each group stays."""
    return exact_dedup.exact_duplicates(load_table(spark, data_dir, "documents")).drop("key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from labelled ones."""
    scored = quality.quality_scores(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"), LEARNABLE)
    return scored.select("doc_id", common.held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many word pieces each document has."""
    return token_counts.token_counts(load_table(spark, data_dir, "documents"),
                                     token_counts.word_end_vocabulary(tokenizer_json()))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without long strings that occur twice."""
    spans = F.col("spans")
    size = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + F.element_at(s, 2) - F.element_at(s, 1))
    return substring_dedup.without_repeats(load_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size(spans).cast("long").alias("n_spans"),
        F.col("sha256").alias("kept_sha256"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in a reproducible random order, dealt to shards of equal counts."""
    text = F.coalesce("text", F.lit(""))
    rows = load_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shuffled_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.packed_documents(load_table(spark, data_dir, "documents"), tokenizer_json()).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with almost the same four-word shingles."""
    return near_dedup.near_duplicates(load_table(spark, data_dir, "documents"), width=4, radius=4).drop("kept", "key")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from the ``lang`` column."""
    found = language_id.languages(load_table(spark, data_dir, "documents"), LEARNABLE)
    return found.select("doc_id", common.held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score", "accepted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of the others."""
    return lm_scoring.scores(load_table(spark, data_dir, "documents"), LM_HELD_OUT)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    found = decontaminate.contamination(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated")


def fingerprint_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they stay after an edit."""
    return fingerprints.edit_likeness(load_table(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which sources of a language write differently, and by which words."""
    return divergence.source_divergence(load_table(spark, data_dir, "documents"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of the corpus, each with the more common word that it misspells."""
    return word_variants.spelling_variants(load_table(spark, data_dir, "documents"))
