"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that its predecessor kept and returns them
with the same columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm import decontaminate, exact_dedup, near_dedup, packing, quality, queries
from tabflow.llm.common import stored, without_dropped
from tabflow.sources.tables import load_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scored = quality.quality_scores(docs, load_table(spark, data_dir, "labels"), queries.LEARNABLE)
    return without_dropped(docs, scored.select("key", (F.col("score") >= queries.LEAST_QUALITY).alias("kept")))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of those with the same text."""
    return without_dropped(docs, exact_dedup.exact_duplicates(docs), once=True)


def no_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return without_dropped(docs, near_dedup.near_duplicates(docs, width=4, radius=4), once=True)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    found = decontaminate.contamination(docs, load_table(spark, data_dir, "benchmark"))
    return without_dropped(docs, found.select("key", (~F.col("contaminated")).alias("kept")))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences of 2048 tokens."""
    return packing.packed_documents(docs, queries.tokenizer_json())


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", distinct_texts),
    ("near duplicates", no_near_copies),
    ("decontamination", no_benchmark_text),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored before the next stage."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
