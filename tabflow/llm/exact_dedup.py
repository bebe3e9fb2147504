"""Exact deduplication by content-defined chunk recipes.

Every text is cut at sentence ends and line breaks into chunks of at least
``MIN_CHUNK`` characters.  A chunk's identifier is its 64-bit hash, verified
against the chunk texts themselves: where two different chunks share a hash,
the text joins the identifier.  Documents are equal when their ordered
identifier lists are, so long texts never take part in a join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import lower_ascii, row_key, stored

MIN_CHUNK = 512
MAX_CHUNK = 8192
CHUNK_PATTERN = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?[.!?\n]|.{{1,{MAX_CHUNK}}}"


def chunks(text: Column) -> Column:
    """The text cut into chunks; joined together they are the text again."""
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def ambiguous_hashes(texts: DataFrame, chunk_hash: Callable[[Column], Column]) -> list[int]:
    """Hashes that stand for two or more different chunks of column ``text``.

    Each distinct chunk leaves a task once.  With 64 bits such hashes are
    expected less than a thousand times in 100 TB, so the list stays small.
    """
    distinct = texts.select(F.explode(chunks(F.col("text"))).alias("chunk")).select(
        chunk_hash(F.col("chunk")).alias("hash"), "chunk").distinct()
    shared = distinct.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    return [row["hash"] for row in shared.select("hash").collect()]


def exact_duplicates(docs: DataFrame, chunk_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Groups of documents whose texts are identical after lower-casing A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the largest doc_id
    of the group), ``group_size``, ``kept``, ``text_sha256`` and the row's ``key``.
    Exactly one row of a group is kept, also among rows that repeat a doc_id.  A null text
    counts as empty, and all empty texts form one group.  A null doc_id is
    smaller than any other.  Other columns of ``docs`` are ignored; an empty
    table gives an empty result.
    """
    texts = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"), lower_ascii(F.col("text")).alias("text"))
    ambiguous = ambiguous_hashes(texts, chunk_hash)

    def identifier(chunk: Column) -> Column:
        code = chunk_hash(chunk)
        return F.struct(code.alias("hash"), F.when(code.isin(ambiguous), chunk).alias("text"))

    recipes = stored(texts.select(
        "doc_id", "key", F.sha2(F.col("text"), 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row"),
        F.transform(chunks(F.col("text")), identifier).alias("recipe")), "recipes")
    # Stored first, so that the join can split a group that holds very many rows.
    groups = stored(recipes.groupBy("recipe").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size")), "recipe_groups")
    return recipes.join(groups, "recipe").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256", "key")
