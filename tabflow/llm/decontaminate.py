"""Benchmark passages in training documents, found by winnowing.

Hashes of ``GRAM`` consecutive words are taken over every text, and of every
``SPREAD`` neighbouring hashes the smallest is kept.  Two texts that share
``WINDOW`` words in a row therefore share a kept hash.  Kept hashes of documents
and benchmark items are joined; around each hit the documents' own words are
then compared with the items' windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import lower_ascii, row_key, stored

WINDOW = 13
GRAM = 5
SPREAD = WINDOW - GRAM + 1
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(WORD), F.lit(0))


def places(size: Column, width: int) -> Column:
    """Where runs of ``width`` of ``size`` elements can begin, from 1."""
    return F.when(size >= width, F.sequence(F.lit(1), size - (width - 1))).otherwise(F.array().cast("array<int>"))


def grams(tokens: Column, width: int) -> Column:
    return F.transform(places(F.size(tokens), width), lambda i: F.xxhash64(F.slice(tokens, i, width)))


def winnowed(hashes: Column) -> Column:
    """The smallest hash of every ``SPREAD`` neighbours."""
    return F.array_distinct(F.transform(places(F.size(hashes), SPREAD), lambda i: F.array_min(F.slice(hashes, i, SPREAD))))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each distinct ``window`` of the items, and the ``items`` it occurs in.

    An item with fewer than ``WINDOW`` words, but not none, is one window.
    """
    tokens = benchmark.select("item_id", words(F.col("text")).alias("tokens")).where(F.size("tokens") > 0)
    whole = F.array(F.col("tokens"))
    parts = F.transform(places(F.size("tokens"), WINDOW), lambda i: F.slice(F.col("tokens"), i, WINDOW))
    return (tokens.select("item_id", F.explode(F.when(F.size("tokens") < WINDOW, whole).otherwise(parts)).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("items")))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document lies inside windows of benchmark items.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    an occurring window), ``item_ids`` (sorted as strings), ``contaminated``
    (hit words are at least a twentieth) and the row's ``key``.  Null texts have no words, in either
    table; null item ids are not listed.  Other columns are ignored.
    """
    windows = stored(benchmark_windows(benchmark), "windows")
    short = sorted(row["n"] for row in windows.select(F.size("window").alias("n")).distinct().collect() if row["n"] < WINDOW)
    tokens = benchmark.select(words(F.col("text")).alias("tokens"))
    whole = windows.where(F.size("window") < WINDOW).select(F.xxhash64("window").alias("hash"))
    wanted = stored(tokens.select(grams(F.col("tokens"), GRAM).alias("hashes"))
                    .select(F.explode(winnowed(F.col("hashes"))).alias("hash")).union(whole).distinct(), "benchmark_hashes")

    keyed = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"), "text")
    hashed = keyed.select("doc_id", "key", words(F.col("text")).alias("tokens")).select(
        "doc_id", "key", F.size("tokens").cast("long").alias("n_words"), grams(F.col("tokens"), GRAM).alias("hashes"),
        F.array_distinct(F.concat(F.array().cast("array<bigint>"), *[grams(F.col("tokens"), n) for n in short])).alias("all_short"))
    kept = stored(hashed.select("doc_id", "key", "n_words", F.concat(winnowed(F.col("hashes")), "all_short").alias("kept")),
                  "document_hashes")
    hits = stored(kept.select("key", F.explode("kept").alias("hash")).join(wanted, "hash")
                  .groupBy("key").agg(F.collect_set("hash").alias("hits")), "hits")

    found = keyed.select("key", "text").join(hits, "key").select("key", "hits", words(F.col("text")).alias("tokens"))

    def begins(width: int, gram: int) -> Column:
        """Where windows of ``width`` words around a hit of ``gram`` words begin."""
        size = F.size("tokens")
        at = F.filter(places(size, gram), lambda i: F.array_contains("hits", F.xxhash64(F.slice("tokens", i, gram))))
        around = F.transform(at, lambda i: F.filter(F.sequence(i - (width - gram), i),
                                                    lambda s: (s >= 1) & (s + (width - 1) <= size)))
        return F.transform(F.array_distinct(F.flatten(around)),
                           lambda s: F.struct(s.alias("begin"), F.slice("tokens", s, width).alias("window")))

    spans = found.select("key", F.explode(F.concat(begins(WINDOW, GRAM), *[begins(n, n) for n in short])).alias("span"))
    matched = spans.select("key", "span.*").join(windows, "window").groupBy("key").agg(
        F.array_sort(F.collect_set(F.struct("begin", (F.col("begin") + F.size("window")).alias("end")))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("last")),
        lambda done, span: F.struct(
            (done.n + F.greatest(F.lit(0), span.end - F.greatest(span.begin, done.last))).alias("n"),
            F.greatest(done.last, span.end).alias("last")))
    results = matched.select("key", covered.n.cast("long").alias("n_hit"),
                             F.array_sort(F.col("items").cast("array<string>")).alias("item_ids"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return kept.select("doc_id", "key", "n_words").join(results, "key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"), "key")
