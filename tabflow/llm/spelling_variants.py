"""Words that differ by one letter, found through pairs of trie nodes.

Every beginning of a word is a node of one trie, and every ending a node of a
second trie over the reversed words.  The node before a letter and the node after
it say what is left of the word without that letter.  Two words that share such a
pair differ in this letter only; a word whose own beginning and ending meet in the
pair lacks the letter.  So all neighbours follow from equal pairs of integers.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.common import stored

LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A form is this many times as frequent as the word that it replaces.
FORM_RATIO = 5
#: One in so many words of a document loses a letter.
TYPO_RATE = 199
#: Distinct words that a task counts before it passes its counts on.
HELD_WORDS = 300_000
#: Words whose trie nodes one task numbers, about.
RANGE_WORDS = 200_000
#: Letters of the words that divide these ranges, at most.
SPLIT_LETTERS = 32

#: Latin-1 letters stay, with A-Z in lower case; anything else parts words.
_LETTERS = bytes(b if b >= 192 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[bytes, int] = {}

    def counted() -> pa.RecordBatch:
        words = pa.array([word.decode("latin-1") for word in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            own: dict[bytes, int] = {}
            for word in (text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split():
                if len(word) >= LEAST_LETTERS:
                    own[word] = own.get(word, 0) + 1
            start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
            for word, n in own.items():
                drawn = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                if drawn % TYPO_RATE == 0:
                    at = drawn % len(word)
                    word = word[:at] + word[at + 1:]
                    if len(word) < LEAST_LETTERS:
                        continue
                counts[word] = counts.get(word, 0) + n
        if len(counts) > HELD_WORDS:
            yield counted()
            counts.clear()
    yield counted()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and occurrences ``n`` of all words with enough letters and occurrences.

    Words are runs of Latin-1 letters, with A-Z in lower case.  In one of
    ``TYPO_RATE`` words of a document, drawn by a checksum, one letter is left out.
    """
    partial = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_count_words, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _splits(words: DataFrame, column: str) -> list[str]:
    """Words that divide all words into ranges of about ``RANGE_WORDS``, from a sample of 40 a range."""
    ranges = words.count() // RANGE_WORDS
    if not ranges:
        return []
    sample = words.orderBy(F.xxhash64(column)).limit(40 * (ranges + 1)).select(F.substring(column, 1, SPLIT_LETTERS).alias("w"))
    return sorted({row["w"] for row in sample.orderBy("w").collect()[40::40]})


def trie_nodes(words: DataFrame, column: str) -> DataFrame:
    """``word`` and ``nodes``: the trie nodes that ``column`` passes, from the root to the whole word.

    The words are divided into sorted ranges, and each range numbers its own nodes.
    Only beginnings of the words between two ranges occur in several ranges; these
    few nodes are numbered beforehand, below zero.  The root is 0.
    """
    splits = _splits(words, column)
    shared = {"": 0}
    for split in splits:
        for size in range(1, len(split) + 1):
            shared.setdefault(split[:size], -len(shared))

    @F.pandas_udf("int")
    def range_of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: bisect_right(splits, text)).astype("int32")

    def number(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("text")
        following, last, path, found = (int(key[0]) << 40) + 1, "", [0], []
        for text in group["text"]:
            path = path[:len(commonprefix([last, text])) + 1]
            for size in range(len(path), len(text) + 1):
                node = shared.get(text[:size]) if size <= SPLIT_LETTERS else None
                if node is None:
                    node, following = following, following + 1
                path.append(node)
            found.append(path)
            last = text
        return pd.DataFrame({"word": group["word"], "nodes": found})

    return (words.select("word", F.col(column).alias("text")).withColumn("range", range_of("text"))
            .groupBy("range").applyInPandas(number, "word string, nodes array<long>"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``word``, ``near`` that differ by one inserted, deleted or replaced letter, in both directions."""
    both = words.select("word", F.reverse("word").alias("reversed"))
    ahead = trie_nodes(both, "word").withColumnRenamed("nodes", "before")
    behind = trie_nodes(both, "reversed").select("word", F.reverse("nodes").alias("after"))
    paths = stored(ahead.join(behind, "word"), "trie_nodes")
    size = F.length("word")

    def node(column: str, at: Column) -> Column:
        return F.element_at(column, at)

    # The same letter twice in a row leaves the same rest, so only the first of them may be inserted or deleted.
    skipped = stored(paths.select("word", F.explode(F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(
        node("before", i).alias("before"), node("after", i + 1).alias("after"),
        ((i == 1) | (F.substring("word", i, F.lit(1)) != F.substring("word", i - 1, F.lit(1)))).alias("first")))).alias("at"))
        .select("word", "at.*"), "skipped")
    met = paths.select(F.col("word").alias("near"), F.explode(F.transform(F.sequence(F.lit(1), size + 1), lambda i: F.struct(
        node("before", i).alias("before"), node("after", i).alias("after")))).alias("at")).select("near", "at.*")
    replaced = skipped.join(skipped.select(F.col("word").alias("near"), "before", "after"), ["before", "after"]).where("word <> near")
    shorter = stored(skipped.where("first").join(met, ["before", "after"]).select("word", "near"), "shorter")
    return replaced.select("word", "near").unionByName(shorter).unionByName(
        shorter.select(F.col("near").alias("word"), F.col("word").alias("near")))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the links from ``word`` to ``form`` end.

    Links must not run in circles.  Each round doubles the length of the steps.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        reached = stored(reached, "roots")
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = reached.join(further, "root", "left")
        if longer.where("further IS NOT NULL").isEmpty():
            return reached
        reached = longer.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Group the words of all documents with the more common words that they misspell.

    Returns each word of ``word_counts`` once: ``word``, ``n``, ``n_near`` (words that
    differ by one letter), ``form`` (the most frequent of these, the first in
    code-point order among equals, if it is ``FORM_RATIO`` times as frequent as the
    word), ``form_n`` and ``root`` (the last form of forms, or the word itself).

    Null texts have no words.  Repeated rows count each time, a null ``doc_id`` is
    written as nothing in the checksum, and other columns are ignored.  An empty
    table gives no rows.
    """
    words = stored(word_counts(docs), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # The smallest of (-n, word) is the most frequent word, and the first of those that tie.
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    form_n = -F.col("best.minus_n")
    fits = form_n >= FORM_RATIO * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(fits, F.col("best.near")).alias("form"), F.when(fits, form_n).alias("form_n")), "forms")
    ends = roots(formed.where("form IS NOT NULL"))
    return formed.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
