"""Uniting different spellings of one value in text columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spelling_key(text: Column) -> Column:
    """Letters and decimal digits of ``text`` in lower case; equal for spellings of one value."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{Nd}]", ""))


def commonest_spellings(df: DataFrame, col: str) -> DataFrame:
    """``text`` and ``spelling`` for each text of ``col`` that is not its value's commonest spelling.

    Ties go to the first spelling in code-point order.  Rows are counted per
    text before texts are compared, so a frequent value costs one row.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("text")).agg(F.count("*").alias("n"))
    keyed = counts.withColumn("key", spelling_key(F.col("text"))).where("key <> ''")
    best = keyed.groupBy("key").agg(F.min_by("text", F.struct(-F.col("n"), F.col("text"))).alias("spelling"))
    return keyed.join(best, "key").where("text <> spelling").select("text", "spelling")


def harmonise(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``df`` with every text of ``cols`` in the commonest spelling of its value.

    Nulls and texts without a letter or digit stay as they are.  Only the texts
    that change are joined.
    """
    out = df
    for col in cols:
        changed = commonest_spellings(df, col).select(F.col("text").alias("_text"), F.col("spelling").alias("_spelling"))
        out = (out.join(changed, F.col(col) == F.col("_text"), "left")
               .withColumn(col, F.coalesce("_spelling", col)).drop("_text", "_spelling"))
    return out.select(*df.columns)


def likely_misspellings(df: DataFrame, col: str) -> DataFrame:
    """Pairs of texts of ``col`` whose letters and digits differ by one edit at most.

    Returns ``text`` (the rarer one), ``likely`` (the more common one, the first in
    code-point order if both are equally common), ``edits`` (0 or 1), ``rows`` and
    ``likely_rows``.  Texts without a letter or digit are left out.

    Two keys within one edit are equal after one letter is left out of either or
    both.  So keys are joined on what is left of them, and only the pairs found this
    way are compared; no list of all pairs is made.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("text")).agg(F.count("*").alias("n"))
    keyed = counts.withColumn("key", spelling_key(F.col("text"))).where("key <> ''")
    size = F.length("key")
    rests = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(
        F.substring("key", F.lit(1), i - 1), F.substring("key", i + 1, size)))
    left = keyed.select("key").distinct().select("key", F.explode(F.array_distinct(F.concat(F.array("key"), rests))).alias("rest"))
    near = (left.join(left.select(F.col("key").alias("other"), "rest"), "rest").where("key < other").select("key", "other").distinct()
            .where(F.levenshtein("key", "other") == 1).select("key", "other", F.lit(1).alias("edits")))
    same = keyed.select("key", F.col("key").alias("other"), F.lit(0).alias("edits")).distinct()
    ends = F.struct((-F.col("n")).alias("minus_n"), "text")  # the smaller of two is the likelier text
    pairs = (near.unionByName(same).join(keyed.select("key", ends.alias("a")), "key")
             .join(keyed.select(F.col("key").alias("other"), ends.alias("b")), "other")
             .where((F.col("edits") == 1) | (F.col("a") < F.col("b"))))
    likely, rare = F.least("a", "b"), F.greatest("a", "b")
    return pairs.select(likely.alias("l"), rare.alias("r"), "edits").select(
        F.col("r.text").alias("text"), F.col("l.text").alias("likely"), "edits",
        (-F.col("r.minus_n")).alias("rows"), (-F.col("l.minus_n")).alias("likely_rows"))
