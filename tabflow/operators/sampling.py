"""Reproducible sampling: exact per-group indexes, oversampling and splits.

Randomness comes from a seeded 64-bit hash of row values instead of
``rand()``, so the same seed gives the same rows under any partitioning,
row order or executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import stable_hash

# Rows are spread over this many hash buckets before they are numbered, so
# numbering a group never sends the whole group to one task: each task
# numbers one bucket of one group, and bucket offsets come from a small
# table of per-bucket counts.
INDEX_BUCKETS = 1 << 16

# Generated copies are produced in chunks of at most this many rows per
# generator row, so no task expands an unbounded deficit on its own.
DRAW_CHUNK = 100_000


def row_hash(seed: int, cols: Sequence[str | Column]) -> Column:
    return stable_hash(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def indexed_within(df: DataFrame, group_cols: Sequence[str], order_hash: Column,
                   tiebreak: Sequence[str], out: str = "_idx",
                   buckets: int = INDEX_BUCKETS, size: str | None = None) -> DataFrame:
    """Number the rows of each group 0, 1, ... in a pseudo-random order.

    The order is (hash bucket, hash, ``tiebreak``): deterministic, and
    uniform when ``order_hash`` is a seeded hash.  Rows equal in every
    tie-break column are interchangeable, so their relative order does not
    change the result.  ``size`` names a column for the number of rows in the group.
    """
    groups = list(group_cols)
    keyed = df.withColumn("_h", order_hash).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    counts = keyed.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = [F.sum("_n").over(Window.partitionBy(*groups)).alias(size)] if size else []
    offsets = counts.select(*groups, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"), *sizes)
    within = Window.partitionBy(*groups, "_b").orderBy("_h", *tiebreak)
    numbered = keyed.withColumn("_rn", F.row_number().over(within) - 1)
    return (numbered.join(offsets, [*groups, "_b"], "inner")
                    .withColumn(out, (F.col("_rn") + F.col("_off")).cast("bigint"))
                    .drop("_h", "_b", "_rn", "_off"))


def class_sizes(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))


#: Copies of one row that may share a join key.
COPIES_PER_KEY = 10_000


def oversample(df: DataFrame, label: str, seed: int = 0, target: int | None = None,
               copy_col: str = "copy_no") -> DataFrame:
    """Keep every row (``copy_no`` 0) and add uniform draws with replacement.

    Each class gains ``target - size`` copies (``target`` defaults to the
    largest class), numbered ``1..deficit``; copy ``j`` of class ``c`` is
    row ``hash(seed, c, j) mod size`` of that class.  Draws are generated
    in bounded chunks and matched to rows by an equi-join on
    (class, row index), so neither a large class nor a large deficit lands
    on one task.  Rows of a rare class, which get very many copies each, are
    repeated first, so that their copies are spread over several keys.
    """
    sizes = class_sizes(df, label)
    if target is None:
        row = sizes.agg(F.max("_size").alias("m")).first()
        target = int(row["m"]) if row and row["m"] is not None else 0
    cols = df.columns
    deficits = (sizes.withColumn("_deficit", F.lit(target) - F.col("_size")).where(F.col("_deficit") > 0)
                     .withColumn("_parts", F.ceil(F.col("_deficit") / F.col("_size") / COPIES_PER_KEY)))
    chunks = deficits.select(
        label, "_size", "_deficit", "_parts",
        F.explode(F.sequence(F.lit(0), ((F.col("_deficit") - 1) / DRAW_CHUNK).cast("bigint"))).alias("_chunk"))
    draws = chunks.repartition(F.col(label), F.col("_chunk")).select(
        label, "_size", "_parts",
        F.explode(F.sequence(F.col("_chunk") * DRAW_CHUNK + 1,
                             F.least(F.col("_deficit"), (F.col("_chunk") + 1) * DRAW_CHUNK))).alias(copy_col))
    draws = draws.withColumns({"_idx": F.pmod(row_hash(seed, [label, copy_col]), F.col("_size")),
                               "_part": F.pmod(F.col(copy_col), F.col("_parts"))})
    numbered = indexed_within(df, [label], row_hash(seed, cols), cols)
    repeated = numbered.join(deficits.select(label, "_parts"), label).withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)))
    copies = draws.drop("_parts").join(repeated, [label, "_idx", "_part"], "inner").select(*cols, F.col(copy_col).cast("int"))
    originals = df.withColumn(copy_col, F.lit(0))
    return originals.unionByName(copies)


def random_split(df: DataFrame, key_cols: Sequence[str], test_fraction: float = 0.2, seed: int = 42,
                 out: str = "split") -> DataFrame:
    """Mark exactly ``ceil(test_fraction * n)`` rows 'test', the rest 'train'.

    Unstratified: rows are ranked by a seeded hash of ``key_cols`` (ties by
    all columns) with a distributed exact index, and the first ranks are
    the test side.  The number of rows comes with the ranks, so ``df`` isn't counted apart.
    """
    share = Fraction(str(test_fraction))
    numbered = indexed_within(df, [], row_hash(seed, key_cols), df.columns, out="_rank", size="_rows")
    tested = F.col("_rank") * share.denominator < F.col("_rows") * share.numerator
    return numbered.withColumn(out, F.when(tested, F.lit("test")).otherwise(F.lit("train"))).drop("_rank", "_rows")
