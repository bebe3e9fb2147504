"""A reproducible shuffle of a table into shards of equal row counts.

Rows get global numbers in an order that depends on their values alone.  A
Feistel permutation scatters the numbers; a number that leaves the range
walks on through the permutation until it is back inside.  Shard and slot
follow from the permuted number, so they can be computed for any row number
without looking at other rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
BUCKETS = 16_384


def permuted(number: str, n: int, seed: int) -> str:
    """SQL for the place of row ``number`` in a seeded permutation of ``0 .. n-1``.

    The numbers are split over a grid of about ``sqrt(n)`` rows that holds
    fewer than ``sqrt(n)`` places beyond ``n``.  A walk therefore ends within
    that many steps, and 64 steps fail to end it with a chance below 1e-60
    for large tables; the query then stops with an error.
    """
    high = max(1, math.isqrt(max(n - 1, 0)) + 1)
    low = max(1, -(-n // high))
    walks = min(high * low - n + 1, 64)
    left, right = f"(y div {low}L)", f"(y % {low}L)"
    mixed = (f"CASE WHEN r % 2 = 0 THEN ({left} + pmod(xxhash64({right}, r, {seed}L), {high}L)) % {high}L * {low}L + {right} "
             f"ELSE {left} * {low}L + ({right} + pmod(xxhash64({left}, r, {seed}L), {low}L)) % {low}L END")
    once = f"aggregate(sequence(1, {ROUNDS}), x, (y, r) -> {mixed})"
    walk = f"aggregate(sequence(1, {walks}), {number}, (x, w) -> CASE WHEN w > 1 AND x < {n}L THEN x ELSE {once} END)"
    return f"aggregate(array({walk}), 0L, (s, x) -> CASE WHEN x < {n}L THEN x ELSE raise_error('walk too long') END)"


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a gapless global ``row_number`` from 0, the same on every run.

    Numbers follow hash buckets of the values and the values' order within a
    bucket, so no task sorts more than a bucket.  Equal rows are counted
    first and numbered together.
    """
    names = rows.columns
    distinct = rows.groupBy(*names).agg(F.count("*").alias("_copies")).withColumn(
        "_bucket", F.pmod(F.xxhash64(*names), F.lit(BUCKETS)))
    within = Window.partitionBy("_bucket").orderBy(*names).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = distinct.groupBy("_bucket").agg(F.sum("_copies").alias("_rows")).select(
        "_bucket", F.coalesce(F.sum("_rows").over(across), F.lit(0)).alias("_start"))
    first = F.col("_start") + F.coalesce(F.col("_before"), F.lit(0))
    return (distinct.withColumn("_before", F.sum("_copies").over(within)).join(starts, "_bucket")
            .select(*names, F.explode(F.sequence(first, first + F.col("_copies") - 1)).alias("row_number")))


def shuffled_shards(rows: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """``rows`` dealt to ``shards`` shards in a seeded random order.

    Adds ``row_number``, ``shard`` and ``slot`` (gapless from 0 within the
    shard); columns of these names in the input are replaced.  Shard sizes
    differ by one row at most.  Every column takes part in the order, so pass
    narrow rows.  Nulls and repeated rows are ordinary values; an empty table
    gives an empty result.
    """
    rows = rows.drop("row_number", "shard", "slot")
    place = F.expr(permuted("row_number", rows.count(), seed))
    return (numbered(rows).withColumn("_place", place)
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.expr(f"_place div {shards}")).drop("_place"))
