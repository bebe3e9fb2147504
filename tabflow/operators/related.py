"""Items that are seen by the same users more often than chance allows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Items of one user that are paired in one piece; busier users are divided.
PIECE = 1000


def log_likelihood(both: Column, left: Column, right: Column, total: Column) -> Column:
    """Dunning's log-likelihood ratio of two events that occur ``both``, ``left`` and ``right`` times in ``total``."""
    def part(n: Column, row: Column, column: Column) -> Column:
        return F.when(n > 0, n * F.ln(n.cast("double") * total / (row.cast("double") * column))).otherwise(0.0)

    return 2 * (part(both, left, right) + part(left - both, left, total - right) + part(right - both, total - left, right)
                + part(total - left - right + both, total - left, total - right))


def shared_users(seen: DataFrame) -> DataFrame:
    """``item``, ``other`` (the larger id) and ``shared`` for all items that at least two users saw.

    ``seen`` has one row per ``user`` and ``item``.  A pair needs two users, so one user
    may be left out when pairs are looked for: the busiest, who would add the most.  Whether
    that user saw both is added afterwards.  Other users' items are paired in pieces.
    """
    sizes = seen.groupBy("user").agg(F.count("*").alias("items"))
    busiest = sizes.agg(F.max_by("user", F.struct("items", "user")).alias("user"))
    pieces = F.ceil(F.col("items") / PIECE).cast("int")
    rest = seen.join(sizes, "user").join(busiest, "user", "left_anti")  # one row
    left = rest.select("user", F.pmod(F.xxhash64("item"), pieces).cast("int").alias("piece"), "item")
    right = rest.select("user", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"), F.col("item").alias("other"))
    pairs = left.join(right, ["user", "piece"]).where("item < other").groupBy("item", "other").agg(F.count("*").alias("n"))
    also = seen.join(busiest, "user", "left_semi")
    return (pairs.join(also.select("item", F.lit(1).alias("_item")), "item", "left")
            .join(also.select(F.col("item").alias("other"), F.lit(1).alias("_other")), "other", "left")
            .select("item", "other", (F.col("n") + F.coalesce(F.col("_item") * F.col("_other"), F.lit(0))).alias("shared"))
            .where("shared >= 2"))


def related_items(impressions: DataFrame, user: str, item: str, most: int = 10) -> DataFrame:
    """For each item, up to ``most`` others with the strongest association through shared users.

    Returns ``item``, ``related_item``, ``rank``, ``shared_users`` and ``score``, the
    log-likelihood ratio to 6 decimals.  Two users at least must have seen both items, and
    more than if the items were independent.  Rows without a user or item don't count.
    """
    seen = impressions.select(F.col(user).alias("user"), F.col(item).alias("item")).dropna().distinct()
    users = seen.groupBy("item").agg(F.count("*").alias("users"))
    total = seen.agg(F.count_distinct("user").alias("total"))
    a, b, k, n = (F.col(c) for c in ("item_users", "other_users", "shared", "total"))
    scored = (shared_users(seen).join(users.withColumnRenamed("users", "item_users"), "item")
              .join(users.select(F.col("item").alias("other"), F.col("users").alias("other_users")), "other")
              .join(total).where(k * n > a * b)  # one row
              .select("item", "other", "shared", F.round(log_likelihood(k, a, b, n), 6).alias("score")))
    ends = F.array(F.struct(F.col("item"), F.col("other").alias("related_item")),
                   F.struct(F.col("other").alias("item"), F.col("item").alias("related_item")))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "related_item")
    return (scored.select("shared", "score", F.inline(ends)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("item", "related_item", "rank", F.col("shared").alias("shared_users"), "score"))
