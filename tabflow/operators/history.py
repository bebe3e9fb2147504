"""Point-in-time purchase history of a user and an item."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USER_ITEM = ("user_id", "item_id")

# Length of the time spans a key's history is split into for the running
# purchase count; a window task holds at most this many seconds of one key.
SPAN_SECONDS = 3600


def purchase_timestamps(df: DataFrame, keys: Sequence[str] = USER_ITEM, ts: str = "context_timestamp",
                        label: str = "is_trade") -> DataFrame:
    """Purchases per key and second."""
    return (df.where(F.col(label) == 1)
              .groupBy(*keys, ts).agg(F.count(F.lit(1)).alias("purchases")))


def prior_positive_lookup(df: DataFrame, keys: Sequence[str] = USER_ITEM, ts: str = "context_timestamp",
                          label: str = "is_trade", out: str = "num_user_buy_item") -> DataFrame:
    """Per key and second, the number of strictly earlier seconds with a purchase.

    The rows are first collapsed to one per (key, second) with a flag for
    "some purchase in this second" (a map-side combined aggregate), so
    several purchases in one second count once.  A very active key is then
    split by time: the running count runs within one span of
    ``SPAN_SECONDS`` of one key (at most that many rows per window task),
    and the purchases of the key's earlier spans are added from a small
    per-(key, span) table.
    """
    # Rows with a null key or second never match a lookup row; dropping
    # them here also gives both uses of ``within`` below the same filters,
    # so Spark computes it once and reuses the exchange.
    known = F.col(ts).isNotNull()
    for k in keys:
        known = known & F.col(k).isNotNull()
    per_second = df.where(known).groupBy(*keys, ts).agg(
        F.max(F.when(F.col(label) == 1, F.lit(1)).otherwise(F.lit(0))).alias("_bought"))
    per_second = per_second.withColumn("_span", F.floor(F.col(ts) / F.lit(SPAN_SECONDS)))
    earlier = Window.partitionBy(*keys, "_span").orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    within = per_second.withColumn("_in", F.coalesce(F.sum("_bought").over(earlier), F.lit(0)))
    # A span's total is the running count after its last second.  Taking it
    # from the window's output (already partitioned by key and span) lets
    # both uses of ``within`` share one shuffle.
    spans = within.groupBy(*keys, "_span").agg(F.max(F.col("_in") + F.col("_bought")).alias("_n"))
    earlier_spans = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(*keys, "_span", F.coalesce(F.sum("_n").over(earlier_spans), F.lit(0)).alias("_off"))
    return within.join(offsets, [*keys, "_span"], "inner").select(
        *keys, ts, (F.col("_in") + F.col("_off")).cast("bigint").alias(out))


def attach_prior_positive(df: DataFrame, keys: Sequence[str] = USER_ITEM, ts: str = "context_timestamp",
                          label: str = "is_trade", out: str = "num_user_buy_item") -> DataFrame:
    """Add ``out``: distinct earlier purchase seconds of the same key."""
    lookup = prior_positive_lookup(df, keys, ts, label, out)
    return df.join(lookup, [*keys, ts], "left")


def history_lookup(prior: DataFrame, keys: Sequence[str] = USER_ITEM, col: str = "num_user_buy_item") -> DataFrame:
    """Per key, the largest prior count (the count as of the key's last row)."""
    return prior.groupBy(*keys).agg(F.max(col).cast("bigint").alias(col), F.count(F.lit(1)).alias("rows"))


def carry_history(df: DataFrame, lookup: DataFrame, keys: Sequence[str] = USER_ITEM,
                  col: str = "num_user_buy_item") -> DataFrame:
    """Copy the training history to new rows of the same key, else 0.

    ``lookup`` is one row per key (``history_lookup``), so every row keeps
    exactly one output row; a row-level training table passed instead
    would repeat a row once per training row of its key.
    """
    joined = df.join(lookup.select(*keys, col), list(keys), "left")
    return joined.withColumn(col, F.coalesce(F.col(col), F.lit(0)).cast("bigint"))
