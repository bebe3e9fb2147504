"""Visits: rows of one key that follow each other without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE = 1800
DAY = 86_400


def session_starts(rows: DataFrame, key: str, time: str, pause: int = PAUSE) -> DataFrame:
    """Add ``session_start``: the first time of the session that the row belongs to.

    A session ends when ``pause`` seconds pass without a row of the key.  Rows are
    compared within each day of a key.  What a day needs to know of earlier days,
    their last row and their last start, comes from one row per key and day, so a
    very busy key is spread over its days.
    """
    by_day = rows.withColumn("_day", F.floor(F.col(time) / DAY))
    days = by_day.groupBy(key, "_day").agg(F.max(time).alias("_last"))
    over_days = Window.partitionBy(key).orderBy("_day")
    days = days.select(key, "_day", F.lag("_last").over(over_days).alias("_last_before"))
    within = Window.partitionBy(key, "_day").orderBy(time)
    previous = F.coalesce(F.lag(time).over(within), F.col("_last_before"))
    starts = F.when(previous.isNull() | (F.col(time) - previous >= pause), F.col(time))
    timed = by_day.join(days, [key, "_day"]).withColumn("_start", starts)
    upto = within.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    timed = timed.withColumn("_own", F.max("_start").over(upto))
    carried = timed.groupBy(key, "_day").agg(F.max("_start").alias("_start")).select(
        key, "_day", F.max("_start").over(over_days.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    return timed.join(carried, [key, "_day"]).withColumn("session_start", F.coalesce("_own", "_carried")).drop(
        "_day", "_last_before", "_start", "_own", "_carried")


def user_sessions(impressions: DataFrame, pause: int = PAUSE) -> DataFrame:
    """Sessions of every user: their span, and the distinct impressions, items and purchases in them.

    An impression that was logged again as a purchase counts as one impression and
    one purchase.  Repeated rows change nothing.
    """
    rows = session_starts(impressions.select("user_id", "context_timestamp", "instance_id", "item_id", "is_trade"),
                          "user_id", "context_timestamp", pause)
    session = ["user_id", "session_start"]
    seen = rows.groupBy(*session, "instance_id").agg(F.max("context_timestamp").alias("session_end"), F.max("is_trade").alias("traded"))
    counted = seen.groupBy(*session).agg(F.max("session_end").alias("session_end"), F.count("*").alias("impressions"),
                                         F.count_if(F.col("traded") == 1).alias("purchases"))
    items = rows.select(*session, "item_id").distinct().groupBy(*session).agg(F.count("*").alias("items"))
    return counted.join(items, session).select(*session, "session_end", "impressions", "items", "purchases")
