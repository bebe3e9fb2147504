"""Per-user activity counts and time parts of the impression log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import day_of_month, hour_of_day, local_time, time_text


def add_time_parts(df: DataFrame, epoch_col: str = "context_timestamp", tz: str = "UTC",
                   with_text: bool = False) -> DataFrame:
    """Add ``day`` (of month) and ``hour`` of the epoch seconds in ``tz``.

    Days of different months are not told apart; the log is assumed to
    cover one month.  ``with_text`` also adds ``time`` as
    ``YYYY-MM-DD HH:MM:SS``.
    """
    t = local_time(epoch_col, tz)
    cols = {"day": day_of_month(t), "hour": hour_of_day(t)}
    if with_text:
        cols = {"time": time_text(t), **cols}
    return df.withColumns(cols)


def hourly_counts(df: DataFrame, entity: str = "user_id") -> DataFrame:
    """Rows per (entity, day, hour); the partial count runs before the shuffle."""
    return df.groupBy(entity, "day", "hour").agg(F.count(F.lit(1)).alias("user_query_day_hour"))


def daily_counts(df: DataFrame, entity: str = "user_id") -> DataFrame:
    """Rows per (entity, day)."""
    return df.groupBy(entity, "day").agg(F.count(F.lit(1)).alias("user_query_day"))


def activity_lookup(df: DataFrame, entity: str = "user_id") -> DataFrame:
    """Both counts keyed by (entity, day, hour).

    The daily count is summed over the much smaller hourly table with a
    window per (entity, day), which holds at most 24 rows, so the rows are
    scanned and aggregated once.
    """
    hourly = hourly_counts(df, entity)
    per_day = Window.partitionBy(entity, "day")
    return hourly.withColumn("user_query_day", F.sum("user_query_day_hour").over(per_day))


def attach_activity(df: DataFrame, lookup: DataFrame, entity: str = "user_id") -> DataFrame:
    """Give every row its entity's day and hour counts.

    An aggregate joined back instead of a window: a very active user would
    otherwise put all of their rows into one window task, while here the
    counts are pre-aggregated and adaptive execution splits a skewed join
    partition.
    """
    return df.join(lookup, [entity, "day", "hour"], "left")
