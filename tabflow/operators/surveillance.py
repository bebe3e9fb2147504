"""Weekly counts per class, and weeks with unusually many."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400
BASELINE_WEEKS = 8


def week_of(epoch_seconds: str) -> Column:
    """The Monday, in UTC, of the week that the time lies in; the session time zone plays no part."""
    day = F.floor(F.col(epoch_seconds) / DAY)
    return F.date_add(F.lit("1970-01-01").cast("date"), (day - F.pmod(day + 3, F.lit(7))).cast("int"))


def weekly_surveillance(visits: DataFrame, label: str, time: str) -> DataFrame:
    """Visits per ``label`` and week against the mean of the eight weeks before.

    Every label has a row for each week between the first and the last visit of any
    label.  A week is ``unusual`` if its visits exceed ``expected_visits`` by over three
    standard deviations of a Poisson count, taken as at least 1.  Both columns are null
    while there are no eight weeks to compare with.
    """
    counts = visits.groupBy(label, week_of(time).alias("week_start")).agg(F.count("*").alias("visits"))
    span = counts.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    weeks = counts.select(label).distinct().join(span).select(  # one row
        label, F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week_start"))
    every = weeks.join(counts, [label, "week_start"], "left").withColumn("visits", F.coalesce("visits", F.lit(0)))
    ordered = Window.partitionBy(label).orderBy("week_start")
    mean = F.avg("visits").over(ordered.rowsBetween(-BASELINE_WEEKS, -1))
    expected = F.when(F.row_number().over(ordered) > BASELINE_WEEKS, mean)
    return every.withColumn("expected_visits", expected).withColumn(
        "unusual", F.col("visits") > F.col("expected_visits") + 3 * F.sqrt(F.greatest("expected_visits", F.lit(1.0))))
