"""How far the values of two tables differ, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.operators.totals import in_ranges, running_totals

FRACTIONS = {"float", "double", "decimal"}


def value_counts(df: DataFrame, columns: dict[str, bool]) -> DataFrame:
    """``feature``, its value as ``whole`` number or ``fraction``, and ``rows``.

    ``columns`` says of each column whether it holds fractions; whole numbers are
    never turned into doubles, which would merge large ids.
    """
    values = [F.struct(F.lit(c).alias("feature"), F.when(F.lit(not fraction), F.col(c)).cast("bigint").alias("whole"),
                       F.when(F.lit(fraction), F.col(c)).cast("double").alias("fraction")) for c, fraction in columns.items()]
    return df.select(F.inline(F.array(*values))).groupBy("feature", "whole", "fraction").agg(F.count("*").alias("rows"))


def distribution_drift(reference: DataFrame, current: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare numeric ``columns`` of two tables, every row counting.

    Per ``feature``: values and nulls of both tables, ``ks_distance`` (the largest
    difference between the shares of values up to any number) and ``unseen_share``
    (current values that never occur in the reference).  The last two are null if a
    table has no values.  NaN is a value above all numbers.

    Values are counted first.  Running totals over the sorted values are taken within
    ranges, and each range starts from the sums of the ranges before it, so that no
    task needs all values of a column.
    """
    kinds = [dict(df.dtypes) for df in (reference, current)]
    fractions = {c: any(kind[c].split("(")[0] in FRACTIONS for kind in kinds) for c in columns}
    value = ["feature", "whole", "fraction"]
    zero = F.lit(0).cast("bigint")
    both = value_counts(reference, fractions).select(*value, F.col("rows").alias("a"), zero.alias("b")).unionByName(
        value_counts(current, fractions).select(*value, zero.alias("a"), F.col("rows").alias("b")))
    counts = in_ranges(both.groupBy(*value).agg(F.sum("a").alias("a"), F.sum("b").alias("b")), value)

    missing = F.col("whole").isNull() & F.col("fraction").isNull()
    totals = counts.groupBy("feature").agg(
        *[F.coalesce(F.sum(F.when(~missing, F.col(c))), zero).alias(f"{c}_values") for c in "ab"],
        *[F.coalesce(F.sum(F.when(missing, F.col(c))), zero).alias(f"{c}_nulls") for c in "ab"],
        F.coalesce(F.sum(F.when(~missing & (F.col("a") == 0), F.col("b"))), zero).alias("unseen"))
    shares = [F.try_divide(F.col(f"{c}_upto"), F.col(f"{c}_values")) for c in "ab"]
    distances = (running_totals(counts.where(~missing), "feature", ["whole", "fraction"], "ab")
                 .join(totals, "feature").groupBy("feature").agg(F.max(F.abs(shares[0] - shares[1])).alias("ks_distance")))
    return totals.join(distances, "feature", "left").select(
        "feature", F.col("a_values").alias("train_values"), F.col("b_values").alias("scoring_values"),
        F.col("a_nulls").alias("train_nulls"), F.col("b_nulls").alias("scoring_nulls"), "ks_distance",
        F.when(F.col("a_values") > 0, F.try_divide("unseen", "b_values")).alias("unseen_share"))
