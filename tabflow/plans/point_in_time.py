"""Item encodings as they were known at the start of each day.

The encodings of the purchase model contain each training row's own label.
Here, only purchases of earlier dates count, so no label reaches its own
features.  Rows are aggregated per day first; running totals over those few
rows then give every day's state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import utc_time
from tabflow.operators.cleaning import clean_impressions
from tabflow.operators.profile import ENCODING_COLUMNS
from tabflow.plans.conversion import CLEAN_IMPRESSIONS_SQL, materialize
from tabflow.sources.tables import load_table

CODES = {"item_user_gender_mode": "gender", "item_user_occupation_mode": "occupation"}


def earlier_statistics(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and date: ``earlier`` counted rows of previous dates, and their encodings.

    ``rows`` has ``log_date``, ``counted``, ``age``, ``star``, ``gender`` and
    ``occupation``.  A code's running count never falls, so the largest running
    count of earlier dates belongs to the most frequent code; ties go to the
    smallest code.
    """
    day = [*keys, "log_date"]
    daily = rows.groupBy(*day).agg(
        F.count_if("counted").alias("n"), *[F.sum(F.when(F.col("counted"), F.col(c))).alias(c) for c in ("age", "star")])
    for name, code in CODES.items():
        running = F.sum("n").over(Window.partitionBy(*keys, code).orderBy("log_date"))
        seen = rows.where("counted").groupBy(*day, code).agg(F.count("*").alias("n"))
        leaders = seen.select(*day, F.struct(running.alias("n"), (-F.col(code)).alias("code")).alias(name))
        daily = daily.join(leaders.groupBy(*day).agg(F.max(name).alias(name)), day, "left")
    before = Window.partitionBy(*keys).orderBy("log_date").rowsBetween(Window.unboundedPreceding, -1)
    n = F.coalesce(F.sum("n").over(before), F.lit(0))
    return daily.select(
        *day, n.alias("earlier"),
        F.try_divide(F.sum("age").over(before), n).alias("item_user_mean_age_level"),
        F.try_divide(F.sum("star").over(before), n).alias("item_user_mean_star_level"),
        *[(-F.max(name).over(before)["code"]).alias(name) for name in CODES])


def daily_item_profile(clean: DataFrame) -> DataFrame:
    """Per item and date of cleaned impressions: encodings from earlier dates only.

    Items without an earlier purchase get the statistics of all earlier rows,
    which are null on the first date.
    """
    rows = materialize(clean.select(
        "item_id", F.to_date(utc_time("context_timestamp")).alias("log_date"), (F.col("is_trade") == 1).alias("counted"),
        (F.col("user_age_level") - 1000).alias("age"), (F.col("user_star_level") - 3000).alias("star"),
        F.col("user_gender_id").alias("gender"), (F.col("user_occupation_id") - 2000).alias("occupation")), "daily_profile_rows")
    items = earlier_statistics(rows, ["item_id"])
    overall = earlier_statistics(rows.withColumn("counted", F.lit(True)), []).select(
        "log_date", *[F.col(c).alias(f"all_{c}") for c in ENCODING_COLUMNS])
    return items.join(overall, "log_date").select(
        "item_id", "log_date", F.col("earlier").alias("earlier_purchases"),
        *[F.when(F.col("earlier") > 0, F.col(c)).otherwise(F.col(f"all_{c}")).alias(c) for c in ENCODING_COLUMNS])


def point_in_time_item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and UTC date: the item encodings known at the start of that date."""
    return daily_item_profile(clean_impressions(load_table(spark, data_dir, "ad_impressions")))


def _mode(source: str, value: str) -> str:
    """The most frequent value of each item and date, ties to the smallest."""
    return f"""SELECT item_id, log_date, arg_min(v, (-n, v)) AS v FROM (
    SELECT item_id, log_date, {value} AS v, count(*) AS n FROM {source} GROUP BY ALL) GROUP BY ALL"""


# Joins every item and date with all earlier rows that count for it.
POINT_IN_TIME_ITEM_PROFILE_SQL = f"""
WITH c AS (SELECT *, CAST(make_timestamp(context_timestamp * 1000000) AS DATE) AS log_date FROM ({CLEAN_IMPRESSIONS_SQL})),
k AS (SELECT DISTINCT item_id, log_date FROM c),
b AS (SELECT k.item_id, k.log_date, count(c.item_id) AS purchases FROM k LEFT JOIN c
      ON c.item_id = k.item_id AND c.log_date < k.log_date AND c.is_trade = 1 GROUP BY ALL),
e AS (SELECT b.item_id, b.log_date, c.user_age_level, c.user_star_level, c.user_gender_id, c.user_occupation_id
      FROM b JOIN c ON c.log_date < b.log_date AND (b.purchases = 0 OR (c.item_id = b.item_id AND c.is_trade = 1))),
m AS (SELECT item_id, log_date, avg(user_age_level - 1000) AS age, avg(user_star_level - 3000) AS star FROM e GROUP BY ALL),
g AS ({_mode('e', 'user_gender_id')}),
o AS ({_mode('e', 'user_occupation_id - 2000')})
SELECT b.item_id, b.log_date, b.purchases AS earlier_purchases, m.age AS item_user_mean_age_level,
       m.star AS item_user_mean_star_level, g.v AS item_user_gender_mode, o.v AS item_user_occupation_mode
FROM b LEFT JOIN m USING (item_id, log_date) LEFT JOIN g USING (item_id, log_date) LEFT JOIN o USING (item_id, log_date)
"""
