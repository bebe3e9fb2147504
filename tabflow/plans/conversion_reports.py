"""Conversion reports: purchase rates of items and shops over the labelled log.

Both reports count the distinct rows of the log, as the features do, and
aggregate in one pass with conditional sums, so each is a single shuffle
of partial aggregates keyed by item and day or by shop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.activity import add_time_parts
from tabflow.operators.cleaning import dedup_rows
from tabflow.operators import related, sessions
from tabflow.operators.drift import distribution_drift
from tabflow.plans.conversion import (
    CONVERSION_SCORING_FEATURES_SQL,
    CONVERSION_TRAINING_FEATURES_SQL,
    CUTOFF_DAY,
    _DISTINCT_TIMED_SQL,
    _impressions,
    conversion_scoring_features,
    saved_features,
)
from tabflow.schemas import CONVERSION_FEATURES


def item_daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and UTC day: impressions, distinct users, purchases and purchase rate."""
    rows = add_time_parts(dedup_rows(_impressions(spark, data_dir))).select("item_id", "day", "user_id", "is_trade")
    bought = F.col("is_trade").cast("bigint")
    return rows.groupBy("item_id", "day").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.countDistinct("user_id").alias("users"),
        F.sum(bought).alias("purchases"),
        F.avg(bought.cast("double")).alias("purchase_rate"))


ITEM_DAILY_CONVERSION_SQL = f"""
WITH d AS ({_DISTINCT_TIMED_SQL})
SELECT item_id, day, count(*) AS impressions, count(DISTINCT user_id) AS users,
       sum(is_trade) AS purchases, avg(is_trade) AS purchase_rate
FROM d GROUP BY item_id, day
"""


def shop_conversion_trend(spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_DAY) -> DataFrame:
    """Per shop: purchase rate before day ``cutoff`` and from it on, and the change.

    A side without rows has a null rate, and then the change is null too.
    """
    rows = add_time_parts(dedup_rows(_impressions(spark, data_dir))).select("shop_id", "day", "is_trade")
    early = F.col("day") < F.lit(cutoff)
    bought = F.col("is_trade").cast("bigint")
    per_shop = rows.groupBy("shop_id").agg(
        F.sum(F.when(early, 1).otherwise(0)).cast("bigint").alias("train_rows"),
        F.sum(F.when(early, bought).otherwise(0)).cast("bigint").alias("train_purchases"),
        F.sum(F.when(~early, 1).otherwise(0)).cast("bigint").alias("holdout_rows"),
        F.sum(F.when(~early, bought).otherwise(0)).cast("bigint").alias("holdout_purchases"))
    train_rate = F.try_divide(F.col("train_purchases").cast("double"), F.col("train_rows"))
    holdout_rate = F.try_divide(F.col("holdout_purchases").cast("double"), F.col("holdout_rows"))
    return per_shop.withColumns({"train_rate": train_rate, "holdout_rate": holdout_rate}) \
        .withColumn("rate_change", F.col("holdout_rate") - F.col("train_rate"))


SHOP_CONVERSION_TREND_SQL = f"""
WITH d AS ({_DISTINCT_TIMED_SQL}),
s AS (
  SELECT shop_id,
         count(*) FILTER (WHERE day < {CUTOFF_DAY}) AS train_rows,
         coalesce(sum(is_trade) FILTER (WHERE day < {CUTOFF_DAY}), 0) AS train_purchases,
         count(*) FILTER (WHERE day >= {CUTOFF_DAY}) AS holdout_rows,
         coalesce(sum(is_trade) FILTER (WHERE day >= {CUTOFF_DAY}), 0) AS holdout_purchases
  FROM d GROUP BY shop_id)
SELECT *, train_purchases / nullif(train_rows, 0) AS train_rate,
       holdout_purchases / nullif(holdout_rows, 0) AS holdout_rate,
       holdout_purchases / nullif(holdout_rows, 0) - train_purchases / nullif(train_rows, 0) AS rate_change
FROM s
"""


def user_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: impressions, distinct items seen and bought, and time to the first purchase.

    ``seconds_to_first_purchase`` runs from the user's first impression to
    their first purchase, and is null for users who never bought.
    """
    rows = dedup_rows(_impressions(spark, data_dir)).select("user_id", "item_id", "context_timestamp", "is_trade")
    bought = F.col("is_trade") == F.lit(1)
    funnel = rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.countDistinct("item_id").alias("items_seen"),
        F.countDistinct(F.when(bought, F.col("item_id"))).alias("items_bought"),
        F.sum(bought.cast("bigint")).alias("purchases"),
        F.min("context_timestamp").alias("first_seen"),
        F.min(F.when(bought, F.col("context_timestamp"))).alias("first_purchase"))
    return funnel.withColumn("seconds_to_first_purchase", F.col("first_purchase") - F.col("first_seen"))


USER_CONVERSION_FUNNEL_SQL = """
WITH d AS (SELECT DISTINCT * FROM ad_impressions)
SELECT user_id, count(*) AS impressions, count(DISTINCT item_id) AS items_seen,
       count(DISTINCT CASE WHEN is_trade = 1 THEN item_id END) AS items_bought,
       sum(CASE WHEN is_trade = 1 THEN 1 ELSE 0 END) AS purchases,
       min(context_timestamp) AS first_seen,
       min(CASE WHEN is_trade = 1 THEN context_timestamp END) AS first_purchase,
       min(CASE WHEN is_trade = 1 THEN context_timestamp END) - min(context_timestamp) AS seconds_to_first_purchase
FROM d GROUP BY user_id
"""


def conversion_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model feature of the scoring batch differs from the training features."""
    return distribution_drift(saved_features(spark, data_dir), conversion_scoring_features(spark, data_dir),
                              CONVERSION_FEATURES)


def _drift_sql() -> str:
    def one(c: str) -> str:
        return f"""
SELECT '{c}' AS feature, CAST(any_value(ta) AS BIGINT) AS train_values, CAST(any_value(sa) AS BIGINT) AS scoring_values,
       any_value(train_nulls) AS train_nulls, any_value(scoring_nulls) AS scoring_nulls,
       max(abs(tc / nullif(ta, 0) - sc / nullif(sa, 0))) AS ks_distance,
       CASE WHEN any_value(ta) > 0 THEN coalesce(sum(s) FILTER (t = 0), 0) / nullif(any_value(sa), 0) END AS unseen_share
FROM (SELECT *, sum(t) OVER (ORDER BY v) AS tc, sum(s) OVER (ORDER BY v) AS sc, sum(t) OVER () AS ta, sum(s) OVER () AS sa
      FROM (SELECT v, count(*) FILTER (w = 0) AS t, count(*) FILTER (w = 1) AS s
            FROM (SELECT {c} AS v, 0 AS w FROM train UNION ALL SELECT {c}, 1 FROM scoring) WHERE v IS NOT NULL GROUP BY v)),
     (SELECT count(*) - count({c}) AS train_nulls FROM train), (SELECT count(*) - count({c}) AS scoring_nulls FROM scoring)"""
    return (f"WITH train AS MATERIALIZED ({CONVERSION_TRAINING_FEATURES_SQL}), "
            f"scoring AS MATERIALIZED ({CONVERSION_SCORING_FEATURES_SQL})"
            + " UNION ALL ".join(one(c) for c in CONVERSION_FEATURES))


# Every feature's values in order, with running totals over both tables.
CONVERSION_FEATURE_DRIFT_SQL = _drift_sql()


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's visits, at least 30 minutes apart, with what was seen and bought in them."""
    return sessions.user_sessions(_impressions(spark, data_dir))


USER_SESSIONS_SQL = """
WITH g AS (SELECT *, coalesce(context_timestamp - lag(context_timestamp) OVER u >= 1800, true) AS begins
           FROM ad_impressions WINDOW u AS (PARTITION BY user_id ORDER BY context_timestamp)),
s AS (SELECT *, max(CASE WHEN begins THEN context_timestamp END) OVER (PARTITION BY user_id ORDER BY context_timestamp) AS session_start
      FROM g)
SELECT user_id, session_start, max(context_timestamp) AS session_end, count(DISTINCT instance_id) AS impressions,
       count(DISTINCT item_id) AS items, count(DISTINCT instance_id) FILTER (is_trade = 1) AS purchases
FROM s GROUP BY user_id, session_start
"""


def related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, the ten items most associated with it by the users who saw both."""
    found = related.related_items(_impressions(spark, data_dir), "user_id", "item_id")
    return found.withColumnsRenamed({"item": "item_id", "related_item": "related_item_id"})


# Lists every pair of items that a user saw.
RELATED_ITEMS_SQL = """
WITH s AS (SELECT DISTINCT user_id, item_id FROM ad_impressions WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
u AS (SELECT item_id, CAST(count(*) AS DOUBLE) AS users FROM s GROUP BY item_id),
p AS (SELECT x.item_id, y.item_id AS related_item_id, count(*) AS k
      FROM s x JOIN s y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY ALL HAVING count(*) >= 2),
t AS (SELECT p.*, a.users AS a, b.users AS b, (SELECT count(DISTINCT user_id) FROM s) AS n
      FROM p JOIN u a ON a.item_id = p.item_id JOIN u b ON b.item_id = p.related_item_id),
l AS (SELECT *, round(2 * (k * ln(k * n / (a * b))
        + CASE WHEN a > k THEN (a - k) * ln((a - k) * n / (a * (n - b))) ELSE 0 END
        + CASE WHEN b > k THEN (b - k) * ln((b - k) * n / ((n - a) * b)) ELSE 0 END
        + CASE WHEN n - a - b + k > 0 THEN (n - a - b + k) * ln((n - a - b + k) * n / ((n - a) * (n - b))) ELSE 0 END), 6) AS score
      FROM t WHERE k * n > a * b)
SELECT item_id, related_item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, related_item_id) AS INTEGER) AS rank,
       k AS shared_users, score
FROM l QUALIFY rank <= 10
"""
