"""Conversion workflow: impression log -> 29 features -> purchase probability.

The training side turns the labelled log into one feature row per cleaned
impression; the scoring side computes the same features for new
impressions, taking purchase history and item encodings from training.
Each public function taking ``(spark, data_dir)`` reads the stored tables
of ``data_dir`` and returns a lazily planned DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.columns import safe_ratio, values_digest
from tabflow.operators.activity import activity_lookup, add_time_parts, attach_activity
from tabflow.operators.cleaning import clean_impressions, dedup_rows, flag_complete, numeric_columns
from tabflow.operators.history import (
    attach_prior_positive,
    carry_history,
    history_lookup,
    prior_positive_lookup,
    purchase_timestamps,
)
from tabflow.operators.lists import add_list_tokens, add_match_counts, add_predicted_pairs, item_list_fanout, item_list_variants
from tabflow.operators.profile import (
    ENCODING_COLUMNS,
    apply_item_profile,
    buyer_mean_levels,
    buyer_mode_codes,
    fallback_values,
    item_profile,
    profile_fallbacks,
)
from tabflow.schemas import LEVEL_OFFSETS, SCORING_FEATURE_COLUMNS, TRAINING_FEATURE_COLUMNS
from tabflow.session import work_path, write_once
from tabflow.sources.tables import dataset_token, load_table

CUTOFF_DAY = 24


def rebase_levels(df: DataFrame, offsets: dict[str, int] = LEVEL_OFFSETS) -> DataFrame:
    """Shift offset codes to start at zero (no sentinel handling)."""
    return df.withColumns({c: F.col(c) - F.lit(k) for c, k in offsets.items()})


def add_buy_show_rate(df: DataFrame) -> DataFrame:
    """``buy_show_rate = item_sales_level / item_pv_level``, null when undefined."""
    return df.withColumn("buy_show_rate", safe_ratio("item_sales_level", "item_pv_level"))


@dataclass
class ScoringLookups:
    """What scoring needs from training."""

    profile: DataFrame
    fallbacks: dict
    history: DataFrame


@dataclass
class TrainingTables(ScoringLookups):
    """The lookups, plus the training features."""

    features: DataFrame


def prior_purchase_rows(impressions: DataFrame) -> DataFrame:
    """Cleaned rows with ``num_user_buy_item`` (distinct earlier purchase seconds)."""
    return attach_prior_positive(clean_impressions(impressions))


TEXT_COLUMNS = ["item_category_list", "item_property_list", "predict_category_property"]


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and continue from the written table.

    Later branches then read only the columns they need instead of
    recomputing ``df`` (for deduplication: one full-row shuffle, not one
    per branch), and the written table cuts the lineage.
    """
    from tabflow.session import fresh_work_path
    path = fresh_work_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def distinct_impressions(impressions: DataFrame) -> DataFrame:
    """Distinct rows with ``_complete`` for those that cleaning keeps, and match counts in place of the list texts.

    The texts are up to kilobytes per row, far more than all other columns.  Only their
    digest is compared, so they never enter a shuffle.  It covers the gender too: rows that
    become equal by its recoding stay apart.
    """
    rows = impressions.withColumn("_digest", values_digest(*TEXT_COLUMNS, "user_gender_id"))
    return dedup_rows(add_match_counts(flag_complete(rows)).drop(*TEXT_COLUMNS)).drop("_digest")


def row_features(rows: DataFrame) -> DataFrame:
    """Features that need only the row itself: ``day``, ``hour``, the ratio and the rebased levels."""
    return rebase_levels(add_buy_show_rate(add_time_parts(rows)))


def history_with_activity(clean: DataFrame, activity: DataFrame) -> DataFrame:
    """Per (user, item, second): prior purchase count and the user's activity counts.

    The narrow per-second lookup takes the activity counts, so the wide
    rows need one join for both instead of two.
    """
    lookup = add_time_parts(prior_positive_lookup(clean))
    return lookup.join(activity, ["user_id", "day", "hour"], "left").drop("day", "hour")


def training_features(distinct: DataFrame, moments: DataFrame, profile: DataFrame) -> DataFrame:
    """The feature row of every complete row of ``distinct``; ``moments`` comes from ``history_with_activity``."""
    rows = row_features(complete_rows(distinct)).join(moments, ["user_id", "item_id", "context_timestamp"], "inner")
    return rows.join(profile.select("item_id", *ENCODING_COLUMNS), "item_id", "inner").select(*TRAINING_FEATURE_COLUMNS)


def complete_rows(distinct: DataFrame) -> DataFrame:
    return distinct.where(F.col("_complete")).drop("_complete")


def training_tables(impressions: DataFrame) -> TrainingTables:
    """Build the training feature table and the lookups scoring reuses.

    Order matters and follows the workflow: deduplicate, count activity on
    the distinct rows, then clean, then history, list matches, ratio,
    rebased levels and item encodings over the cleaned rows.  The distinct
    rows are written once and every branch reads them back.
    """
    distinct = materialize(distinct_impressions(impressions), "distinct_impressions")
    activity = activity_lookup(add_time_parts(distinct))
    clean = complete_rows(distinct)
    fallbacks = fallback_values(profile_fallbacks(clean))
    profile = item_profile(clean, fallbacks)
    features = training_features(distinct, history_with_activity(clean, activity), profile)
    return TrainingTables(features=features, profile=profile, fallbacks=fallbacks,
                          history=history_lookup(features))


def scoring_features(impressions: DataFrame, training: ScoringLookups, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 29 features for every new impression; nothing is dropped.

    Activity counts come from the new batch itself; purchase history and
    item encodings from training.  No sentinel is handled, so gender -1
    stays and an age level of -1 becomes -1001.  ``keep`` names input
    columns to pass through (such as the label of holdout rows).
    """
    rows = row_features(add_match_counts(impressions).drop(*TEXT_COLUMNS))  # the texts don't enter a shuffle
    rows = attach_activity(rows, activity_lookup(rows))
    rows = carry_history(rows, training.history)
    rows = apply_item_profile(rows, training.profile, training.fallbacks)
    return rows.select(*SCORING_FEATURE_COLUMNS, *keep)


def temporal_sides(impressions: DataFrame, cutoff: int = CUTOFF_DAY) -> tuple[DataFrame, DataFrame]:
    """Rows before day ``cutoff`` (training) and from it on (holdout)."""
    timed = add_time_parts(impressions)
    train = timed.where(F.col("day") < cutoff).drop("day", "hour")
    holdout = timed.where(F.col("day") >= cutoff).drop("day", "hour")
    return train, holdout


# ---------------------------------------------------------------------------
# Queries over the stored tables.


def _impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ad_impressions")


def _scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "scoring_impressions")


def _saved(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table ``name`` made from this log, built once and kept.

    It lies in the shared work folder under a fingerprint of the stored log, so a
    changed log gets a new one.
    """
    path = work_path(spark, "conversion_training", dataset_token(spark, data_dir, ["ad_impressions"]), name)
    write_once(spark, path, lambda: build().write.mode("overwrite").parquet(f"{path}/table"))
    return spark.read.parquet(f"{path}/table")


def saved_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's distinct rows, with ``_complete`` for those that cleaning keeps."""
    return _saved(spark, data_dir, "distinct", lambda: distinct_impressions(_impressions(spark, data_dir)))


def saved_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved(spark, data_dir, "fallbacks", lambda: profile_fallbacks(complete_rows(saved_distinct(spark, data_dir))))


def saved_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _saved(spark, data_dir, "profile", lambda: item_profile(
        complete_rows(saved_distinct(spark, data_dir)), fallback_values(saved_fallbacks(spark, data_dir))))


def saved_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase history and activity at every second in which a user saw an item."""
    def build() -> DataFrame:
        distinct = saved_distinct(spark, data_dir)
        return history_with_activity(complete_rows(distinct), activity_lookup(add_time_parts(distinct)))

    return _saved(spark, data_dir, "moments", build)


def saved_history(spark: SparkSession, data_dir: str) -> DataFrame:
    seconds = ["user_id", "item_id", "context_timestamp"]
    return _saved(spark, data_dir, "history", lambda: history_lookup(
        complete_rows(saved_distinct(spark, data_dir)).select(*seconds).join(saved_moments(spark, data_dir), seconds)))


def saved_lookups(spark: SparkSession, data_dir: str) -> ScoringLookups:
    """What scoring needs from this log; the feature table isn't built for it."""
    return ScoringLookups(profile=saved_profile(spark, data_dir), fallbacks=fallback_values(saved_fallbacks(spark, data_dir)),
                          history=saved_history(spark, data_dir))


def saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training features of this log."""
    return _saved(spark, data_dir, "features", lambda: training_features(
        saved_distinct(spark, data_dir), saved_moments(spark, data_dir), saved_profile(spark, data_dir)))


def dedup_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the impression log, all columns compared."""
    return dedup_rows(_impressions(spark, data_dir))


DEDUP_IMPRESSIONS_SQL = "SELECT DISTINCT * FROM ad_impressions"


def sentinel_to_null_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The -1 sentinel as null in every numeric column; text untouched."""
    from tabflow.operators.cleaning import sentinel_to_null
    return sentinel_to_null(_impressions(spark, data_dir))


def _impression_column_sql(expr_for_numeric: str) -> str:
    from tabflow.schemas import IMPRESSION_COLUMNS
    cols = [n for n, _ in IMPRESSION_COLUMNS] + ["is_trade"]
    numeric = {n for n, t in IMPRESSION_COLUMNS if t.typeName() != "string"} | {"is_trade"}
    return ", ".join(expr_for_numeric.format(c=c) if c in numeric else c for c in cols)


SENTINEL_TO_NULL_SQL = "SELECT " + _impression_column_sql("nullif({c}, -1) AS {c}") + " FROM ad_impressions"


def clean_impressions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, gender -1 as 0, no row with a sentinel or a null."""
    return clean_impressions(_impressions(spark, data_dir))


def _clean_sql() -> str:
    from tabflow.schemas import IMPRESSION_COLUMNS
    cols = [n for n, _ in IMPRESSION_COLUMNS] + ["is_trade"]
    numeric = [n for n, t in IMPRESSION_COLUMNS if t.typeName() != "string"] + ["is_trade"]
    select = ", ".join(
        "CASE WHEN user_gender_id = -1 THEN 0 ELSE user_gender_id END AS user_gender_id"
        if c == "user_gender_id" else c for c in cols)
    cond = " AND ".join([f"{c} IS NOT NULL" for c in cols] + [f"{c} <> -1" for c in numeric])
    return f"SELECT * FROM (SELECT {select} FROM (SELECT DISTINCT * FROM ad_impressions)) WHERE {cond}"


CLEAN_IMPRESSIONS_SQL = _clean_sql()


def impression_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC time text, day of month and hour of every impression."""
    df = add_time_parts(_impressions(spark, data_dir), with_text=True)
    return df.select("instance_id", "context_timestamp", "time", "day", "hour")


IMPRESSION_TIME_PARTS_SQL = """
SELECT instance_id, context_timestamp,
       strftime(make_timestamp(context_timestamp * 1000000), '%Y-%m-%d %H:%M:%S') AS time,
       CAST(day(make_timestamp(context_timestamp * 1000000)) AS INTEGER) AS day,
       CAST(hour(make_timestamp(context_timestamp * 1000000)) AS INTEGER) AS hour
FROM ad_impressions
"""


def rebased_user_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, star and occupation codes shifted to start at zero."""
    df = rebase_levels(_impressions(spark, data_dir))
    return df.select("instance_id", "user_id", "user_age_level", "user_star_level", "user_occupation_id")


REBASED_USER_LEVELS_SQL = """
SELECT instance_id, user_id, user_age_level - 1000 AS user_age_level,
       user_star_level - 3000 AS user_star_level, user_occupation_id - 2000 AS user_occupation_id
FROM ad_impressions
"""


def buy_show_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales level over page-view level per impression, null when undefined."""
    return add_buy_show_rate(_impressions(spark, data_dir)).select("instance_id", "item_id", "buy_show_rate")


BUY_SHOW_RATE_SQL = """
SELECT instance_id, item_id,
       CAST(item_sales_level AS DOUBLE) / nullif(CAST(item_pv_level AS DOUBLE), 0) AS buy_show_rate
FROM ad_impressions
"""


def item_list_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered category and property tokens of every scoring impression."""
    return add_list_tokens(_scoring(spark, data_dir)).select("instance_id", "item_category", "item_property")


ITEM_LIST_TOKENS_SQL = """
SELECT instance_id, string_split(item_category_list, ';') AS item_category,
       string_split(item_property_list, ';') AS item_property
FROM scoring_impressions
"""


def predicted_category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted categories and properties parsed from ``cat:prop;cat`` text."""
    return add_predicted_pairs(_scoring(spark, data_dir)).select("instance_id", "predict_category", "predict_property")


PREDICTED_CATEGORY_PAIRS_SQL = """
WITH p AS (
  SELECT instance_id,
         list_transform(string_split(predict_category_property, ';'), lambda e: string_split(e, ':')) AS pairs
  FROM scoring_impressions)
SELECT instance_id,
       list_transform(pairs, lambda q: q[1]) AS predict_category,
       list_transform(list_filter(pairs, lambda q: len(q) > 1), lambda q: q[2]) AS predict_property
FROM p
"""


def category_property_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many item category and property tokens the query predicted."""
    return add_match_counts(_scoring(spark, data_dir)).select("instance_id", "category_match", "property_match")


CATEGORY_PROPERTY_MATCH_SQL = """
WITH p AS (
  SELECT instance_id, item_category_list, item_property_list,
         list_transform(string_split(predict_category_property, ';'), lambda e: string_split(e, ':')) AS pairs
  FROM scoring_impressions),
q AS (
  SELECT instance_id, string_split(item_category_list, ';') AS ic, string_split(item_property_list, ';') AS ip,
         list_transform(pairs, lambda x: x[1]) AS pc,
         list_transform(list_filter(pairs, lambda x: len(x) > 1), lambda x: x[2]) AS pp
  FROM p)
SELECT instance_id,
       CAST(len(list_filter(ic, lambda t: list_contains(pc, t))) AS INTEGER) AS category_match,
       CAST(len(list_filter(ip, lambda t: list_contains(pp, t))) AS INTEGER) AS property_match
FROM q
"""


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct impressions per user and UTC day."""
    from tabflow.operators.activity import daily_counts
    return daily_counts(add_time_parts(dedup_rows(_impressions(spark, data_dir))))


_DISTINCT_TIMED_SQL = """
  SELECT *, CAST(day(make_timestamp(context_timestamp * 1000000)) AS INTEGER) AS day,
            CAST(hour(make_timestamp(context_timestamp * 1000000)) AS INTEGER) AS hour
  FROM (SELECT DISTINCT * FROM ad_impressions)
"""

USER_DAILY_ACTIVITY_SQL = f"""
WITH d AS ({_DISTINCT_TIMED_SQL})
SELECT user_id, day, count(*) AS user_query_day FROM d GROUP BY user_id, day
"""


def user_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct impressions per user, UTC day and hour."""
    from tabflow.operators.activity import hourly_counts
    return hourly_counts(add_time_parts(dedup_rows(_impressions(spark, data_dir))))


USER_HOURLY_ACTIVITY_SQL = f"""
WITH d AS ({_DISTINCT_TIMED_SQL})
SELECT user_id, day, hour, count(*) AS user_query_day_hour FROM d GROUP BY user_id, day, hour
"""


def prior_purchase_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned impression: distinct earlier seconds this user bought this item."""
    rows = prior_purchase_rows(_impressions(spark, data_dir))
    return rows.select("instance_id", "user_id", "item_id", "context_timestamp", "is_trade", "num_user_buy_item")


# Written as a correlated count, a different form from the window above.
PRIOR_PURCHASE_COUNT_SQL = f"""
WITH c AS ({CLEAN_IMPRESSIONS_SQL}),
b AS (SELECT DISTINCT user_id, item_id, context_timestamp FROM c WHERE is_trade = 1)
SELECT c.instance_id, c.user_id, c.item_id, c.context_timestamp, c.is_trade,
       (SELECT count(*) FROM b WHERE b.user_id = c.user_id AND b.item_id = c.item_id
                                 AND b.context_timestamp < c.context_timestamp) AS num_user_buy_item
FROM c
"""


def purchase_timestamps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases per user, item and second among cleaned impressions."""
    return purchase_timestamps(clean_impressions(_impressions(spark, data_dir)))


PURCHASE_TIMESTAMPS_SQL = f"""
WITH c AS ({CLEAN_IMPRESSIONS_SQL})
SELECT user_id, item_id, context_timestamp, count(*) AS purchases
FROM c WHERE is_trade = 1 GROUP BY user_id, item_id, context_timestamp
"""


def item_buyer_mean_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: purchase rows and mean rebased age and star of its buyers."""
    return buyer_mean_levels(clean_impressions(_impressions(spark, data_dir)))


ITEM_BUYER_MEAN_LEVELS_SQL = f"""
WITH c AS ({CLEAN_IMPRESSIONS_SQL})
SELECT item_id, count(*) AS buyer_rows,
       avg(user_age_level - 1000) AS item_user_mean_age_level,
       avg(user_star_level - 3000) AS item_user_mean_star_level
FROM c WHERE is_trade = 1 GROUP BY item_id
"""


def item_buyer_mode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: most common gender and rebased occupation of its buyers."""
    return buyer_mode_codes(clean_impressions(_impressions(spark, data_dir)))


def _mode_sql(source: str, key: str | None, value: str, alias: str) -> str:
    """Most frequent ``value`` per ``key`` (or overall), ties to the smallest."""
    k = f"{key}, " if key else ""
    part = f"PARTITION BY {key} " if key else ""
    return f"""
    SELECT {k}v AS {alias} FROM (
      SELECT {k}v, row_number() OVER ({part}ORDER BY n DESC, v ASC) AS rn
      FROM (SELECT {k}{value} AS v, count(*) AS n FROM {source} GROUP BY {k}{value}))
    WHERE rn = 1"""


ITEM_BUYER_MODE_CODES_SQL = f"""
WITH c AS ({CLEAN_IMPRESSIONS_SQL}), b AS (SELECT * FROM c WHERE is_trade = 1),
g AS ({_mode_sql('b', 'item_id', 'user_gender_id', 'item_user_gender_mode')}),
o AS ({_mode_sql('b', 'item_id', 'user_occupation_id - 2000', 'item_user_occupation_mode')})
SELECT g.item_id, g.item_user_gender_mode, o.item_user_occupation_mode FROM g JOIN o USING (item_id)
"""


def profile_fallbacks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of whole-log fallbacks for the item encodings, from the saved lookups."""
    return saved_fallbacks(spark, data_dir)


PROFILE_FALLBACKS_SQL = f"""
WITH c AS ({CLEAN_IMPRESSIONS_SQL}),
g AS ({_mode_sql('c', None, 'user_gender_id', 'gender_mode')}),
o AS ({_mode_sql('c', None, 'user_occupation_id - 2000', 'occupation_mode')})
SELECT (SELECT avg(user_age_level - 1000) FROM c) AS mean_age_level,
       (SELECT avg(user_star_level - 3000) FROM c) AS mean_star_level,
       (SELECT gender_mode FROM g) AS gender_mode,
       (SELECT occupation_mode FROM o) AS occupation_mode
"""


def item_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: buyer encodings, or whole-log fallbacks for items nobody bought; from the saved lookups."""
    return saved_profile(spark, data_dir)


ITEM_PROFILE_SQL = f"""
WITH c AS ({CLEAN_IMPRESSIONS_SQL}),
f AS ({PROFILE_FALLBACKS_SQL}),
items AS (SELECT item_id, max(is_trade) = 1 AS has_buyer FROM c GROUP BY item_id),
m AS ({ITEM_BUYER_MEAN_LEVELS_SQL}),
d AS ({ITEM_BUYER_MODE_CODES_SQL})
SELECT items.item_id, items.has_buyer,
       CASE WHEN has_buyer THEN m.item_user_mean_age_level ELSE f.mean_age_level END AS item_user_mean_age_level,
       CASE WHEN has_buyer THEN m.item_user_mean_star_level ELSE f.mean_star_level END AS item_user_mean_star_level,
       CASE WHEN has_buyer THEN d.item_user_gender_mode ELSE f.gender_mode END AS item_user_gender_mode,
       CASE WHEN has_buyer THEN d.item_user_occupation_mode ELSE f.occupation_mode END AS item_user_occupation_mode
FROM items CROSS JOIN f LEFT JOIN m ON m.item_id = items.item_id LEFT JOIN d ON d.item_id = items.item_id
"""


def purchase_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and item: the largest prior purchase count and the row count; from the saved lookups."""
    return saved_history(spark, data_dir)


PURCHASE_HISTORY_LOOKUP_SQL = f"""
WITH p AS ({PRIOR_PURCHASE_COUNT_SQL})
SELECT user_id, item_id, max(num_user_buy_item) AS num_user_buy_item, count(*) AS rows
FROM p GROUP BY user_id, item_id
"""


def activity_history_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned impression: the user's day and hour activity and purchase history."""
    distinct = materialize(distinct_impressions(_impressions(spark, data_dir)), "distinct_impressions")
    activity = activity_lookup(add_time_parts(distinct))
    clean = complete_rows(distinct)
    rows = add_time_parts(clean).join(history_with_activity(clean, activity),
                                      ["user_id", "item_id", "context_timestamp"], "inner")
    return rows.select("instance_id", "user_id", "item_id", "context_timestamp", "is_trade", "day", "hour",
                       "user_query_day", "user_query_day_hour", "num_user_buy_item")


ACTIVITY_HISTORY_SLICE_SQL = f"""
WITH d AS ({_DISTINCT_TIMED_SQL}),
ud AS (SELECT user_id, day, count(*) AS user_query_day FROM d GROUP BY user_id, day),
uh AS (SELECT user_id, day, hour, count(*) AS user_query_day_hour FROM d GROUP BY user_id, day, hour),
p AS ({PRIOR_PURCHASE_COUNT_SQL})
SELECT p.instance_id, p.user_id, p.item_id, p.context_timestamp, p.is_trade,
       CAST(day(make_timestamp(p.context_timestamp * 1000000)) AS INTEGER) AS day,
       CAST(hour(make_timestamp(p.context_timestamp * 1000000)) AS INTEGER) AS hour,
       ud.user_query_day, uh.user_query_day_hour, p.num_user_buy_item
FROM p
JOIN ud ON ud.user_id = p.user_id AND ud.day = CAST(day(make_timestamp(p.context_timestamp * 1000000)) AS INTEGER)
JOIN uh ON uh.user_id = p.user_id AND uh.day = ud.day
       AND uh.hour = CAST(hour(make_timestamp(p.context_timestamp * 1000000)) AS INTEGER)
"""


def item_list_variants_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct list texts per item, with row and variant counts."""
    return item_list_variants(_impressions(spark, data_dir))


ITEM_LIST_VARIANTS_SQL = """
SELECT item_id, item_category_list, item_property_list, count(*) AS rows,
       count(*) OVER (PARTITION BY item_id) AS variants
FROM ad_impressions GROUP BY item_id, item_category_list, item_property_list
"""


def item_list_fanout_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal item-list join over cleaned rows, one row per row and variant."""
    return item_list_fanout(clean_impressions(_impressions(spark, data_dir)))


ITEM_LIST_FANOUT_SQL = f"""
WITH c AS ({CLEAN_IMPRESSIONS_SQL}),
v AS (SELECT DISTINCT item_id, item_category_list, item_property_list FROM c)
SELECT c.instance_id, c.item_id, c.is_trade, v.item_category_list, v.item_property_list
FROM c JOIN v ON v.item_id = c.item_id
"""


def impression_sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column: sentinel and null rows, plus total and repeated rows.

    One aggregate computes every column's counts and the distinct row count
    in a single pass; the wide result row is then unpivoted.
    """
    df = _impressions(spark, data_dir)
    cols = numeric_columns(df)
    aggs = [F.count(F.lit(1)).alias("_total")]
    for c in cols:
        aggs.append(F.count(F.when(F.col(c) == -1, F.lit(1))).alias(f"u_{c}"))
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n_{c}"))
    aggs.append(F.count_distinct(F.struct(*df.columns)).alias("_distinct"))
    stack = ", ".join(f"'{c}', `u_{c}`, `n_{c}`" for c in cols)
    return df.agg(*aggs).selectExpr(
        f"stack({len(cols)}, {stack}) AS (column_name, unknown_rows, null_rows)",
        "_total AS total_rows", "_total - _distinct AS duplicate_rows")


def _sentinel_profile_sql() -> str:
    from tabflow.schemas import IMPRESSION_COLUMNS
    cols = [n for n, t in IMPRESSION_COLUMNS if t.typeName() != "string"] + ["is_trade"]
    parts = [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} = -1) AS unknown_rows, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM ad_impressions" for c in cols]
    return f"""
WITH u AS ({' UNION ALL '.join(parts)}),
t AS (SELECT count(*) AS total_rows FROM ad_impressions),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM ad_impressions))
SELECT column_name, unknown_rows, null_rows, total_rows, total_rows - distinct_rows AS duplicate_rows
FROM u, t, d
"""


IMPRESSION_SENTINEL_PROFILE_SQL = _sentinel_profile_sql()


def temporal_split(spark: SparkSession, data_dir: str, cutoff: int = CUTOFF_DAY) -> DataFrame:
    """Every stored row with its UTC day and side: train before ``cutoff``, else holdout."""
    df = add_time_parts(_impressions(spark, data_dir))
    return df.select("instance_id", "context_timestamp", "day",
                     F.when(F.col("day") < cutoff, F.lit("train")).otherwise(F.lit("holdout")).alias("side"))


TEMPORAL_SPLIT_SQL = """
SELECT instance_id, context_timestamp, CAST(day(make_timestamp(context_timestamp * 1000000)) AS INTEGER) AS day,
       CASE WHEN day(make_timestamp(context_timestamp * 1000000)) < 24 THEN 'train' ELSE 'holdout' END AS side
FROM ad_impressions
"""


def apply_item_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training item encodings on each scoring impression, with fallbacks."""
    rows = apply_item_profile(_scoring(spark, data_dir).select("instance_id", "item_id"), saved_profile(spark, data_dir),
                              fallback_values(saved_fallbacks(spark, data_dir)))
    return rows.select("instance_id", "item_id", "seen_item", *ENCODING_COLUMNS)


APPLY_ITEM_PROFILE_SQL = f"""
WITH pr AS ({ITEM_PROFILE_SQL}),
f AS ({PROFILE_FALLBACKS_SQL})
SELECT s.instance_id, s.item_id, pr.item_id IS NOT NULL AS seen_item,
       coalesce(pr.item_user_mean_age_level, f.mean_age_level) AS item_user_mean_age_level,
       coalesce(pr.item_user_mean_star_level, f.mean_star_level) AS item_user_mean_star_level,
       coalesce(pr.item_user_gender_mode, f.gender_mode) AS item_user_gender_mode,
       coalesce(pr.item_user_occupation_mode, f.occupation_mode) AS item_user_occupation_mode
FROM scoring_impressions s CROSS JOIN f LEFT JOIN pr ON pr.item_id = s.item_id
"""


def carry_purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scoring impression with the training purchase count of its user and item."""
    lookup = saved_history(spark, data_dir)
    rows = carry_history(_scoring(spark, data_dir).select("instance_id", "user_id", "item_id"), lookup)
    return rows.select("instance_id", "user_id", "item_id", "num_user_buy_item")


CARRY_PURCHASE_HISTORY_SQL = f"""
WITH h AS ({PURCHASE_HISTORY_LOOKUP_SQL})
SELECT s.instance_id, s.user_id, s.item_id, coalesce(h.num_user_buy_item, 0) AS num_user_buy_item
FROM scoring_impressions s LEFT JOIN h ON h.user_id = s.user_id AND h.item_id = s.item_id
"""


def scoring_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scoring day: rows, and rows with an unseen user, item or user-item pair.

    Seen keys come from the cleaned training rows as three distinct key
    tables; each is joined once, so a scoring row never multiplies.
    """
    clean = clean_impressions(_impressions(spark, data_dir)).select("user_id", "item_id")
    users = clean.select("user_id").distinct().withColumn("_u", F.lit(True))
    items = clean.select("item_id").distinct().withColumn("_i", F.lit(True))
    pairs = clean.distinct().withColumn("_p", F.lit(True))
    rows = add_time_parts(_scoring(spark, data_dir).select("user_id", "item_id", "context_timestamp"))
    rows = rows.join(users, "user_id", "left").join(items, "item_id", "left").join(pairs, ["user_id", "item_id"], "left")
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_u").isNull(), F.lit(1))).alias("unseen_users"),
        F.count(F.when(F.col("_i").isNull(), F.lit(1))).alias("unseen_items"),
        F.count(F.when(F.col("_p").isNull(), F.lit(1))).alias("unseen_pairs"),
    )


SCORING_COLD_START_SQL = f"""
WITH c AS ({CLEAN_IMPRESSIONS_SQL})
SELECT CAST(day(make_timestamp(s.context_timestamp * 1000000)) AS INTEGER) AS day, count(*) AS rows,
       count(*) FILTER (WHERE s.user_id NOT IN (SELECT user_id FROM c)) AS unseen_users,
       count(*) FILTER (WHERE s.item_id NOT IN (SELECT item_id FROM c)) AS unseen_items,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.user_id = s.user_id AND c.item_id = s.item_id))
         AS unseen_pairs
FROM scoring_impressions s GROUP BY 1
"""


def conversion_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training feature table, written for reuse and read back."""
    return saved_features(spark, data_dir)


def _training_features_sql(source: str) -> str:
    return f"""
WITH d AS ({_DISTINCT_TIMED_SQL.replace('ad_impressions', source)}),
ud AS (SELECT user_id, day, count(*) AS user_query_day FROM d GROUP BY user_id, day),
uh AS (SELECT user_id, day, hour, count(*) AS user_query_day_hour FROM d GROUP BY user_id, day, hour),
p AS ({PRIOR_PURCHASE_COUNT_SQL.replace('ad_impressions', source).replace(
        'SELECT c.instance_id, c.user_id, c.item_id, c.context_timestamp, c.is_trade,', 'SELECT c.*,')}),
pr AS ({ITEM_PROFILE_SQL.replace('ad_impressions', source)}),
x AS (
  SELECT p.*, CAST(day(make_timestamp(context_timestamp * 1000000)) AS INTEGER) AS day,
         CAST(hour(make_timestamp(context_timestamp * 1000000)) AS INTEGER) AS hour,
         string_split(item_category_list, ';') AS ic, string_split(item_property_list, ';') AS ip,
         list_transform(string_split(predict_category_property, ';'), lambda e: string_split(e, ':')) AS pairs
  FROM p)
SELECT x.instance_id, x.user_id, x.context_timestamp, x.day, x.is_trade, x.num_user_buy_item,
       pr.item_user_occupation_mode, pr.item_user_gender_mode, pr.item_user_mean_star_level,
       pr.item_user_mean_age_level,
       CAST(x.item_sales_level AS DOUBLE) / nullif(CAST(x.item_pv_level AS DOUBLE), 0) AS buy_show_rate,
       CAST(len(list_filter(ip, lambda t: list_contains(
            list_transform(list_filter(pairs, lambda q: len(q) > 1), lambda q: q[2]), t))) AS INTEGER) AS property_match,
       CAST(len(list_filter(ic, lambda t: list_contains(list_transform(pairs, lambda q: q[1]), t))) AS INTEGER)
         AS category_match,
       x.item_id, x.item_brand_id, x.item_city_id, x.item_price_level, x.item_sales_level, x.item_collected_level,
       x.item_pv_level, x.user_gender_id, x.user_occupation_id - 2000 AS user_occupation_id,
       x.user_age_level - 1000 AS user_age_level, x.user_star_level - 3000 AS user_star_level,
       ud.user_query_day, uh.user_query_day_hour, x.hour, x.shop_id, x.shop_review_num_level, x.shop_star_level,
       x.shop_review_positive_rate, x.shop_score_service, x.shop_score_delivery, x.shop_score_description
FROM x
JOIN ud ON ud.user_id = x.user_id AND ud.day = x.day
JOIN uh ON uh.user_id = x.user_id AND uh.day = x.day AND uh.hour = x.hour
JOIN pr ON pr.item_id = x.item_id
"""


CONVERSION_TRAINING_FEATURES_SQL = _training_features_sql("ad_impressions")


def conversion_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 29 features for every scoring impression, using training history."""
    return scoring_features(_scoring(spark, data_dir), saved_lookups(spark, data_dir))


def _scoring_features_sql() -> str:
    return f"""
WITH s AS (
  SELECT *, CAST(day(make_timestamp(context_timestamp * 1000000)) AS INTEGER) AS day,
            CAST(hour(make_timestamp(context_timestamp * 1000000)) AS INTEGER) AS hour,
            string_split(item_category_list, ';') AS ic, string_split(item_property_list, ';') AS ip,
            list_transform(string_split(predict_category_property, ';'), lambda e: string_split(e, ':')) AS pairs
  FROM scoring_impressions),
ud AS (SELECT user_id, day, count(*) AS user_query_day FROM s GROUP BY user_id, day),
uh AS (SELECT user_id, day, hour, count(*) AS user_query_day_hour FROM s GROUP BY user_id, day, hour),
h AS ({PURCHASE_HISTORY_LOOKUP_SQL}),
a AS ({APPLY_ITEM_PROFILE_SQL})
SELECT s.instance_id, s.user_id, s.context_timestamp, s.day, coalesce(h.num_user_buy_item, 0) AS num_user_buy_item,
       a.item_user_occupation_mode, a.item_user_gender_mode, a.item_user_mean_star_level, a.item_user_mean_age_level,
       CAST(s.item_sales_level AS DOUBLE) / nullif(CAST(s.item_pv_level AS DOUBLE), 0) AS buy_show_rate,
       CAST(len(list_filter(ip, lambda t: list_contains(
            list_transform(list_filter(pairs, lambda q: len(q) > 1), lambda q: q[2]), t))) AS INTEGER) AS property_match,
       CAST(len(list_filter(ic, lambda t: list_contains(list_transform(pairs, lambda q: q[1]), t))) AS INTEGER)
         AS category_match,
       s.item_id, s.item_brand_id, s.item_city_id, s.item_price_level, s.item_sales_level, s.item_collected_level,
       s.item_pv_level, s.user_gender_id, s.user_occupation_id - 2000 AS user_occupation_id,
       s.user_age_level - 1000 AS user_age_level, s.user_star_level - 3000 AS user_star_level,
       ud.user_query_day, uh.user_query_day_hour, s.hour, s.shop_id, s.shop_review_num_level, s.shop_star_level,
       s.shop_review_positive_rate, s.shop_score_service, s.shop_score_delivery, s.shop_score_description
FROM s
JOIN ud ON ud.user_id = s.user_id AND ud.day = s.day
JOIN uh ON uh.user_id = s.user_id AND uh.day = s.day AND uh.hour = s.hour
LEFT JOIN h ON h.user_id = s.user_id AND h.item_id = s.item_id
JOIN a ON a.instance_id = s.instance_id
"""


CONVERSION_SCORING_FEATURES_SQL = _scoring_features_sql()
