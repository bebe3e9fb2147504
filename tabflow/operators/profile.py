"""Per-item encodings from the users behind an item's purchases.

An item's encodings are the mean rebased age and star levels and the most
common gender and rebased occupation over its purchase rows.  Items with no
purchase fall back to the same statistics over all cleaned rows.  Each row's
own label feeds its item's encoding, so the encodings leak the label; the
offline validation therefore builds them from the training days only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENCODING_COLUMNS = [
    "item_user_mean_age_level", "item_user_mean_star_level",
    "item_user_gender_mode", "item_user_occupation_mode",
]
FALLBACK_COLUMNS = ["mean_age_level", "mean_star_level", "gender_mode", "occupation_mode"]
FALLBACK_SCHEMA = T.StructType([
    T.StructField("mean_age_level", T.DoubleType()),
    T.StructField("mean_star_level", T.DoubleType()),
    T.StructField("gender_mode", T.LongType()),
    T.StructField("occupation_mode", T.LongType()),
])


def _age() -> Column:
    return F.col("user_age_level") - F.lit(1000)


def _star() -> Column:
    return F.col("user_star_level") - F.lit(3000)


def _occupation() -> Column:
    return F.col("user_occupation_id") - F.lit(2000)


def _bought() -> Column:
    return F.col("is_trade") == 1


def _mode(c: Column) -> Column:
    """Most frequent value, ties to the smallest.

    ``mode`` keeps a per-group hash map of value counts that is merged
    across partitions, so a popular item is pre-aggregated map-side.
    """
    return F.mode(c, deterministic=True)


def buyer_mean_levels(clean: DataFrame) -> DataFrame:
    """Per item with a purchase: purchase rows and mean rebased age and star."""
    return (clean.where(_bought())
                 .groupBy("item_id")
                 .agg(F.count(F.lit(1)).alias("buyer_rows"),
                      F.avg(_age()).alias("item_user_mean_age_level"),
                      F.avg(_star()).alias("item_user_mean_star_level")))


def buyer_mode_codes(clean: DataFrame) -> DataFrame:
    """Per item with a purchase: most common gender and rebased occupation."""
    return (clean.where(_bought())
                 .groupBy("item_id")
                 .agg(_mode(F.col("user_gender_id")).cast("bigint").alias("item_user_gender_mode"),
                      _mode(_occupation()).cast("bigint").alias("item_user_occupation_mode")))


def profile_fallbacks(clean: DataFrame) -> DataFrame:
    """One row of whole-log statistics over every cleaned row."""
    return clean.agg(
        F.avg(_age()).alias("mean_age_level"),
        F.avg(_star()).alias("mean_star_level"),
        _mode(F.col("user_gender_id")).cast("bigint").alias("gender_mode"),
        _mode(_occupation()).cast("bigint").alias("occupation_mode"),
    )


def fallback_values(fallbacks: DataFrame) -> dict:
    """The single fallback row as Python scalars (four values)."""
    row = fallbacks.first()
    return {c: (row[c] if row is not None else None) for c in FALLBACK_COLUMNS}


def fallbacks_frame(spark: SparkSession, values: dict) -> DataFrame:
    return spark.createDataFrame([tuple(values[c] for c in FALLBACK_COLUMNS)], FALLBACK_SCHEMA)


def _fallback_literals(values: dict) -> dict[str, Column]:
    return {
        "item_user_mean_age_level": F.lit(values["mean_age_level"]).cast("double"),
        "item_user_mean_star_level": F.lit(values["mean_star_level"]).cast("double"),
        "item_user_gender_mode": F.lit(values["gender_mode"]).cast("bigint"),
        "item_user_occupation_mode": F.lit(values["occupation_mode"]).cast("bigint"),
    }


def item_profile(clean: DataFrame, fallbacks: dict) -> DataFrame:
    """One row per item of the cleaned rows, with buyer encodings or fallbacks.

    A single conditional aggregate computes all four encodings in one pass
    over the rows (one shuffle on ``item_id``); the fallbacks are four
    scalars applied as literals.
    """
    bought = _bought()
    per_item = clean.groupBy("item_id").agg(
        F.max(bought).alias("has_buyer"),
        F.avg(F.when(bought, _age())).alias("_age"),
        F.avg(F.when(bought, _star())).alias("_star"),
        _mode(F.when(bought, F.col("user_gender_id"))).cast("bigint").alias("_gender"),
        _mode(F.when(bought, _occupation())).cast("bigint").alias("_occupation"),
    )
    lit = _fallback_literals(fallbacks)
    has = F.col("has_buyer")
    return per_item.select(
        "item_id", "has_buyer",
        F.when(has, F.col("_age")).otherwise(lit["item_user_mean_age_level"]).alias("item_user_mean_age_level"),
        F.when(has, F.col("_star")).otherwise(lit["item_user_mean_star_level"]).alias("item_user_mean_star_level"),
        F.when(has, F.col("_gender")).otherwise(lit["item_user_gender_mode"]).alias("item_user_gender_mode"),
        F.when(has, F.col("_occupation")).otherwise(lit["item_user_occupation_mode"]).alias("item_user_occupation_mode"),
    )


def apply_item_profile(df: DataFrame, profile: DataFrame, fallbacks: dict) -> DataFrame:
    """Attach the training encodings by ``item_id``; unseen items get the fallbacks.

    Adds ``seen_item`` and the four encodings; one output row per input row
    because the profile has one row per item.
    """
    joined = df.join(profile.select("item_id", F.lit(True).alias("_seen"), *ENCODING_COLUMNS), "item_id", "left")
    lit = _fallback_literals(fallbacks)
    return joined.withColumns({
        "seen_item": F.coalesce(F.col("_seen"), F.lit(False)),
        **{c: F.coalesce(F.col(c), lit[c]) for c in ENCODING_COLUMNS},
    }).drop("_seen")
