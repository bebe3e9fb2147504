"""Streaming item encodings and fallbacks over a labelled impression stream.

Distinct rows (streaming deduplication) are cleaned row by row and counted
in the state store per (item, gender, rebased occupation, label) with the
sums of rebased age and star levels: a compact table, at most 24 cells per
item.  Each micro-batch upserts the changed cells, then recomputes the
profile of the items it touched and the whole-log fallbacks from the
current cells.  The profile table keeps each item's buyer encodings; items
without a buyer take the current fallbacks when read, since every cleaned
row moves the fallbacks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.operators.cleaning import clean_impressions
from tabflow.schemas import LABELLED_SCHEMA
from tabflow.streaming.common import KeyedLog, run_available, with_row_key

CELL_KEYS = ["item_id", "user_gender_id", "occupation", "is_trade"]
PROFILE_COLUMNS = ["item_id", "has_buyer", "item_user_mean_age_level", "item_user_mean_star_level",
                   "item_user_gender_mode", "item_user_occupation_mode"]


def cell_updates(impressions: DataFrame) -> DataFrame:
    distinct = with_row_key(impressions).dropDuplicates(["instance_id", "_row_hash"]).drop("_row_hash")
    clean = clean_impressions(distinct, deduplicated=True)
    return (clean.withColumn("occupation", F.col("user_occupation_id") - F.lit(2000))
                 .groupBy(*CELL_KEYS)
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.sum(F.col("user_age_level") - F.lit(1000)).alias("age_sum"),
                      F.sum(F.col("user_star_level") - F.lit(3000)).alias("star_sum")))


def _mode_from_counts(counts: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Per key, the value with the largest count; ties to the smallest value."""
    order = Window.partitionBy(*keys).orderBy(F.desc("_n"), F.asc(value)) if keys else \
        Window.orderBy(F.desc("_n"), F.asc(value))
    return (counts.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1)
                  .select(*keys, F.col(value).cast("bigint").alias(out)))


def profile_from_cells(cells: DataFrame) -> DataFrame:
    """Buyer encodings per item from the cell counts (null when nobody bought)."""
    bought = F.col("is_trade") == 1

    def buyer(c: str) -> Column:
        return F.sum(F.when(bought, F.col(c)))

    items = cells.groupBy("item_id").agg(
        (F.coalesce(buyer("n"), F.lit(0)) > 0).alias("has_buyer"),
        (buyer("age_sum") / buyer("n")).alias("item_user_mean_age_level"),
        (buyer("star_sum") / buyer("n")).alias("item_user_mean_star_level"))
    buyers = cells.where(bought)
    gender = _mode_from_counts(buyers.groupBy("item_id", "user_gender_id").agg(F.sum("n").alias("_n")),
                               ["item_id"], "user_gender_id", "item_user_gender_mode")
    occupation = _mode_from_counts(buyers.groupBy("item_id", "occupation").agg(F.sum("n").alias("_n")),
                                   ["item_id"], "occupation", "item_user_occupation_mode")
    return (items.join(gender, "item_id", "left").join(occupation, "item_id", "left")
                 .select(*PROFILE_COLUMNS))


def fallbacks_from_cells(cells: DataFrame) -> DataFrame:
    """One row: whole-log means and modes over all cleaned rows."""
    totals = cells.agg((F.sum("age_sum") / F.sum("n")).alias("mean_age_level"),
                       (F.sum("star_sum") / F.sum("n")).alias("mean_star_level"))
    gender = _mode_from_counts(cells.groupBy("user_gender_id").agg(F.sum("n").alias("_n")), [],
                               "user_gender_id", "gender_mode")
    occupation = _mode_from_counts(cells.groupBy("occupation").agg(F.sum("n").alias("_n")), [],
                                   "occupation", "occupation_mode")
    row = totals.first()
    g, o = gender.first(), occupation.first()
    spark = cells.sparkSession
    return spark.createDataFrame(
        [(0, row["mean_age_level"], row["mean_star_level"], g["gender_mode"] if g else None,
          o["occupation_mode"] if o else None)],
        "key int, mean_age_level double, mean_star_level double, gender_mode bigint, occupation_mode bigint")


def run_item_profile(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None) -> None:
    reader = spark.readStream.schema(LABELLED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = cell_updates(reader.parquet(source_dir))
    cells_log = KeyedLog(f"{out_dir}/cells", CELL_KEYS)
    profile_log = KeyedLog(f"{out_dir}/profile", ["item_id"])
    fallback_log = KeyedLog(f"{out_dir}/fallbacks", ["key"])

    def write(batch: DataFrame, batch_id: int) -> None:
        cells_log.write(batch, batch_id)
        cells = cells_log.latest(spark, before=batch_id + 1)
        touched = batch.select("item_id").distinct()
        profile_log.write(profile_from_cells(cells.join(touched, "item_id", "left_semi")), batch_id)
        fallback_log.write(fallbacks_from_cells(cells), batch_id)

    run_available(lambda: updates.writeStream.outputMode("update").foreachBatch(write)
                  .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def item_profile_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current profile: buyer encodings, or the current fallbacks for items nobody bought."""
    profile = KeyedLog(f"{out_dir}/profile", ["item_id"]).latest(spark)
    fallback = KeyedLog(f"{out_dir}/fallbacks", ["key"]).latest(spark).first()
    has = F.col("has_buyer")
    return profile.select(
        "item_id", "has_buyer",
        F.when(has, F.col("item_user_mean_age_level")).otherwise(F.lit(fallback["mean_age_level"]))
         .cast("double").alias("item_user_mean_age_level"),
        F.when(has, F.col("item_user_mean_star_level")).otherwise(F.lit(fallback["mean_star_level"]))
         .cast("double").alias("item_user_mean_star_level"),
        F.when(has, F.col("item_user_gender_mode")).otherwise(F.lit(fallback["gender_mode"]))
         .cast("bigint").alias("item_user_gender_mode"),
        F.when(has, F.col("item_user_occupation_mode")).otherwise(F.lit(fallback["occupation_mode"]))
         .cast("bigint").alias("item_user_occupation_mode"))
