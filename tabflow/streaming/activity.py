"""Streaming per-user activity counts that count late rows too.

Rows of the impression log arrive in any order, exact repeats included.
Exact repeats are removed with streaming deduplication and the distinct
rows are counted per (user, day, hour) in Spark's state store; no
watermark is set, because rows hours or days late must still count.
Every micro-batch upserts the changed hourly counts into a keyed table;
the daily count is the sum of a user's hours of that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.activity import add_time_parts
from tabflow.schemas import LABELLED_SCHEMA
from tabflow.streaming.common import KeyedLog, run_available, with_row_key

KEYS = ["user_id", "day", "hour"]


def hourly_activity_updates(impressions: DataFrame) -> DataFrame:
    """Streaming distinct-row counts per (user, day, hour), emitted when they change."""
    distinct = with_row_key(impressions).dropDuplicates(["instance_id", "_row_hash"])
    return add_time_parts(distinct).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("impressions_hour"))


def run_user_activity(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every impression file available in ``source_dir`` and stop."""
    reader = spark.readStream.schema(LABELLED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = hourly_activity_updates(reader.parquet(source_dir))
    log = KeyedLog(f"{out_dir}/hourly", KEYS)
    run_available(lambda: updates.writeStream.outputMode("update")
                  .foreachBatch(lambda batch, batch_id: log.write(batch, batch_id))
                  .option("checkpointLocation", checkpoint_dir)
                  .trigger(availableNow=True).start())


def user_activity_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts: per (user, day, hour) the hourly and the daily count."""
    hourly = KeyedLog(f"{out_dir}/hourly", KEYS).latest(spark)
    if hourly is None:
        return spark.createDataFrame([], "user_id bigint, day int, hour int, impressions_hour bigint, "
                                         "impressions_day bigint")
    daily = hourly.groupBy("user_id", "day").agg(F.sum("impressions_hour").alias("impressions_day"))
    return hourly.join(daily, ["user_id", "day"], "inner").select(
        "user_id", "day", "hour", "impressions_hour", F.col("impressions_day").cast("bigint"))
