"""Streaming prior purchase counts that late purchases correct.

Distinct rows (streaming deduplication on a compact row key) are cleaned
and appended to a rows table per micro-batch.  A batch then recomputes the
counts only for the user-item pairs it touched, from all rows of those
pairs seen so far, and upserts the rows whose count can have changed: the
batch's own rows, and earlier rows of a pair that come after one of the
batch's purchase seconds.  Rows are keyed by their raw-row identity, so two
stored rows that become equal after cleaning stay two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.cleaning import complete_rows, recode_unknown_gender
from tabflow.operators.history import USER_ITEM, prior_positive_lookup
from tabflow.schemas import LABELLED_SCHEMA
from tabflow.streaming.common import AppendLog, KeyedLog, run_available, with_row_key

ROW_KEY = ["instance_id", "_row_hash"]
OUTPUT = ["instance_id", "user_id", "item_id", "context_timestamp", "is_trade", "num_user_buy_item"]


def clean_row_stream(impressions: DataFrame) -> DataFrame:
    raw_cols = impressions.columns
    recoded = recode_unknown_gender(with_row_key(impressions).dropDuplicates(ROW_KEY))
    clean = recoded.where(complete_rows(recoded.select(*raw_cols)))
    return clean.select("instance_id", "_row_hash", "user_id", "item_id", "context_timestamp", "is_trade")


def updated_counts(new: DataFrame, history: DataFrame | None) -> DataFrame:
    """Counts for the new rows and for earlier rows a new purchase moves."""
    pairs = new.select(*USER_ITEM).distinct()
    if history is None:
        pair_rows, moved = new, None
    else:
        earlier = history.join(pairs, list(USER_ITEM), "left_semi")
        pair_rows = earlier.unionByName(new)
        first_purchase = (new.where(F.col("is_trade") == 1).groupBy(*USER_ITEM)
                             .agg(F.min("context_timestamp").alias("_p0")))
        moved = (earlier.join(first_purchase, list(USER_ITEM), "inner")
                        .where(F.col("context_timestamp") > F.col("_p0")).drop("_p0"))
    emit = new if moved is None else new.unionByName(moved)
    lookup = prior_positive_lookup(pair_rows)
    return emit.join(lookup, [*USER_ITEM, "context_timestamp"], "inner")


def run_purchase_history(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> None:
    reader = spark.readStream.schema(LABELLED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows_log = AppendLog(f"{out_dir}/rows", USER_ITEM)
    counts_log = KeyedLog(f"{out_dir}/counts", ROW_KEY)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = rows_log.write(batch, batch_id, spark)
        history = rows_log.read(spark, before=batch_id, near=new)
        counts_log.write(updated_counts(new, history), batch_id)

    run_available(lambda: clean_row_stream(reader.parquet(source_dir)).writeStream.outputMode("append")
                  .foreachBatch(write).option("checkpointLocation", checkpoint_dir)
                  .trigger(availableNow=True).start())


def purchase_history_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts, one row per distinct cleaned row."""
    return KeyedLog(f"{out_dir}/counts", ROW_KEY).latest(spark).select(*OUTPUT)
