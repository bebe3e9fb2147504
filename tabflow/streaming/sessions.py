"""User sessions that stay current while impressions stream in.

A late impression can extend a session, begin one, or join two.  So each
micro-batch finds the sessions of the users it touches anew, from all of their rows
so far, and these replace the users' earlier sessions as a whole.  Rows are stored
by groups of users, and only the groups of the batch's users are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.sessions import user_sessions
from tabflow.schemas import LABELLED_SCHEMA
from tabflow.streaming.common import AppendLog, KeyedLog, run_available

COLUMNS = ["user_id", "context_timestamp", "instance_id", "item_id", "is_trade"]


def run_user_sessions(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Process every impression file available in ``source_dir`` and stop."""
    reader = spark.readStream.schema(LABELLED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows_log, sessions = AppendLog(f"{out_dir}/rows", ["user_id"]), KeyedLog(f"{out_dir}/sessions", ["user_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        new = rows_log.write(batch.distinct(), batch_id, spark)
        history = rows_log.read(spark, before=batch_id, near=new)
        if history is not None:
            new = new.unionByName(history.join(new.select("user_id").distinct(), "user_id", "left_semi").select(*COLUMNS))
        sessions.write(user_sessions(new), batch_id)

    run_available(lambda: reader.parquet(source_dir).select(*COLUMNS).writeStream.foreachBatch(write)
                  .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def user_sessions_table(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The current sessions: for each user, those of the latest batch with the user."""
    versions = KeyedLog(f"{out_dir}/sessions", ["user_id"]).history(spark)
    if versions is None:
        return None
    latest = versions.groupBy("user_id").agg(F.max("batch").alias("batch"))
    return versions.join(latest, ["user_id", "batch"], "left_semi").drop("batch")
