"""Streaming purchase scores for new impressions, with a model trained once.

The model and the training lookups are loaded from where the online job
saved them.  Scoring rows are appended to a rows table per micro-batch.
Activity counts cover the scoring rows seen so far, so a batch rescores
every row of the (user, day) groups it touched, from all rows of those
groups, and upserts the scores by ``instance_id``; other rows keep their
scores.  Once every row has arrived the scores equal those of the batch
scoring job with the same model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.activity import add_time_parts
from tabflow.operators.models import score_probability
from tabflow.plans.conversion import ScoringLookups, scoring_features
from tabflow.schemas import SCORING_SCHEMA
from tabflow.streaming.common import AppendLog, KeyedLog, run_available


def rescored(new: DataFrame, history: DataFrame | None, model: PipelineModel,
             training: ScoringLookups) -> DataFrame:
    """Scores of every row in the (user, day) groups that ``new`` touches."""
    groups = add_time_parts(new).select("user_id", "day").distinct()
    seen = new if history is None else history.unionByName(new)
    affected = add_time_parts(seen).join(groups, ["user_id", "day"], "left_semi").drop("day", "hour")
    return score_probability(model, scoring_features(affected, training)).select("instance_id", "predicted_score")


def run_scoring(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                model: PipelineModel, training: ScoringLookups, max_files_per_trigger: int | None = None) -> None:
    reader = spark.readStream.schema(SCORING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows_log = AppendLog(f"{out_dir}/rows", ["user_id"])
    scores_log = KeyedLog(f"{out_dir}/scores", ["instance_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        new = rows_log.write(batch, batch_id, spark)
        history = rows_log.read(spark, before=batch_id, near=new)
        scores_log.write(rescored(new, history, model, training), batch_id)

    run_available(lambda: reader.parquet(source_dir).writeStream.outputMode("append").foreachBatch(write)
                  .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def scores_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return KeyedLog(f"{out_dir}/scores", ["instance_id"]).latest(spark).select(
        "instance_id", F.col("predicted_score").cast("double"))
