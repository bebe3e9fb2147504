"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.session import fresh_work_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character kept; null gives ``''``."""
    filled = F.coalesce(text, F.lit(""))
    ascii_only = F.length(filled) == F.octet_length(filled)
    return F.when(ascii_only, F.lower(filled)).otherwise(F.translate(filled, UPPER, UPPER.lower()))


def row_key(*values: Column) -> Column:
    """128 hash bits that stand for the values; equal rows get equal keys, nulls included."""
    present = [v.isNull() for v in values]
    return F.struct(F.xxhash64(*values, *present).alias("a"), F.xxhash64(F.lit("second"), *values, *present).alias("b"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    This cuts the lineage in a way that survives lost executors, and gives
    later joins the table's real size.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_work_path(spark, "corpus", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def without_dropped(docs: DataFrame, decisions: DataFrame, once: bool = False) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` keeps, with all their columns.

    ``decisions`` has the ``row_key`` of doc_id and text, and ``kept``.  Only the
    dropped keys are joined.  With ``once``, rows that repeat both doc_id and text
    stay once if one of them is kept.
    """
    plan = decisions.groupBy("key").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    plan = stored(plan.where("NOT kept OR n > 1" if once else "NOT kept"), "dropped")
    key = row_key(docs["doc_id"], docs["text"])
    # Merged at any size: the list of dropped keys grows with the corpus.
    rest = docs.join(plan.hint("merge"), key == plan["key"], "left_anti")
    if not once:
        return rest
    again = stored(plan.where("kept"), "repeated")
    repeated = docs.join(again, key == again["key"], "left_semi").withColumn("_repeated_key", row_key(F.col("doc_id"), F.col("text")))
    return rest.unionByName(repeated.dropDuplicates(["_repeated_key"]).drop("_repeated_key"))
