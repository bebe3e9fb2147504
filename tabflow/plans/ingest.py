"""Ingest jobs: uploaded impression text files and patient workbooks.

Each job parses its input once, writes the good rows and the quarantine as
separate tables below an output folder, and returns the good rows read
back from what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabflow.session import fresh_work_path
from tabflow.sources.impression_text import ingest_lines
from tabflow.sources.tables import load_table
from tabflow.sources.workbooks import decode_workbooks, quarantined_rows, record_rows


def ingest_impression_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed scoring rows from uploaded text lines; bad lines go to a quarantine table."""
    out_dir = out_dir or fresh_work_path(spark, "impression_text")
    paths = ingest_lines(load_table(spark, data_dir, "raw_log_lines"), out_dir)
    return spark.read.parquet(paths["rows"])


def ingest_workbooks(workbooks: DataFrame, out_dir: str) -> dict[str, str]:
    """Decode workbooks once; append records and quarantined rows to their tables."""
    spark = workbooks.sparkSession
    decoded_path = f"{out_dir}/decoded"
    decode_workbooks(workbooks).write.mode("overwrite").parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)
    record_rows(decoded).write.mode("append").parquet(f"{out_dir}/records")
    quarantined_rows(decoded).write.mode("append").parquet(f"{out_dir}/quarantine")
    return {"records": f"{out_dir}/records", "quarantine": f"{out_dir}/quarantine"}


def ingest_patient_workbooks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled patient records from uploaded workbooks, first sheet only."""
    out_dir = out_dir or fresh_work_path(spark, "patient_workbooks")
    paths = ingest_workbooks(load_table(spark, data_dir, "patient_workbooks"), out_dir)
    return spark.read.parquet(paths["records"])
