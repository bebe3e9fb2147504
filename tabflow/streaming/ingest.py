"""Streaming ingest of uploaded impression text lines and of patient workbooks.

Impression lines arrive in any order, and a file's header may arrive after
its data lines.  A stateful step holds a file's lines until its header is
known (``applyInPandasWithState``); from then on each line leaves with the
header attached and is parsed by the same Spark SQL expressions as the
batch ingest.  The state is keyed by (file, salt): data lines are spread
over ``LINE_SALTS`` salts by a hash of their line number and the header is
copied to every salt, so one very large file is held and released by many
groups instead of one, and each group's state shrinks to the header once
it arrives.

Workbooks arrive as binary rows; streaming deduplication on the file name
lets each file through once, and the executor-side decoder of the batch
ingest turns it into records.

Both jobs write per micro-batch folders (see ``KeyedLog``/``AppendLog``), so
a batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tabflow.sources.impression_text import (
    QUARANTINE_COLUMNS,
    parse_lines_with_header,
    quarantined_lines,
    valid_rows,
)
from tabflow.sources.workbooks import decode_workbooks, quarantined_rows, record_rows
from tabflow.streaming.common import AppendLog, run_available

LINE_SCHEMA = "file_name string, line_no bigint, line string"
# Groups a file's lines are spread over while they wait for the header.
LINE_SALTS = 64
RELEASED_SCHEMA = "file_name string, line_no bigint, line string, header_line string"
HELD_SCHEMA = "header_line string, held_no array<bigint>, held_line array<string>"
WORKBOOK_SCHEMA = "file_name string, uploaded_at timestamp, content binary"


def release_lines(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Hold one salt of a file's lines until the header (line 1) is known, then release them with it.

    Rows flagged ``_echo`` are copies of the header sent to this salt only
    to supply the header text; they are never released as lines.
    """
    file_name = key[0]
    header, held_no, held_line = (None, [], [])
    if state.exists:
        header, held_no, held_line = state.get
        held_no, held_line = list(held_no or []), list(held_line or [])
    new = pd.concat(list(batches), ignore_index=True)
    if header is None:
        first = new[new["line_no"] == 1]
        if len(first):
            header = first["line"].iloc[0]
    new = new[~new["_echo"]]
    if header is None:
        state.update((None, held_no + new["line_no"].tolist(), held_line + new["line"].tolist()))
        return
    state.update((header, [], []))
    out = pd.DataFrame({
        "file_name": file_name,
        "line_no": pd.Series(held_no + new["line_no"].tolist(), dtype="int64"),
        "line": held_line + new["line"].tolist(),
    })
    out["header_line"] = header
    yield out


def salted_lines(lines: DataFrame, salts: int = LINE_SALTS) -> DataFrame:
    """Lines keyed by (file, salt), with the header also copied to every other salt as an echo."""
    first = F.col("line_no") == F.lit(1)
    data = lines.where(~first).select(
        "file_name", "line_no", "line",
        F.pmod(F.xxhash64(F.col("line_no")), F.lit(salts)).cast("int").alias("_salt"),
        F.lit(False).alias("_echo"))
    headers = lines.where(first).select(
        "file_name", "line_no", "line",
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    return data.unionByName(headers.withColumn("_echo", F.col("_salt") != F.lit(0)))


def parsed_line_stream(lines: DataFrame, salts: int = LINE_SALTS) -> DataFrame:
    # The state function travels with the task, so executors need no copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    released = salted_lines(lines, salts).groupBy("file_name", "_salt").applyInPandasWithState(
        release_lines, RELEASED_SCHEMA, HELD_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    return parse_lines_with_header(released)


def run_impression_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Ingest every line file available in ``source_dir`` and stop."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parsed = parsed_line_stream(reader.parquet(source_dir))
    rows, quarantine = AppendLog(f"{out_dir}/rows"), AppendLog(f"{out_dir}/quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows.write(valid_rows(batch), batch_id)
        quarantine.write(quarantined_lines(batch), batch_id)
        batch.unpersist()

    run_available(lambda: parsed.writeStream.outputMode("append").foreachBatch(write)
                  .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return AppendLog(f"{out_dir}/rows").read(spark)


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame | None:
    frame = AppendLog(f"{out_dir}/quarantine").read(spark)
    return frame.select(*QUARANTINE_COLUMNS) if frame is not None else None


def run_workbook_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Decode every workbook available in ``source_dir`` once and stop."""
    reader = spark.readStream.schema(WORKBOOK_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    once = reader.parquet(source_dir).dropDuplicates(["file_name"])
    decoded = decode_workbooks(once)
    records, quarantine = AppendLog(f"{out_dir}/records"), AppendLog(f"{out_dir}/quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        records.write(record_rows(batch), batch_id)
        quarantine.write(quarantined_rows(batch), batch_id)
        batch.unpersist()

    run_available(lambda: decoded.writeStream.outputMode("append").foreachBatch(write)
                  .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def workbook_records(spark: SparkSession, out_dir: str) -> DataFrame | None:
    return AppendLog(f"{out_dir}/records").read(spark)
