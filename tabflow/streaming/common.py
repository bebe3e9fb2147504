"""Shared pieces of the streaming jobs.

* ``KeyedLog``: a table updated by key from ``foreachBatch``.  Every
  micro-batch writes its rows into its own ``batch=<id>`` folder with
  overwrite, so a batch replayed after a failure replaces its own output
  and never duplicates it; readers take each key's row from the latest
  batch.  This gives exactly-once upserts without a transactional table
  format.
* ``with_row_key``: a compact key for exact-duplicate removal in state.
* ``run_available``: process everything available, then stop; a rerun
  with the same checkpoint continues where the last one ended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from tabflow.session import list_dir


def with_row_key(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Add ``_row_hash``: a 64-bit hash of all columns.

    Deduplicating on (``instance_id`` or the first column, ``_row_hash``)
    keeps sixteen bytes per distinct row in state instead of the whole row;
    two different rows would have to share their id and a 64-bit hash to
    be confused.
    """
    cols = list(cols or df.columns)
    return df.withColumn("_row_hash", F.xxhash64(*[F.col(c) for c in cols]))


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch={batch_id:012d}"


class KeyedLog:
    """Rows upserted by key, one folder per micro-batch."""

    def __init__(self, path: str, keys: Sequence[str]):
        self.path = path.rstrip("/")
        self.keys = list(keys)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_folder(self.path, batch_id))

    def batches(self, spark: SparkSession) -> list[int]:
        return [int(n.split("=")[1]) for n in list_dir(spark, self.path) if n.startswith("batch=")]

    def history(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """All versions written by batches before ``before`` (all when None)."""
        ids = [b for b in self.batches(spark) if before is None or b < before]
        if not ids:
            return None
        paths = [batch_folder(self.path, b) for b in ids]
        return spark.read.option("basePath", self.path).parquet(*paths)

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest version of every key (the table's current contents)."""
        versions = self.history(spark, before)
        if versions is None:
            return None
        values = [c for c in versions.columns if c not in self.keys and c != "batch"]
        newest = versions.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
        return newest.select(*self.keys, *[F.col("_v")[c].alias(c) for c in values])


class AppendLog:
    """Rows appended once per micro-batch (a replayed batch overwrites its own folder).

    With ``keys``, the rows of a batch lie in ``groups`` folders by a hash of these
    columns, so that later batches read only the groups that they touch.
    """

    #: Files of a group per batch, so that one busy key does not hold a task up.
    GROUP_FILES = 4

    def __init__(self, path: str, keys: Sequence[str] = (), groups: int = 64):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.groups = groups

    def _group(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.groups)).cast("int")

    def write(self, df: DataFrame, batch_id: int, spark: SparkSession | None = None) -> DataFrame:
        """Write the batch and return what was written.  A batch without rows has no files, so its columns are named.

        A streaming query's own session does not adapt its plans, so work on the result is
        faster in the session that started the query: pass it as ``spark``.
        """
        if self.keys:
            # Without this, every partition of the query's state would write a file per group.
            part = F.pmod(F.xxhash64(*df.columns), F.lit(self.GROUP_FILES))
            grouped = df.withColumn("group", self._group()).repartition("group", part)
            grouped.write.mode("overwrite").partitionBy("group").parquet(batch_folder(self.path, batch_id))
        else:
            df.write.mode("overwrite").parquet(batch_folder(self.path, batch_id))
        return (spark or df.sparkSession).read.schema(df.schema).parquet(batch_folder(self.path, batch_id)).select(*df.columns)

    def read(self, spark: SparkSession, before: int | None = None, near: DataFrame | None = None) -> DataFrame | None:
        """Rows of earlier batches; with ``near``, only the groups that its keys fall into."""
        ids = [int(n.split("=")[1]) for n in list_dir(spark, self.path) if n.startswith("batch=")]
        ids = [b for b in ids if before is None or b < before]
        if not ids:
            return None
        reader = spark.read.option("basePath", self.path)
        if self.keys and near is not None:
            reader = reader.schema(StructType([*near.schema.fields, StructField("group", IntegerType())]))
        frame = reader.parquet(*[batch_folder(self.path, b) for b in ids])
        if self.keys and near is not None:
            touched = [row["g"] for row in near.select(self._group().alias("g")).distinct().collect()]
            frame = frame.where(F.col("group").isin(touched))
        return frame.drop("batch", "group")


def run_available(stream_writer_factory: Callable[[], StreamingQuery]) -> None:
    """Start the query, process all available input, wait for it to stop."""
    query = stream_writer_factory()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
