"""Session helpers: a tuned SparkSession and the shared working folder."""

from __future__ import annotations

import re
import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Settings every job benefits from: adaptive execution re-plans joins and
# partition counts at runtime, splits skewed join partitions and keeps the
# UI (a web server) off.  Streaming state (exact deduplication keys, held
# lines, running counts) lives in RocksDB on local disk with changelog
# checkpoints, so large state is not held on the JVM heap.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tabflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; that value is used as
    is.  When it is unset, a local session gets a fresh folder, registered as
    its checkpoint folder; on a cluster that is an error, since executors
    would each write to their own disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="tabflow-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder; ``parts`` name the table or job."""
    return "/".join([checkpoint_root(spark), "tabflow", *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder that no earlier run has used."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_once(spark: SparkSession, path: str, write: Callable[[], None]) -> str:
    """Fill ``path`` by calling ``write``, unless an earlier run has finished doing so.

    The marker is written last, so a run that was cut short is repeated.
    """
    if not path_exists(spark, f"{path}/complete/_SUCCESS"):
        write()
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{path}/complete")
    return path


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Save a new version of what lies below ``root``: ``write`` fills a new folder, then its name is published.

    Readers keep finding the version before until the new one is whole.
    """
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    write(f"{root}/versions/{name}")
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{root}/published/{name}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(marker)
    return f"{root}/versions/{name}"


def published(spark: SparkSession, root: str) -> str | None:
    """The folder of the latest whole version below ``root``, or None."""
    names = list_dir(spark, f"{root}/published")
    return f"{root}/versions/{names[-1]}" if names else None


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when absent)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))
