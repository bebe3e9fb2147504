"""Reading the stored Parquet tables of a data folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    Parquet carries its schema, so nothing is inferred; Catalyst pushes
    column selections and filters of later steps into this scan.
    """
    return spark.read.parquet(table_path(data_dir, name))


@cache
def code_version() -> str:
    """A hash of the library's source, so that results saved by other code are not reused."""
    def sources(folder: Traversable) -> Iterator[bytes]:
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.is_dir():
                yield from sources(entry)
            elif entry.name.endswith(".py"):
                yield entry.read_bytes()

    return hashlib.sha256(b"\n".join(sources(files("tabflow")))).hexdigest()


def dataset_token(spark: SparkSession, data_dir: str, tables: list[str], *settings: object) -> str:
    """A short fingerprint of input tables (path, size, modification time), settings and code."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [code_version(), repr(settings)]
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        for status in fs.listStatus(path) if fs.exists(path) else []:
            parts.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:16]
