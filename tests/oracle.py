"""Compare a Spark result with DuckDB running reference SQL over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(repr(_norm(x)) for x in v) + "]"
    if isinstance(v, datetime.date):
        v = pd.Timestamp(v)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalized_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in pdf[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    """Equal as multisets of rows, doubles rounded to 6 places, same columns."""
    expected = duckdb_result(sql, data_dir)
    actual_rows = [tuple(r) for r in spark_df.collect()]
    actual = pd.DataFrame(actual_rows, columns=spark_df.columns, dtype=object)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = normalized_rows(actual, list(actual.columns))
    e = normalized_rows(expected.astype(object), list(expected.columns))
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if a != e:
        diff = [(x, y) for x, y in zip(a, e) if x != y][:3]
        raise AssertionError(f"rows differ, first differences: {diff}")
