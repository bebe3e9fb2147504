"""Row cleaning: deduplication, sentinel handling, recoding and filling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.columns import null_or_nan_to

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# The value that stands for "unknown" in every numeric impression column.
SENTINEL = -1


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def dedup_rows(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop exact duplicates of whole rows, or of the projection on ``cols``.

    Spark deduplicates with a hash aggregate whose partial step runs before
    the shuffle, so a large group of copies collapses on the map side.
    """
    if cols is None:
        return df.distinct()
    return df.select(*cols).distinct()


def sentinel_to_null(df: DataFrame, sentinel: int = SENTINEL, cols: Iterable[str] | None = None) -> DataFrame:
    """Turn ``sentinel`` into null in every numeric column (text is untouched)."""
    targets = set(cols) if cols is not None else set(numeric_columns(df))
    return df.select(*[
        F.when(F.col(f.name) == F.lit(sentinel), F.lit(None).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
        if f.name in targets else F.col(f.name)
        for f in df.schema.fields
    ])


def remap_values(df: DataFrame, col: str, mapping: Mapping, out: str | None = None,
                 keep_others: bool = True, out_type: str | None = None) -> DataFrame:
    """Recode listed values of ``col``; other values pass through or become null."""
    expr: Column | None = None
    for src, dst in mapping.items():
        cond = F.col(col) == F.lit(src)
        expr = F.when(cond, F.lit(dst)) if expr is None else expr.when(cond, F.lit(dst))
    other = F.col(col) if keep_others else F.lit(None)
    expr = other if expr is None else expr.otherwise(other)
    if out_type is not None:
        expr = expr.cast(out_type)
    return df.withColumn(out or col, expr)


def complete_rows(df: DataFrame, sentinel: int = SENTINEL) -> Column:
    """True for rows with no null anywhere and no sentinel in a numeric column."""
    conds = [F.col(f.name).isNotNull() for f in df.schema.fields]
    conds += [F.col(c) != F.lit(sentinel) for c in numeric_columns(df)]
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def drop_incomplete(df: DataFrame, sentinel: int = SENTINEL) -> DataFrame:
    """Drop every row with a null or a numeric sentinel.

    Equivalent to ``sentinel_to_null`` followed by ``dropna`` but leaves the
    kept values untouched and is a plain filter Catalyst can push down.
    """
    return df.where(complete_rows(df, sentinel))


def recode_unknown_gender(df: DataFrame, col: str = "user_gender_id") -> DataFrame:
    """Unknown gender (-1) counts as gender 0, so those rows survive cleaning."""
    return remap_values(df, col, {SENTINEL: 0})


def clean_impressions(impressions: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Distinct rows, unknown gender recoded to 0, then only complete rows kept."""
    distinct = impressions if deduplicated else dedup_rows(impressions)
    return drop_incomplete(recode_unknown_gender(distinct))


def flag_complete(distinct: DataFrame, flag: str = "_complete") -> DataFrame:
    """Recode unknown gender and add a flag for rows that survive cleaning.

    Meant for distinct rows that are written once and read by several
    branches: those that need cleaned rows filter on the flag (one boolean
    column) instead of re-reading every column.
    """
    recoded = recode_unknown_gender(distinct)
    return recoded.withColumn(flag, complete_rows(recoded))


def fill_constant(df: DataFrame, value: float, cols: Iterable[str]) -> DataFrame:
    """Replace null and NaN in ``cols`` with ``value``."""
    targets = set(cols)
    return df.select(*[
        null_or_nan_to(f.name, value).cast(f.dataType).alias(f.name) if f.name in targets else F.col(f.name)
        for f in df.schema.fields
    ])


def select_features(df: DataFrame, keep: Iterable[str] | None = None, drop: Iterable[str] = (),
                    skip_leading: int = 0) -> DataFrame:
    """Pick columns by name, or as "all but the first ``skip_leading`` and ``drop``"."""
    if keep is not None:
        return df.select(*keep)
    dropped = set(drop)
    return df.select(*[c for c in df.columns[skip_leading:] if c not in dropped])
