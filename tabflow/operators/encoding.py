"""Encoding text columns and assembling model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import null_or_nan_to

# Sex codes of the diagnosis model: exactly these texts, anything else null.
SEX_CODES = {"male": 0, "female": 1}

# Filler for missing model inputs; tree learners reject null and NaN.
MISSING = -999.0


def sex_code(col: str = "Sex") -> Column:
    expr = None
    for text, code in SEX_CODES.items():
        cond = F.col(col) == F.lit(text)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def fit_string_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fit codes 0, 1, ... on the sorted distinct non-null values of each column.

    The result is a small dictionary table ``(column, value, code)`` to be
    saved and applied to later data; sorting is by code point.
    """
    parts = [
        df.where(F.col(c).isNotNull()).select(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")).distinct()
        for c in cols
    ]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    order = Window.partitionBy("column").orderBy("value")
    return values.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def apply_string_codes(df: DataFrame, codes: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Replace each column by its fitted code; unseen values and null get the next code.

    ``cols`` maps input columns to output names.  The "next code" of a
    column is its number of fitted values, read as one scalar per column.
    """
    sizes = {r["column"]: int(r["n"]) for r in codes.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = df
    for col, name in cols.items():
        lookup = codes.where(F.col("column") == col).select(
            F.col("value").alias(f"_v_{col}"), F.col("code").alias(f"_c_{col}"))
        out = (out.join(lookup, out[col].cast("string") == lookup[f"_v_{col}"], "left")
                  .withColumn(name, F.coalesce(F.col(f"_c_{col}"), F.lit(sizes.get(col, 0))).cast("int"))
                  .drop(f"_v_{col}", f"_c_{col}"))
    return out


def feature_array(cols: Sequence[str | Column], filler: float = MISSING) -> Column:
    """The columns as ``array<double>``, with null and NaN replaced by ``filler``."""
    return F.array(*[null_or_nan_to(F.col(c) if isinstance(c, str) else c, filler).cast("double") for c in cols])
