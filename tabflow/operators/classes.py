"""Class counts, ranking, pruning and label coding for imbalanced labels.

Class tables have one row per distinct label, a dictionary-sized table, so
ordering them in a single window is cheap; the row-level data is only ever
aggregated (partial counts before the shuffle) or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Classes need strictly more than this many rows to be kept.
MIN_CLASS_ROWS = 5


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per non-null label, compared exactly."""
    return (df.where(F.col(label).isNotNull())
              .groupBy(label).agg(F.count(F.lit(1)).alias("rows")))


def rank_classes(counts: DataFrame, label: str) -> DataFrame:
    """``rank`` 1 for the largest class; ties go to the smaller label (code-point order)."""
    order = Window.orderBy(F.desc("rows"), F.asc(label))
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def frequent_classes(counts: DataFrame, more_than: int = MIN_CLASS_ROWS) -> DataFrame:
    return counts.where(F.col("rows") > more_than)


def class_deficits(counts: DataFrame, kept: DataFrame) -> DataFrame:
    """Largest class size minus each kept class's size."""
    largest = F.max("rows").over(Window.partitionBy(F.lit(1)))
    with_max = counts.withColumn("_largest", largest)
    return (kept.join(with_max.select(kept.columns[0], "_largest"), kept.columns[0], "inner")
                .withColumn("deficit", (F.col("_largest") - F.col("rows")).cast("bigint"))
                .drop("_largest"))


def label_codes(ranked: DataFrame, label: str, more_than: int = MIN_CLASS_ROWS) -> DataFrame:
    """The label dictionary: code 0 for the largest kept class, and so on."""
    return (ranked.where(F.col("rows") > more_than)
                  .select(label, (F.col("rank") - 1).cast("int").alias("label_code")))


def keep_classes(df: DataFrame, classes: DataFrame, label: str) -> DataFrame:
    """Rows whose label exactly equals a kept class (a semi-join)."""
    return df.join(classes.select(label), label, "left_semi").select(*df.columns)


def encode_labels(df: DataFrame, codes: DataFrame, label: str, out: str = "label_code") -> DataFrame:
    """Attach the code of each row's label (rows of unknown labels are dropped)."""
    return df.join(codes.select(label, F.col("label_code").alias(out)), label, "inner")


def decode_labels(df: DataFrame, codes: DataFrame, label: str, code_col: str, out: str) -> DataFrame:
    """Map predicted codes back to names; a code missing from the dictionary is an error."""
    names = codes.select(F.col("label_code").alias(code_col), F.col(label).alias(out))
    joined = df.join(names, code_col, "left").select(*df.columns, out)
    return joined.withColumn(out, F.when(F.col(out).isNull(), F.raise_error(
        F.concat(F.lit("prediction code not in the label dictionary: "), F.col(code_col).cast("string"))
    )).otherwise(F.col(out)))
