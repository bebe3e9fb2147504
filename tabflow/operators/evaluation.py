"""Model evaluation: log loss, accuracy, prediction tables and best trials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPS = 1e-15


def clipped(p: str | Column, eps: float = EPS) -> Column:
    x = F.col(p) if isinstance(p, str) else p
    return F.least(F.greatest(x, F.lit(eps)), F.lit(1.0 - eps))


def log_loss_expr(label: str, prob: str, eps: float = EPS) -> Column:
    """Mean binary cross-entropy with the probability clipped to ``[eps, 1-eps]``."""
    p = clipped(prob, eps)
    y = F.col(label).cast("double")
    return F.avg(-(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p)))


def log_loss(df: DataFrame, label: str, prob: str, eps: float = EPS) -> float:
    return float(df.agg(log_loss_expr(label, prob, eps).alias("v")).first()["v"])


def accuracy_expr(label: str, prediction: str) -> Column:
    """Share of rows whose prediction equals the label."""
    return F.avg((F.col(prediction).cast("double") == F.col(label).cast("double")).cast("double"))


def accuracy(df: DataFrame, label: str, prediction: str) -> float:
    value = df.agg(accuracy_expr(label, prediction).alias("v")).first()["v"]
    return float(value) if value is not None else 0.0


def prediction_table(df: DataFrame, id_cols: list[str], label: str, prediction: str) -> DataFrame:
    """Predicted and actual classes side by side as ``test`` and ``predict``."""
    return df.select(*id_cols, F.col(label).cast("int").alias("test"), F.col(prediction).cast("int").alias("predict"))


def best_trial(trials: DataFrame, metric: str = "accuracy", param: str = "seed") -> DataFrame:
    """The trial with the highest metric; ties go to the smallest parameter."""
    return trials.orderBy(F.desc(metric), F.asc(param)).limit(1)


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows per (actual, predicted) class, with the share of the actual class.

    ``share`` of a diagonal cell is the class's recall.  The counts are
    combined map-side; the share's window runs over the small count table.
    """
    pairs = df.groupBy(F.col(label).cast("int").alias("actual"),
                       F.col(prediction).cast("int").alias("predicted")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("actual"))
    return pairs.withColumn("share", F.col("rows") / total)


def calibration_bins(df: DataFrame, label: str, prob: str, bins: int = 10) -> DataFrame:
    """Reliability table: rows, mean score and observed rate per score bin.

    Bin ``b`` holds scores in ``[b / bins, (b + 1) / bins)``; a score of
    exactly 1 falls into the last bin.  Bins without rows are absent.
    """
    p = F.col(prob).cast("double")
    b = F.least(F.floor(p * F.lit(bins)), F.lit(bins - 1)).cast("int")
    return (df.where(p.isNotNull())
              .groupBy(b.alias("bin"))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.avg(p).alias("mean_score"),
                   F.avg(F.col(label).cast("double")).alias("observed_rate"))
              .withColumns({"lower": F.col("bin") / F.lit(bins), "upper": (F.col("bin") + 1) / F.lit(bins)})
              .select("bin", "lower", "upper", "rows", "mean_score", "observed_rate"))


def class_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per class: support, predicted rows, true positives, precision, recall and F1.

    Computed from the (actual, predicted) count table, which holds at most
    one row per pair of classes.  Precision is null for a class never
    predicted, recall for a class absent from the labels.
    """
    counts = confusion_counts(df, label, prediction)
    support = counts.groupBy(F.col("actual").alias("class")).agg(F.sum("rows").alias("support"))
    predicted = counts.groupBy(F.col("predicted").alias("class")).agg(F.sum("rows").alias("predicted_rows"))
    hits = counts.where(F.col("actual") == F.col("predicted")) \
        .select(F.col("actual").alias("class"), F.col("rows").alias("true_positives"))
    table = support.join(predicted, "class", "full").join(hits, "class", "left") \
        .fillna(0, ["support", "predicted_rows", "true_positives"])
    tp = F.col("true_positives").cast("double")
    table = table.withColumns({"precision": F.try_divide(tp, F.col("predicted_rows")),
                               "recall": F.try_divide(tp, F.col("support"))})
    f1 = F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return table.withColumn("f1", f1).select("class", "support", "predicted_rows", "true_positives",
                                             "precision", "recall", "f1")
