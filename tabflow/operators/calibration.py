"""Scores that can be read as rates, and how sure a difference between two models is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESAMPLES = 1000
#: Differences are added up as whole numbers of this fraction, so that their order does not matter.
FRACTION = 1e9
#: How likely 0, 1, 2, ... draws or fewer are, if one is expected.
_DRAWS = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 18)]))


def fit_rates(known: DataFrame, label: str, score: str) -> IsotonicRegressionModel | None:
    """The non-decreasing function of the score that comes closest to the labels; None without rows.

    A positive at the lowest score and a negative at the highest are added, which keep
    the rates above 0 and below 1.  Rows are counted per score first.
    """
    counts = known.groupBy(F.col(score).alias("score")).agg(F.avg(F.col(label).cast("double")).alias("rate"), F.count("*").cast("double").alias("n"))
    ends = known.agg(F.min(score).alias("low"), F.max(score).alias("high")).first()
    if ends["low"] is None:
        return None
    invented = known.sparkSession.createDataFrame([(ends["low"], 1.0, 1.0), (ends["high"], 0.0, 1.0)], "score double, rate double, n double")
    model = IsotonicRegression(featuresCol="score", labelCol="rate", weightCol="n")
    return model.fit(counts.unionByName(invented).groupBy("score").agg(
        (F.sum(F.col("rate") * F.col("n")) / F.sum("n")).alias("rate"), F.sum("n").alias("n")))


def with_rates(scored: DataFrame, model: IsotonicRegressionModel | None, score: str, out: str) -> DataFrame:
    """Add the rate that belongs to each score; without a model the score itself."""
    if model is None:
        return scored.withColumn(out, F.col(score))
    return model.setFeaturesCol(score).setPredictionCol(out).transform(scored)


def mean_interval(groups: DataFrame, key: str, total: str, rows: str, seed: int = 0, resamples: int = RESAMPLES) -> tuple[float | None, float | None]:
    """The 2.5% and 97.5% quantiles of the mean over random resamples of whole groups.

    ``groups`` has one row per ``key`` with the sum and number of its values.  Each
    group is drawn a random number of times, one on average, by a hash of its key and
    the resample's number.  So one pass suffices, and the result repeats exactly.
    """
    def resampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        sums = np.zeros((2, resamples), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                mixed = np.asarray(part["hash"]).view(np.uint64)[:, None] + numbers
                mixed = (mixed ^ mixed >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
                mixed = (mixed ^ mixed >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
                draws = np.searchsorted(_DRAWS, ((mixed ^ mixed >> np.uint64(31)) >> np.uint64(11)) * 2.0**-53)
                sums += np.stack([np.asarray(part[c]) @ draws for c in ("total", "n")])
        yield pa.RecordBatch.from_arrays([pa.array(range(resamples), pa.int32()), *map(pa.array, sums)], ["resample", "total", "n"])

    whole = groups.select(F.xxhash64(F.lit(seed), key).alias("hash"), F.round(F.col(total) * FRACTION).cast("long").alias("total"),
                          F.col(rows).cast("long").alias("n"))
    means = (whole.mapInArrow(resampled, "resample int, total long, n long").groupBy("resample")
             .agg((F.sum(F.col("total").cast("decimal(38,0)")).cast("double") / FRACTION / F.nullif(F.sum("n"), F.lit(0))).alias("mean")))
    return tuple(means.agg(F.percentile("mean", F.array(F.lit(0.025), F.lit(0.975)))).first()[0] or (None, None))
