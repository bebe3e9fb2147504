"""Model fitting and scoring with Spark MLlib.

MLlib's estimators fit in a distributed way: tree learners aggregate split
statistics per partition and only the model reaches the driver.  Out-of-bag
accuracy comes from forests whose trees are distributed, too.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    OneVsRest,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.encoding import MISSING
from tabflow.operators.forest import bootstrapped, grow, numbered_rows, out_of_bag_accuracy, seed_accuracies, value_ranges

VECTOR = "features_vec"

# Partitions of every training input: the setting of this name, else the cluster's
# cores.  Iterative learners run several jobs per iteration, so every core should
# get a share of the rows, and more shares than cores would only add tasks.
FIT_PARTITIONS_SETTING = "spark.tabflow.fitPartitions"

#: Training rows of one task on average; larger inputs get more tasks than cores.
FIT_TASK_ROWS = 1_000_000

# Settings of the diagnosis forest: 10 trees grown until pure (up to
# MLlib's depth limit of 30), the square root of the feature count tried
# per split, each tree on a bootstrap sample.
FOREST_TREES = 10
FOREST_DEPTH = 30
FOREST_SEED = 36
FOREST_BINS = 128


def with_vector(df: DataFrame, array_col: str = "features", out: str = VECTOR) -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def fit_partitions(spark: SparkSession) -> int:
    """Over how many tasks a fit is spread at least.  Fits repeat exactly with the same number."""
    return int(spark.conf.get(FIT_PARTITIONS_SETTING, str(spark.sparkContext.defaultParallelism)))


def training_input(df: DataFrame, vector: str | None = VECTOR) -> DataFrame:
    """Cache the training rows in an order that depends on their values alone.

    MLlib draws its samples by partition and row order.  Rows are therefore
    placed and sorted by a hash of their values (all columns but ``vector``),
    so equal inputs give equal models however they are stored.
    """
    place = F.xxhash64(*[c for c in df.columns if c != vector])
    tasks = max(fit_partitions(df.sparkSession), -(-df.count() // FIT_TASK_ROWS))
    return df.repartition(tasks, place).sortWithinPartitions(place).cache()


def forest(seed: int = FOREST_SEED, num_trees: int = FOREST_TREES, bootstrap: bool = True,
           weight_col: str | None = None) -> RandomForestClassifier:
    rf = RandomForestClassifier(
        featuresCol=VECTOR, labelCol="label", numTrees=num_trees, maxDepth=FOREST_DEPTH,
        featureSubsetStrategy="sqrt", bootstrap=bootstrap, subsamplingRate=1.0,
        impurity="gini", minInstancesPerNode=1, minInfoGain=0.0, maxBins=FOREST_BINS, seed=seed)
    if weight_col:
        rf.setWeightCol(weight_col)
    return rf


def fit_forest(train: DataFrame, seed: int = FOREST_SEED) -> RandomForestClassificationModel:
    """Fit MLlib's forest on rows with ``features`` (array) and ``label``.

    Its trees grow with the rows and are held in the driver's memory; ``forest.fit_forest`` has no such limit.
    """
    data = training_input(with_vector(train))
    model = forest(seed).fit(data)
    data.unpersist()
    return model


def fit_logistic_ovr(train: DataFrame, n_rows: int, parallelism: int = 4):
    """One-vs-rest logistic regression with an intercept and an L2 penalty of strength 1.

    The penalty ``0.5 * ||w||^2`` added to a summed loss equals MLlib's
    mean loss with ``regParam = 1 / n``; features are used unscaled.
    """
    lr = LogisticRegression(featuresCol=VECTOR, labelCol="label", regParam=1.0 / max(n_rows, 1),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=100)
    ovr = OneVsRest(classifier=lr, featuresCol=VECTOR, labelCol="label", parallelism=parallelism)
    data = training_input(with_vector(train))
    model = ovr.fit(data)
    data.unpersist()
    return model


def oob_accuracy(train: DataFrame, seed: int = FOREST_SEED, num_trees: int = FOREST_TREES) -> tuple[int, float]:
    """Out-of-bag accuracy of a forest: each row is judged by the trees whose bootstrap sample lacks it.

    A row's prediction is the code with most votes, ties to the smallest.
    Returns (rows with an out-of-bag tree, accuracy).
    """
    rows = numbered_rows(train, value_ranges(train))
    sample = bootstrapped(rows, [seed], num_trees).cache()
    result = out_of_bag_accuracy(sample, grow(sample, rows, num_trees, FOREST_DEPTH, [seed]))
    sample.unpersist()
    rows.table.unpersist()
    return result


def sweep_forest_seeds(train: DataFrame, test: DataFrame, seeds: Sequence[int], on_result,
                       parallelism: int = 8) -> None:
    """Fit one forest per seed and report ``(seed, accuracy)`` as soon as it is known."""
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for found in seed_accuracies(train, test, FOREST_TREES, FOREST_DEPTH, seeds):
            list(pool.map(on_result, *zip(*found.items())))


# ---------------------------------------------------------------------------
# Conversion model.

CONVERSION_TREES = 80
CONVERSION_STEP = 0.1
CONVERSION_MIN_ROWS = 20
# MLlib grows trees level by level and has no leaf cap, so any depth up
# to 5 keeps within 63 leaves and the depth limit of 7.  Deeper trees overfit
# the item encodings, which carry each training row's own label.  Depth and
# least leaf size are the choice of ``conversion_model_settings_sweep``, which
# checks models on the last training day.
CONVERSION_DEPTH = 2


def _filled(c: str) -> str:
    return f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), CAST(NULL AS DOUBLE)), {MISSING}D) AS `_f_{c}`"


def conversion_pipeline(features: Sequence[str], categorical: Sequence[str], max_iter: int = CONVERSION_TREES,
                        max_depth: int = CONVERSION_DEPTH, step: float = CONVERSION_STEP,
                        min_rows: int = CONVERSION_MIN_ROWS, seed: int = 0) -> Pipeline:
    """Fill missing inputs, index categoricals, assemble, boost.

    Missing values become -999, categoricals are indexed (unseen values get
    an extra index) so the trees split them as categories, and the model
    is binary boosted trees with ``min_rows`` rows per leaf at least.
    """
    fill = SQLTransformer(statement="SELECT *, " + ", ".join(_filled(c) for c in features) + " FROM __THIS__")
    indexers = [StringIndexer(inputCol=f"_f_{c}", outputCol=f"_cat_{c}", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in categorical]
    cats = set(categorical)
    assembler = VectorAssembler(inputCols=[f"_cat_{c}" if c in cats else f"_f_{c}" for c in features],
                                outputCol=VECTOR)
    gbt = GBTClassifier(featuresCol=VECTOR, labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                        stepSize=step, minInstancesPerNode=min_rows, maxBins=64, seed=seed)
    return Pipeline(stages=[fill, *indexers, assembler, gbt])


def fit_conversion_model(train: DataFrame, features: Sequence[str], categorical: Sequence[str],
                         label: str = "is_trade", **settings) -> PipelineModel:
    data = training_input(train.withColumn("label", F.col(label).cast("double")))
    model = conversion_pipeline(features, categorical, **settings).fit(data)
    data.unpersist()
    return model


def score_probability(model: PipelineModel, df: DataFrame, out: str = "predicted_score") -> DataFrame:
    """Probability of class 1 per row."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array(F.col("probability")).getItem(1))
