"""Conversion models: fit boosted trees on the features, score and evaluate.

Offline mode splits the raw labelled rows by day first, builds training
features from the earlier days only and scores the later days, so no
holdout label reaches a feature.  Online mode trains on the whole log and
scores the new impressions, writing the submission file.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.functions.columns import utc_time
from tabflow.operators.boosting import Settings, class_shares, fit_leaf_caps
from tabflow.operators.calibration import fit_rates, mean_interval, with_rates
from tabflow.operators.cleaning import clean_impressions
from tabflow.operators.evaluation import EPS, calibration_bins, clipped, log_loss, log_loss_expr
from tabflow.operators.encoding import MISSING, feature_array
from tabflow.operators.models import fit_conversion_model, fit_partitions, score_probability
from tabflow.plans.conversion import (
    CUTOFF_DAY,
    ScoringLookups,
    TrainingTables,
    _impressions,
    _scoring,
    materialize,
    saved_features,
    saved_lookups,
    scoring_features,
    temporal_sides,
    training_tables,
)
from tabflow.operators.profile import ENCODING_COLUMNS
from tabflow.plans.point_in_time import daily_item_profile
from tabflow.schemas import CONVERSION_CATEGORICAL, CONVERSION_FEATURES, TRAINING_FEATURE_COLUMNS
from tabflow.session import fresh_work_path, publish, published, work_path
from tabflow.sources.tables import dataset_token
from tabflow.sources.sinks import (
    load_training_tables,
    read_delimited,
    read_submission,
    save_training_tables,
    write_feature_table,
    write_submission,
)


def feature_matrix(features: DataFrame) -> DataFrame:
    """Label and the 29 features as doubles in model order, -999 for missing."""
    return features.select(
        "instance_id",
        F.col("is_trade").cast("double").alias("label"),
        feature_array(CONVERSION_FEATURES, MISSING).alias("features"),
        F.array(*[F.lit(c) for c in CONVERSION_CATEGORICAL]).alias("categorical_features"),
    )


def fit_model(features: DataFrame, **settings) -> PipelineModel:
    return fit_conversion_model(features, CONVERSION_FEATURES, CONVERSION_CATEGORICAL, **settings)


def _saved_training(spark: SparkSession, impressions: DataFrame, name: str) -> TrainingTables:
    """Build the training tables, write them and continue from the written copy."""
    path = fresh_work_path(spark, name)
    save_training_tables(training_tables(impressions), path)
    return load_training_tables(spark, path)


def offline_scores(spark: SparkSession, data_dir: str, **settings) -> tuple[int, DataFrame]:
    """Train on days before the cutoff and score every holdout row as stored."""
    train_rows, holdout_rows = temporal_sides(_impressions(spark, data_dir))
    training = _saved_training(spark, train_rows, "conversion_offline")
    model = fit_model(training.features, **settings)
    holdout = scoring_features(holdout_rows, training, keep=("is_trade",))
    scored = score_probability(model, holdout)
    return training.features.count(), scored.select("instance_id", "is_trade", "predicted_score")


def conversion_model_settings_sweep(spark: SparkSession, data_dir: str, depths: Sequence[int] = (2, 3, 5, 7),
                                    leaf_rows: Sequence[int] = (20, 200), parallelism: int = 4) -> DataFrame:
    """Log loss per tree depth and least rows per leaf, and which pair to choose.

    Models are fitted on the days before the last training day and checked on
    that day.  The holdout days play no part, so the offline validation stays
    an honest test of the choice.
    """
    known, _ = temporal_sides(_impressions(spark, data_dir))
    fitting, checking = temporal_sides(known, CUTOFF_DAY - 1)
    training = _saved_training(spark, fitting, "settings_sweep")
    checked = materialize(scoring_features(checking, training, keep=("is_trade",)), "settings_sweep_checked")
    sizes = training.features.count(), checked.count()

    def trial(setting: tuple[int, int]) -> tuple:
        model = fit_model(training.features, max_depth=setting[0], min_rows=setting[1])
        return *setting, *sizes, log_loss(score_probability(model, checked), "is_trade", "predicted_score")

    with ThreadPoolExecutor(parallelism) as pool:
        trials = list(pool.map(trial, product(depths, leaf_rows)))
    best = min(trials, key=lambda t: (t[4], t[0], -t[1]))
    return spark.createDataFrame(
        [(*t, t is best) for t in trials],
        "max_depth int, min_leaf_rows int, train_rows bigint, holdout_rows bigint, log_loss double, chosen boolean")


#: Trees of the purchase model that grow by the largest gain, to 7 levels at most.
LEAFWISE = Settings(rounds=80, depth=7, leaves=63, rate=0.1, leaf_rows=20, leaf_weight=1e-3, penalty=0.0)


def leafwise_scores(train: DataFrame, rows: DataFrame, caps: Sequence[int], settings: Settings = LEAFWISE) -> dict[int, DataFrame]:
    """For each leaf cap, ``rows`` with the ``predicted_score`` of a purchase model whose trees have that cap."""
    models = fit_leaf_caps(train.select("instance_id", "is_trade", feature_array(CONVERSION_FEATURES, MISSING).alias("features")),
                           settings, caps, label="is_trade")
    ready = rows.withColumn("_features", feature_array(CONVERSION_FEATURES, MISSING))
    return {cap: class_shares(ready, model, "_features", "_shares").withColumn("predicted_score", F.col("_shares")[1]).drop("_features", "_shares")
            for cap, model in zip(caps, models)}


def conversion_leaf_cap_sweep(spark: SparkSession, data_dir: str, caps: Sequence[int] = (4, 8, 16, 31, 63)) -> DataFrame:
    """Log loss of the purchase model per leaf cap, and which cap to choose.

    Trees always split the leaf with the largest gain next, so a cap keeps the most
    useful splits at any depth.  Rows are those of ``conversion_model_settings_sweep``:
    fitted before the last training day, checked on it.
    """
    known, _ = temporal_sides(_impressions(spark, data_dir))
    fitting, checking = temporal_sides(known, CUTOFF_DAY - 1)
    training = _saved_training(spark, fitting, "leaf_cap_sweep")
    checked = materialize(scoring_features(checking, training, keep=("is_trade",)), "leaf_cap_sweep_checked")
    sizes = training.features.count(), checked.count()

    trials = [(cap, *sizes, log_loss(scored, "is_trade", "predicted_score"))
              for cap, scored in leafwise_scores(training.features, checked, caps).items()]
    best = min(trials, key=lambda t: (t[3], t[0]))
    return spark.createDataFrame([(*t, t is best) for t in trials],
                                 "max_leaves int, train_rows bigint, holdout_rows bigint, log_loss double, chosen boolean")


def _models_by_encoding(spark: SparkSession, data_dir: str) -> tuple[int, DataFrame, dict[str, PipelineModel]]:
    """Training rows, holdout features, and a model for each way to encode the training items.

    Both models see the same rows, settings and holdout features; only the
    four item encodings of the training rows differ.
    """
    train_rows, holdout_rows = temporal_sides(_impressions(spark, data_dir))
    training = _saved_training(spark, train_rows, "leak_free_validation")
    holdout = materialize(scoring_features(holdout_rows, training, keep=("is_trade",)), "leak_free_holdout")
    earlier = (training.features.drop(*ENCODING_COLUMNS).withColumn("log_date", F.to_date(utc_time("context_timestamp")))
               .join(daily_item_profile(clean_impressions(train_rows)), ["item_id", "log_date"])
               .select(*TRAINING_FEATURE_COLUMNS))
    return training.features.count(), holdout, {"all_days": fit_model(training.features), "earlier_days": fit_model(earlier)}


def conversion_leak_free_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout log loss with each row's own label in its item's encodings, and with earlier days only."""
    n_train, holdout, models = _models_by_encoding(spark, data_dir)
    sizes = n_train, holdout.count()
    losses = [(name, *sizes, log_loss(score_probability(model, holdout), "is_trade", "predicted_score")) for name, model in models.items()]
    return spark.createDataFrame(losses, "encoding string, train_rows bigint, holdout_rows bigint, log_loss double")


def conversion_encoding_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether item encodings from earlier days only change the holdout log loss, or whether it may be chance.

    The interval comes from resampled users, since a user's rows are alike.
    """
    _, holdout, models = _models_by_encoding(spark, data_dir)
    scored, kept = holdout, [*holdout.columns]
    y = F.col("is_trade").cast("double")
    for name, model in models.items():
        p = clipped(F.col("predicted_score"), EPS)
        scored = score_probability(model, scored).withColumn(name, -(y * F.log(p) + (1 - y) * F.log(1 - p))).select(*kept, name)
        kept.append(name)
    users = materialize(scored.groupBy("user_id").agg(F.sum(F.col("earlier_days") - F.col("all_days")).alias("total"), F.count("*").alias("n")),
                        "loss_differences")
    lower, upper = mean_interval(users, "user_id", "total", "n")
    return users.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("holdout_rows"), F.count("*").alias("users"),
        (F.sum("total") / F.sum("n")).alias("loss_difference"), F.lit(lower).cast("double").alias("lower"), F.lit(upper).cast("double").alias("upper"),
        F.when(F.lit(upper).cast("double") < 0, "earlier_days").when(F.lit(lower).cast("double") > 0, "all_days").alias("better"))


def calibrated_conversion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase scores of the holdout days and of the scoring batch, corrected to purchase rates.

    The correction is learnt on the holdout days, which the model has not seen.
    """
    train_rows, holdout_rows = temporal_sides(_impressions(spark, data_dir))
    training = _saved_training(spark, train_rows, "calibration")
    model = fit_model(training.features)
    known = materialize(score_probability(model, scoring_features(holdout_rows, training, keep=("is_trade",)))
                        .select("instance_id", F.col("is_trade").cast("int").alias("is_trade"), "predicted_score"), "calibration_holdout")
    new = score_probability(model, scoring_features(_scoring(spark, data_dir), training)).select(
        "instance_id", F.lit(None).cast("int").alias("is_trade"), "predicted_score")
    rates = fit_rates(known, "is_trade", "predicted_score")
    return with_rates(known.unionByName(new), rates, "predicted_score", "calibrated_score")


def conversion_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training features assembled in the model's order, ready for fitting."""
    return feature_matrix(saved_features(spark, data_dir))


def constant_baseline_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout log loss of predicting the training purchase rate for every row."""
    train_rows, holdout_rows = temporal_sides(_impressions(spark, data_dir))
    rate = clean_impressions(train_rows).agg(F.avg(F.col("is_trade").cast("double")).alias("r")).first()["r"]
    rate = float(rate) if rate is not None else 0.0
    q = clipped(F.lit(rate), EPS)
    y = F.col("is_trade").cast("double")
    return holdout_rows.agg(
        F.lit(rate).alias("train_rate"),
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg(-(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))).alias("log_loss"))


def conversion_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase probabilities for the holdout days from the earlier days' model."""
    _, scored = offline_scores(spark, data_dir)
    path = fresh_work_path(spark, "conversion_holdout_scores")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def conversion_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the offline model's purchase probabilities match observed rates.

    The holdout days' scores are grouped into ten equal-width probability
    bins; per bin, the mean score should be close to the purchase rate.
    """
    _, scored = offline_scores(spark, data_dir)
    return calibration_bins(scored, "is_trade", "predicted_score", bins=10)


def conversion_offline_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows, holdout rows and holdout log loss of the offline model."""
    n_train, scored = offline_scores(spark, data_dir)
    return scored.agg(F.lit(n_train).cast("bigint").alias("train_rows"),
                      F.count(F.lit(1)).alias("holdout_rows"),
                      log_loss_expr("is_trade", "predicted_score").alias("log_loss"))


def online_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the online model and its training lookups are kept for this log."""
    return work_path(spark, "conversion_online", dataset_token(spark, data_dir, ["ad_impressions"], fit_partitions(spark)))


def train_online_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> str:
    """Fit the model on every row of the saved training features; returns the folder of the new version."""
    model = fit_model(saved_features(spark, data_dir))
    return publish(spark, model_dir or online_model_dir(spark, data_dir), lambda path: model.write().save(path))


def load_online_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, ScoringLookups]:
    """The latest saved online model and its lookups, training it first if there is none."""
    saved = published(spark, online_model_dir(spark, data_dir)) or train_online_model(spark, data_dir)
    return PipelineModel.load(saved), saved_lookups(spark, data_dir)


def online_scores(spark: SparkSession, data_dir: str, model: PipelineModel, training: ScoringLookups) -> DataFrame:
    features = scoring_features(_scoring(spark, data_dir), training)
    return score_probability(model, features).select("instance_id", "predicted_score")


def conversion_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each of the 29 features in the purchase model trained on the whole log.

    The importances are MLlib's split-gain shares, averaged over the trees
    and summing to 1; ``rank`` 1 is the most important feature, ties to
    the earlier feature in model order.
    """
    model, _ = load_online_model(spark, data_dir)
    weights = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(i, name, float(w)) for i, (name, w) in enumerate(zip(CONVERSION_FEATURES, weights))]
    table = spark.createDataFrame(rows, "position int, feature string, importance double")
    order = Window.orderBy(F.desc("importance"), F.asc("position"))
    return table.withColumn("rank", F.row_number().over(order))


def conversion_online_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the whole labelled log, score every new impression, write the submission."""
    model = PipelineModel.load(train_online_model(spark, data_dir))
    training = saved_lookups(spark, data_dir)
    path = fresh_work_path(spark, "submission")
    write_submission(online_scores(spark, data_dir, model, training), path)
    return read_submission(spark, path)


def write_submission_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the new impressions written as space-separated text, read back."""
    model, training = load_online_model(spark, data_dir)
    path = fresh_work_path(spark, "submission")
    write_submission(online_scores(spark, data_dir, model, training), path)
    return read_submission(spark, path)


def export_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training features written as CSV with a header and read back typed."""
    features = saved_features(spark, data_dir)
    schema = features.schema
    path = fresh_work_path(spark, "feature_csv")
    write_feature_table(features, path)
    return read_delimited(spark, path, schema).select(*TRAINING_FEATURE_COLUMNS)
