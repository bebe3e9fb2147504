"""Model invariants on the stored tables: ranges, baselines, saved-model reloads."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from tabflow.operators.calibration import fit_rates, mean_interval, with_rates
from tabflow.operators.evaluation import accuracy
from tabflow.operators import models
from tabflow.operators.models import fit_forest, oob_accuracy, with_vector
from tabflow.plans import conversion_models, diagnosis
from tabflow.session import publish, published, work_path
from tabflow.sources.tables import dataset_token
from tests.conftest import data_root


def test_forest_beats_majority_and_reloads(spark, tmp_out):
    data_dir = os.path.join(data_root(), "sf0.01")
    train, test = diagnosis._split_sides(spark, data_dir)
    model = fit_forest(train)
    pred = model.transform(with_vector(test)).cache()
    acc = accuracy(pred, "label", "prediction")
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > majority
    model.write().overwrite().save(f"{tmp_out}/forest")
    again = RandomForestClassificationModel.load(f"{tmp_out}/forest").transform(with_vector(test))
    assert sorted(r.prediction for r in again.collect()) == sorted(r.prediction for r in pred.collect())


def test_forest_does_not_depend_on_row_order(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    train, test = diagnosis._split_sides(spark, data_dir)
    rows = test.select("label", "features").withColumn("row", F.monotonically_increasing_id()).cache()

    def predictions(shuffled):
        pred = fit_forest(shuffled.select("label", "features")).transform(with_vector(rows))
        return {r.row: r.prediction for r in pred.collect()}

    assert predictions(train.orderBy(F.rand(1)).repartition(3)) == predictions(train.orderBy(F.rand(2)).repartition(11))


def test_a_half_saved_forest_is_trained_again(spark, monkeypatch):
    data_dir, calls = os.path.join(data_root(), "sf0.001"), []
    model_dir = work_path(spark, "half_saved_test")
    monkeypatch.setattr(diagnosis, "_model_dir", lambda *_: model_dir)
    monkeypatch.setattr(diagnosis, "train_diagnosis_model", lambda *_: calls.append(1) or {"accuracy": 1.0})
    spark.range(1).write.mode("overwrite").parquet(f"{model_dir}/forest/metadata")
    assert diagnosis.saved_metrics(spark, data_dir) == {"accuracy": 1.0} and calls


def test_a_second_save_that_is_cut_short_changes_nothing(spark, tmp_out):
    publish(spark, tmp_out, lambda path: spark.range(3).write.parquet(path))

    def cut_short(path: str) -> None:
        spark.range(9).write.parquet(path)
        raise OSError("cut short")

    with pytest.raises(OSError):
        publish(spark, tmp_out, cut_short)
    assert spark.read.parquet(published(spark, tmp_out)).count() == 3
    publish(spark, tmp_out, lambda path: spark.range(4).write.parquet(path))
    assert spark.read.parquet(published(spark, tmp_out)).count() == 4


def test_saved_results_depend_on_settings(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    tokens = {dataset_token(spark, data_dir, ["patient_records"], *settings) for settings in ((), (1,), (2,), (1, 2))}
    assert len(tokens) == 4


@pytest.mark.parametrize("learnable,low,high", [(True, 0.9, 1.0), (False, 0.3, 0.7)])
def test_out_of_bag_rows_were_not_learnt(spark, learnable, low, high):
    # A tree gets its own training rows right even if the labels are random; rows it has not seen stay at chance.
    rows = spark.range(400).select(F.array(F.rand(1), F.rand(2)).alias("features"), F.rand(3).alias("r"))
    label = F.col("features")[0] > 0.5 if learnable else F.col("r") > 0.5
    n, acc = oob_accuracy(rows.select("features", label.cast("double").alias("label")))
    assert n > 380 and low <= acc <= high


def test_oob_rows_and_range(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    train, _ = diagnosis._split_sides(spark, data_dir)
    n, acc = oob_accuracy(train.select("record_id", "copy_no", "label", "features"))
    assert 0 < n <= train.count() and 0.0 <= acc <= 1.0


def test_split_sizes_of_the_workflow(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    split = diagnosis.holdout_split(spark, data_dir)
    n = split.count()
    assert split.where("split = 'test'").count() == -(-n // 5)


def test_offline_model_beats_the_constant_rate(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    model = conversion_models.conversion_offline_validation(spark, data_dir).first()
    constant = conversion_models.constant_baseline_log_loss(spark, data_dir).first()
    assert model.holdout_rows == constant.holdout_rows
    assert model.log_loss < constant.log_loss


def test_online_scores_cover_every_row(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    scores = conversion_models.conversion_online_submission(spark, data_dir)
    stored = spark.read.parquet(os.path.join(data_dir, "scoring_impressions.parquet"))
    assert scores.count() == stored.count() == scores.select("instance_id").distinct().count()
    assert scores.where((F.col("predicted_score") < 0) | (F.col("predicted_score") > 1)
                        | F.col("predicted_score").isNull()).count() == 0


def test_class_metrics_agree_with_the_confusion_table_and_accuracy(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    metrics = diagnosis.diagnosis_class_metrics(spark, data_dir).collect()
    confusion = diagnosis.diagnosis_confusion_matrix(spark, data_dir).collect()
    holdout = diagnosis.holdout_split(spark, data_dir).where("split = 'test'").count()
    assert sum(r.support for r in metrics) == sum(r.predicted_rows for r in metrics) == holdout
    assert sum(r.rows for r in confusion) == holdout
    hits = sum(r.rows for r in confusion if r.actual == r.predicted)
    assert sum(r.true_positives for r in metrics) == hits
    acc = diagnosis.forest_holdout_accuracy(spark, data_dir).first().accuracy
    assert abs(hits / holdout - acc) < 1e-12
    # Only kept classes (more than five records) reach the holdout.
    assert all(r.records > 5 for r in metrics)


def test_calibration_covers_every_holdout_row(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    bins = conversion_models.conversion_score_calibration(spark, data_dir).collect()
    scored = conversion_models.conversion_holdout_scores(spark, data_dir)
    assert sum(r.rows for r in bins) == scored.count()
    for r in bins:
        assert r.lower <= r.mean_score <= r.upper and 0.0 <= r.observed_rate <= 1.0


def test_feature_importances_rank_all_features(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    rows = conversion_models.conversion_feature_importance(spark, data_dir).collect()
    assert len(rows) == 29 and sorted(r.rank for r in rows) == list(range(1, 30))
    assert abs(sum(r.importance for r in rows) - 1.0) < 1e-9


def test_reasons_add_up_to_the_forests_shares(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    reasons = diagnosis.diagnosis_prediction_reasons(spark, data_dir).toPandas()
    new = spark.read.parquet(os.path.join(data_dir, "new_patient_records.parquet"))
    assert len(reasons) == 16 * new.count() and not reasons.duplicated(["record_id", "feature"]).any()
    model, _ = diagnosis.load_diagnosis_model(spark, diagnosis._model_dir(spark, data_dir))
    scored = model.transform(with_vector(diagnosis.new_record_features(new))).toPandas()
    share = {i: p.toArray().max() for i, p in zip(scored["record_id"], scored["probability"])}
    for record_id, rows in reasons.groupby("record_id"):
        assert rows["base_share"].iloc[0] + rows["contribution"].sum() == pytest.approx(rows["predicted_share"].iloc[0])
        assert rows["predicted_share"].iloc[0] == pytest.approx(share[record_id])


def plain_rates(rows):
    """Merge neighbouring scores until rates never fall."""
    low, high = min(s for s, _ in rows), max(s for s, _ in rows)
    blocks = []
    for score in sorted({s for s, _ in rows}):
        labels = [y for s, y in [*rows, (low, 1), (high, 0)] if s == score]
        blocks.append([[score], sum(labels), len(labels)])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return {score: total / n for scores, total, n in blocks for score in scores}


@pytest.mark.parametrize("seed", range(3))
def test_rates_are_the_closest_that_never_fall(spark, seed):
    rng = random.Random(seed)
    rows = [(round(rng.random(), 2), int(rng.random() < 0.3)) for _ in range(300)]
    known = spark.createDataFrame(rows, "s double, y int")
    got = with_rates(known, fit_rates(known, "y", "s"), "s", "rate").collect()
    expected = plain_rates(rows)
    assert all(r.rate == pytest.approx(expected[r.s]) and 0 < r.rate < 1 for r in got)
    outside = with_rates(spark.createDataFrame([(-1.0,), (2.0,)], "s double"), fit_rates(known, "y", "s"), "s", "rate").collect()
    assert [r.rate for r in outside] == pytest.approx([expected[min(expected)], expected[max(expected)]])
    assert with_rates(known, fit_rates(known.limit(0), "y", "s"), "s", "rate").where("rate <> s").count() == 0


def test_interval_covers_chance_and_repeats(spark):
    groups = spark.range(5000).select("id", F.randn(1).alias("total"), F.lit(2).alias("n"))
    low, high = mean_interval(groups, "id", "total", "n")
    # The mean over 10,000 values in 5,000 groups varies by 1 / (2 * sqrt(5000)).
    assert high - low == pytest.approx(2 * 1.96 / (2 * 5000**0.5), rel=0.15)
    assert (low, high) == mean_interval(groups.repartition(7), "id", "total", "n")
    assert mean_interval(groups.limit(0), "id", "total", "n") == (None, None)


def test_calibrated_scores_cover_both_tables(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    scores = conversion_models.calibrated_conversion_scores(spark, data_dir).toPandas()
    new = spark.read.parquet(os.path.join(data_dir, "scoring_impressions.parquet")).count()
    assert scores["is_trade"].isna().sum() == new < len(scores)
    assert scores.sort_values("predicted_score")["calibrated_score"].is_monotonic_increasing
    assert scores.groupby("predicted_score")["calibrated_score"].nunique().max() == 1


def test_large_training_inputs_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(models, "fit_partitions", lambda spark: 3)
    monkeypatch.setattr(models, "FIT_TASK_ROWS", 100)
    for rows, tasks in ((0, 3), (300, 3), (1001, 11)):
        data = models.training_input(spark.range(rows))
        assert data.rdd.getNumPartitions() == tasks and data.count() == rows
        data.unpersist()


def test_stored_rows_are_read_in_fewer_tasks_than_wrote_them(spark):
    stored = diagnosis._stored(spark.range(100).repartition(64), "stored_rows")
    assert sorted(row["id"] for row in stored.collect()) == list(range(100))
    assert stored.rdd.getNumPartitions() < 64
