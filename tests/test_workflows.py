"""What the workflows save and reuse, and jobs whose results have no SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tabflow.operators.spelling import harmonise
from tabflow.plans import conversion, conversion_models, diagnosis
from tabflow.schemas import MEASUREMENTS
from tabflow.session import write_once
from tests.conftest import data_root


@pytest.fixture()
def small() -> str:
    return os.path.join(data_root(), "sf0.001")


def test_write_once_repeats_only_unfinished_work(spark, tmp_out):
    calls = []

    def write(fails: bool) -> None:
        calls.append(fails)
        if fails:
            raise OSError("cut short")

    with pytest.raises(OSError):
        write_once(spark, f"{tmp_out}/kept", lambda: write(True))
    for _ in range(2):
        write_once(spark, f"{tmp_out}/kept", lambda: write(False))
    assert calls == [True, False]


def test_scoring_reads_the_saved_lookups(spark, small, monkeypatch, tmp_out):
    monkeypatch.setattr(conversion, "work_path", lambda _, *parts: "/".join([tmp_out, *parts]))
    monkeypatch.setattr(conversion, "training_features", None)  # scoring has no need of them
    expected = conversion.conversion_scoring_features(spark, small).count()
    for build in ("dedup_rows", "item_profile", "history_lookup"):
        monkeypatch.setattr(conversion, build, None)  # building the lookups again would fail
    assert conversion.conversion_scoring_features(spark, small).count() == expected


def test_feature_matrix_is_complete(spark, small):
    matrix = conversion_models.conversion_feature_matrix(spark, small)
    features = conversion.conversion_training_features(spark, small)
    assert matrix.where((F.size("features") != 29) | F.exists("features", lambda x: x.isNull() | F.isnan(x))).count() == 0
    assert matrix.agg(F.sum("label")).first()[0] == features.agg(F.sum("is_trade")).first()[0]


def test_submission_holds_the_scores_it_was_given(spark, small):
    model, training = conversion_models.load_online_model(spark, small)
    scores = conversion_models.online_scores(spark, small, model, training)
    assert dict(conversion_models.write_submission_query(spark, small).collect()) == pytest.approx(dict(scores.collect()))


def test_new_records_need_a_saved_model_and_repeat_the_workflow(spark, small, monkeypatch, tmp_out):
    monkeypatch.setattr(diagnosis, "_model_dir", lambda *_: f"{tmp_out}/model")
    with pytest.raises(FileNotFoundError):
        diagnosis.new_record_diagnosis(spark, small)
    named = dict(diagnosis.diagnosis_workflow(spark, small).collect())
    monkeypatch.setattr(diagnosis, "fit_forest", None)  # fitting again would fail
    again = diagnosis.new_record_diagnosis(spark, small)
    assert {r.record_id: r.predicted_diagnosis for r in again.collect()} == named


def test_training_set_originals_are_the_kept_outpatients(spark, small):
    rows = diagnosis.diagnosis_training_set(spark, small)
    kept = diagnosis.retained_class_records(spark, small).where("Source = 'Outpatient'")
    assert rows.where("NOT is_copy").count() == kept.count() < rows.count()
    matrix = diagnosis.diagnosis_feature_matrix(spark, small)
    assert matrix.count() == rows.count() and matrix.where(F.size("features") != 1 + len(MEASUREMENTS)).count() == 0


def test_seed_sweep_resumes(spark, small, monkeypatch):
    first = diagnosis.forest_seed_sweep(spark, small, seeds=[901, 902]).collect()
    monkeypatch.setattr(diagnosis, "sweep_forest_seeds", None)  # fitting again would fail
    assert sorted(diagnosis.forest_seed_sweep(spark, small, seeds=[901, 902]).collect()) == sorted(first)


@pytest.mark.parametrize("job", [diagnosis.honest_diagnosis_accuracy, diagnosis.logistic_holdout_accuracy])
def test_classifiers_beat_guessing(spark, job):
    data_dir = os.path.join(data_root(), "sf0.01")
    kept = diagnosis.diagnosis_label_codes(spark, data_dir).count()
    assert 1.5 / kept < job(spark, data_dir).first().accuracy <= 1


@pytest.mark.parametrize("times,start", [
    ([5, 1, 2, 3, 4], 5), ([1, 2, 3, 4, 5, 6], 5), ([7, 7, 7, 1], 7), ([100_000, 90_000, 3, 2, 1, 0], 90_000), ([], None)])
def test_latest_fifth_keeps_equal_times_together(spark, times, start):
    rows = spark.createDataFrame([(t,) for t in times], "t long")
    assert diagnosis.latest_share_start(rows, "t") == start


def test_spellings_unite_to_the_commonest(spark):
    texts = ["male", "male", " Male", "F", "Ä-1", "ä1", "--", None, "MALE "]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, sex string")
    once = harmonise(rows, ["sex"])
    assert [r.sex for r in once.orderBy("id").collect()] == ["male", "male", "male", "F", "Ä-1", "Ä-1", "--", None, "male"]
    assert sorted(harmonise(once, ["sex"]).collect()) == sorted(once.collect())
