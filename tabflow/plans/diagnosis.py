"""Diagnosis workflow: patient records -> balanced classes -> forest -> diagnosis.

Classes are the exact ``Diagnosis`` texts.  Classes with more than five
records are kept and coded 0, 1, ... by descending size (counted before
balancing and before the cohort filter).  Kept classes are oversampled to
the size of the largest, then only outpatients are kept, the rows are split
80/20 and a random forest is trained.  New records get a diagnosis name.

Note that balancing before the split puts copies of one record on both
sides, so the workflow's holdout accuracy is inflated;
``honest_diagnosis_accuracy`` oversamples the training side only.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.operators.boosting import Settings, fit_boosted_trees, likeliest_class
from tabflow.operators.classes import (
    class_counts,
    class_deficits,
    decode_labels,
    encode_labels,
    frequent_classes,
    keep_classes,
    label_codes,
    rank_classes,
)
from tabflow.operators.encoding import apply_string_codes, feature_array, fit_string_codes, sex_code
from tabflow.operators.evaluation import accuracy, best_trial, class_metrics, confusion_counts, prediction_table
from tabflow.operators.explanations import prediction_reasons
from tabflow.operators.forest import Forest, fit_forest, load_forest
from tabflow.operators.models import (
    FOREST_DEPTH,
    FOREST_SEED,
    FOREST_TREES,
    fit_logistic_ovr,
    oob_accuracy,
    sweep_forest_seeds,
    with_vector,
)
from tabflow.operators.sampling import oversample, random_split
from tabflow.functions.columns import null_or_nan_to, truncate_to_long
from tabflow.schemas import DIAGNOSIS_LABEL, MEASUREMENTS, OUTPATIENT
from tabflow.session import fresh_work_path, list_dir, path_exists, publish, published, work_path, write_once
from tabflow.sources.tables import dataset_token, load_table

LABEL = DIAGNOSIS_LABEL
OVERSAMPLE_SEED = 2017
SPLIT_SEED = 42
TEST_FRACTION = 0.2
FEATURES = ["sex_code", *MEASUREMENTS]
MISSING = -999.0


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "patient_records")


def _new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "new_patient_records")


# ---------------------------------------------------------------------------
# Building blocks over DataFrames.


def prepared_rows(records: DataFrame, seed: int = OVERSAMPLE_SEED) -> DataFrame:
    """Kept classes, oversampled, outpatients only, with label and sex codes.

    Keeps ``copy_no`` so that every row has a unique key for the split, and
    the ``Sex`` text for encoders that code it differently.
    """
    counts = class_counts(records, LABEL)
    kept = frequent_classes(counts)
    codes = label_codes(rank_classes(counts, LABEL), LABEL)
    balanced = oversample(keep_classes(records, kept, LABEL), LABEL, seed=seed)
    cohort = balanced.where(F.col("Source") == F.lit(OUTPATIENT))
    coded = encode_labels(cohort, codes, LABEL)
    return coded.select("record_id", (F.col("copy_no") > 0).alias("is_copy"), "copy_no", LABEL, "label_code",
                        sex_code("Sex").alias("sex_code"), *MEASUREMENTS, "Sex")


def with_features(df: DataFrame) -> DataFrame:
    """``label`` (double) and ``features`` (sex code and 15 measurements, -999 for missing)."""
    return df.withColumns({"label": F.col("label_code").cast("double"), "features": feature_array(FEATURES, MISSING)})


def split_rows(prepared: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Exactly ``ceil(0.2 n)`` rows marked 'test', chosen by a seeded hash."""
    return random_split(prepared, ["record_id", "copy_no"], TEST_FRACTION, seed)


def new_record_features(new_records: DataFrame) -> DataFrame:
    return new_records.withColumn("sex_code", sex_code("Sex")).withColumn("features", feature_array(FEATURES, MISSING))


# ---------------------------------------------------------------------------
# Queries.


def diagnosis_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact, non-null diagnosis."""
    return class_counts(_records(spark, data_dir), LABEL)


DIAGNOSIS_CLASS_COUNTS_SQL = """
SELECT Diagnosis, count(*) AS rows FROM patient_records WHERE Diagnosis IS NOT NULL GROUP BY Diagnosis
"""


def diagnosis_class_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses ordered by size (ties by name); the order fixes the codes."""
    return rank_classes(class_counts(_records(spark, data_dir), LABEL), LABEL)


DIAGNOSIS_CLASS_RANKING_SQL = f"""
WITH c AS ({DIAGNOSIS_CLASS_COUNTS_SQL})
SELECT Diagnosis, rows,
       CAST(1 + (SELECT count(*) FROM c AS o WHERE o.rows > c.rows OR (o.rows = c.rows AND o.Diagnosis < c.Diagnosis))
            AS INTEGER) AS rank
FROM c
"""


def frequent_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnoses with more than five records: the classes the model keeps."""
    return frequent_classes(class_counts(_records(spark, data_dir), LABEL))


FREQUENT_DIAGNOSES_SQL = f"SELECT * FROM ({DIAGNOSIS_CLASS_COUNTS_SQL}) WHERE rows > 5"


def class_deficits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records each kept diagnosis lacks to match the largest class."""
    counts = class_counts(_records(spark, data_dir), LABEL)
    return class_deficits(counts, frequent_classes(counts)).select(LABEL, "rows", "deficit")


CLASS_DEFICITS_SQL = f"""
WITH c AS ({DIAGNOSIS_CLASS_COUNTS_SQL})
SELECT Diagnosis, rows, (SELECT max(rows) FROM c) - rows AS deficit FROM c WHERE rows > 5
"""


def diagnosis_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label dictionary: 0 for the largest kept class, and so on."""
    return label_codes(rank_classes(class_counts(_records(spark, data_dir), LABEL), LABEL), LABEL)


DIAGNOSIS_LABEL_CODES_SQL = f"""
SELECT Diagnosis, CAST(rank - 1 AS INTEGER) AS label_code FROM ({DIAGNOSIS_CLASS_RANKING_SQL}) WHERE rows > 5
"""


def class_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per diagnosis: size, rank, kept, deficit, copies added and outpatient rows."""
    records = _records(spark, data_dir)
    counts = records.where(F.col(LABEL).isNotNull()).groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("Source") == F.lit(OUTPATIENT), F.lit(1))).alias("outpatient_rows"))
    ranked = rank_classes(counts, LABEL)
    largest = ranked.agg(F.max("rows").alias("m")).first()["m"] or 0
    kept = F.col("rows") > 5
    deficit = (F.lit(largest) - F.col("rows")).cast("bigint")
    return ranked.select(LABEL, "rows", "rank", kept.alias("kept"), deficit.alias("deficit"),
                         F.when(kept, deficit).otherwise(F.lit(0)).cast("bigint").alias("added"),
                         "outpatient_rows")


CLASS_BALANCE_REPORT_SQL = f"""
WITH r AS ({DIAGNOSIS_CLASS_RANKING_SQL}), m AS (SELECT max(rows) AS m FROM r),
o AS (SELECT Diagnosis, count(*) FILTER (WHERE Source = 'Outpatient') AS outpatient_rows
      FROM patient_records WHERE Diagnosis IS NOT NULL GROUP BY Diagnosis)
SELECT r.Diagnosis, r.rows, r.rank, r.rows > 5 AS kept, m.m - r.rows AS deficit,
       CASE WHEN r.rows > 5 THEN m.m - r.rows ELSE 0 END AS added, o.outpatient_rows
FROM r CROSS JOIN m JOIN o USING (Diagnosis)
"""


def retained_class_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose diagnosis exactly equals a frequent class."""
    records = _records(spark, data_dir)
    return keep_classes(records, frequent_classes(class_counts(records, LABEL)), LABEL)


RETAINED_CLASS_RECORDS_SQL = f"""
SELECT * FROM patient_records WHERE Diagnosis IN (SELECT Diagnosis FROM ({FREQUENT_DIAGNOSES_SQL}))
"""


def outpatient_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose Source is exactly 'Outpatient'."""
    return _records(spark, data_dir).where(F.col("Source") == F.lit(OUTPATIENT))


OUTPATIENT_COHORT_SQL = "SELECT * FROM patient_records WHERE Source = 'Outpatient'"


def patient_feature_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column but the leading record number, Source and Diagnosis."""
    from tabflow.operators.cleaning import select_features
    return select_features(_records(spark, data_dir), drop=["Source", LABEL], skip_leading=1)


PATIENT_FEATURE_PROJECTION_SQL = f"SELECT Sex, {', '.join(MEASUREMENTS)} FROM patient_records"


def encode_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex as a number: exactly 'male' 0, exactly 'female' 1, else null."""
    rows = _records(spark, data_dir).select("record_id", "Sex").unionByName(
        _new_records(spark, data_dir).select("record_id", "Sex"))
    return rows.select("record_id", sex_code("Sex").alias("sex_code"))


ENCODE_SEX_SQL = """
SELECT record_id, CAST(CASE Sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS INTEGER) AS sex_code
FROM (SELECT record_id, Sex FROM patient_records UNION ALL SELECT record_id, Sex FROM new_patient_records)
"""


def fill_missing_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing (null or NaN) measurements replaced by -999."""
    from tabflow.operators.cleaning import fill_constant
    return fill_constant(_records(spark, data_dir), MISSING, MEASUREMENTS)


def _filled_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN -999.0 ELSE {c} END"


FILL_MISSING_MEASUREMENTS_SQL = (
    "SELECT record_id, Sex, Source, "
    + ", ".join(f"{_filled_sql(c)} AS {c}" for c in MEASUREMENTS)
    + ", Diagnosis FROM patient_records")


def truncate_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled measurements truncated toward zero to whole numbers."""
    df = _records(spark, data_dir)
    return df.select("record_id", *[truncate_to_long(null_or_nan_to(c, MISSING)).alias(c) for c in MEASUREMENTS])


TRUNCATE_MEASUREMENTS_SQL = (
    "SELECT record_id, "
    + ", ".join(f"TRY_CAST(trunc({_filled_sql(c)}) AS BIGINT) AS {c}" for c in MEASUREMENTS)
    + " FROM patient_records")


def saved_string_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codes of Sex and Source, fitted once on the labelled records and kept for later data."""
    path = work_path(spark, "string_codes", dataset_token(spark, data_dir, ["patient_records"]))
    write_once(spark, path, lambda: fit_string_codes(_records(spark, data_dir), ["Sex", "Source"])
               .write.mode("overwrite").parquet(f"{path}/codes"))
    return spark.read.parquet(f"{path}/codes")


def string_column_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex and Source coded by sorted values fitted on the labelled records."""
    codes = saved_string_codes(spark, data_dir)
    new = _new_records(spark, data_dir).select("record_id", "Sex", "Source")
    coded = apply_string_codes(new, codes, {"Sex": "sex_code", "Source": "source_code"})
    return coded.select("record_id", "sex_code", "source_code")


STRING_COLUMN_CODES_SQL = """
WITH s AS (SELECT Sex AS v, CAST(row_number() OVER (ORDER BY Sex) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT Sex FROM patient_records WHERE Sex IS NOT NULL)),
o AS (SELECT Source AS v, CAST(row_number() OVER (ORDER BY Source) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT Source FROM patient_records WHERE Source IS NOT NULL))
SELECT n.record_id, CAST(coalesce(s.code, (SELECT count(*) FROM s)) AS INTEGER) AS sex_code,
       CAST(coalesce(o.code, (SELECT count(*) FROM o)) AS INTEGER) AS source_code
FROM new_patient_records n LEFT JOIN s ON s.v = n.Sex LEFT JOIN o ON o.v = n.Source
"""


def oversample_classes(spark: SparkSession, data_dir: str, seed: int = OVERSAMPLE_SEED) -> DataFrame:
    """Kept classes balanced to the largest by seeded draws with replacement."""
    records = _records(spark, data_dir)
    kept = keep_classes(records, frequent_classes(class_counts(records, LABEL)), LABEL)
    return oversample(kept, LABEL, seed=seed)


def diagnosis_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced outpatient training rows with label and sex codes."""
    return prepared_rows(_records(spark, data_dir)).drop("copy_no", "Sex")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared rows, each marked 'train' or 'test' (exactly ceil(0.2 n) test)."""
    split = split_rows(prepared_rows(_records(spark, data_dir)))
    return split.select("record_id", "is_copy", LABEL, "label_code", "split")


def diagnosis_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input rows: label and the 16 features as doubles (-999 for missing)."""
    rows = with_features(prepared_rows(_records(spark, data_dir)))
    return rows.select("record_id", "is_copy", "label", "features")


def _split_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    split = with_features(split_rows(prepared_rows(_records(spark, data_dir)))).cache()
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` and continue from the written copy.

    A cached table keeps every shuffle partition, however small, and each pass over it
    runs as many tasks; a written one is read in tasks of a useful size.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fresh_forest(train: DataFrame) -> Forest:
    """A forest with the workflow's settings that no other job uses."""
    return fit_forest(train, fresh_work_path(train.sparkSession, "forests"), FOREST_TREES, FOREST_DEPTH, FOREST_SEED)


def _model_dir(spark: SparkSession, data_dir: str) -> str:
    token = dataset_token(spark, data_dir, ["patient_records"])
    return work_path(spark, "diagnosis_model", token)


def train_diagnosis_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> dict:
    """Fit the forest on the training side, save it with the label dictionary.

    Writes ``forest``, ``labels`` (the dictionary) and ``metrics`` (holdout
    rows and accuracy) as a new version below ``model_dir``.
    """
    model_dir = model_dir or _model_dir(spark, data_dir)
    records = _records(spark, data_dir)
    train, test = _split_sides(spark, data_dir)
    metrics: dict = {}

    def save(path: str) -> None:
        model = fit_forest(train, f"{path}/forest", FOREST_TREES, FOREST_DEPTH, FOREST_SEED)
        metrics.update(train_rows=train.count(), test_rows=test.count(), accuracy=accuracy(model.transform(test), "label", "prediction"))
        label_codes(rank_classes(class_counts(records, LABEL), LABEL), LABEL).coalesce(1).write.parquet(f"{path}/labels")
        spark.createDataFrame([(json.dumps(metrics),)], "metrics string").coalesce(1).write.text(f"{path}/metrics")

    publish(spark, model_dir, save)
    return metrics


def saved_metrics(spark: SparkSession, data_dir: str) -> dict:
    """Metrics of the saved forest, which is trained first if no complete one exists."""
    model_dir = _model_dir(spark, data_dir)
    saved = published(spark, model_dir)
    if saved is None:
        return train_diagnosis_model(spark, data_dir, model_dir)
    return json.loads(spark.read.text(f"{saved}/metrics").first()[0])


def load_diagnosis_model(spark: SparkSession, model_dir: str) -> tuple[Forest, DataFrame]:
    """The latest complete forest below ``model_dir`` and its label dictionary; an error if there is none."""
    saved = published(spark, model_dir)
    if saved is None:
        raise FileNotFoundError(f"no complete diagnosis model in {model_dir}: run diagnosis_workflow first")
    return load_forest(spark, f"{saved}/forest"), spark.read.parquet(f"{saved}/labels")


def predict_diagnoses(model, labels: DataFrame, new_records: DataFrame) -> DataFrame:
    """``predicted_code`` and ``predicted_diagnosis`` for every new record (any Source)."""
    pred = model.transform(new_record_features(new_records))
    pred = pred.select("record_id", F.col("prediction").cast("int").alias("predicted_code"))
    return decode_labels(pred, labels, LABEL, "predicted_code", "predicted_diagnosis")


def diagnosis_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, report holdout accuracy, save the model and write a diagnosis name per new record."""
    model_dir = _model_dir(spark, data_dir)
    train_diagnosis_model(spark, data_dir, model_dir)
    model, labels = load_diagnosis_model(spark, model_dir)
    path = fresh_work_path(spark, "diagnoses")
    named = predict_diagnoses(model, labels, _new_records(spark, data_dir)).select("record_id", "predicted_diagnosis")
    named.write.parquet(path)
    return spark.read.parquet(path)


def new_record_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label new records with the saved forest and dictionary, without refitting.

    The model is the one that ``diagnosis_workflow`` saved for the same labelled
    table; it is an error if there is none.
    """
    model, labels = load_diagnosis_model(spark, _model_dir(spark, data_dir))
    return predict_diagnoses(model, labels, _new_records(spark, data_dir))


def diagnosis_prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature of a new record raised or lowered the forest's share for its diagnosis."""
    saved_metrics(spark, data_dir)
    model, labels = load_diagnosis_model(spark, _model_dir(spark, data_dir))
    scored = model.transform(new_record_features(_new_records(spark, data_dir)))
    named = decode_labels(scored.withColumn("prediction", F.col("prediction").cast("int")), labels, LABEL, "prediction", "predicted_diagnosis")
    return prediction_reasons(named, model, FEATURES, ["record_id", "predicted_diagnosis"])


def forest_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of the seed-36 forest on the workflow's split."""
    metrics = saved_metrics(spark, data_dir)
    return spark.createDataFrame([(metrics["train_rows"], metrics["test_rows"], metrics["accuracy"])],
                                 "train_rows bigint, test_rows bigint, accuracy double")


def holdout_prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and actual codes and names of the workflow's test rows, by the saved forest."""
    records = _records(spark, data_dir)
    _, test = _split_sides(spark, data_dir)
    saved_metrics(spark, data_dir)
    model, _ = load_diagnosis_model(spark, _model_dir(spark, data_dir))
    pred = model.transform(test).withColumn("prediction", F.col("prediction").cast("int"))
    table = prediction_table(pred, ["record_id", "is_copy"], "label_code", "prediction")
    codes = label_codes(rank_classes(class_counts(records, LABEL), LABEL), LABEL)
    table = decode_labels(table, codes, LABEL, "test", "test_diagnosis")
    table = decode_labels(table, codes, LABEL, "predict", "predict_diagnosis")
    return table.select("record_id", "is_copy", "test", "predict", "test_diagnosis", "predict_diagnosis")


def diagnosis_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which diagnoses the forest confuses: holdout rows per actual and predicted class."""
    table = holdout_prediction_table(spark, data_dir)
    counts = confusion_counts(table, "test", "predict")
    codes = label_codes(rank_classes(class_counts(_records(spark, data_dir), LABEL), LABEL), LABEL)
    counts = decode_labels(counts, codes, LABEL, "actual", "actual_diagnosis")
    counts = decode_labels(counts, codes, LABEL, "predicted", "predicted_diagnosis")
    return counts.select("actual", "predicted", "actual_diagnosis", "predicted_diagnosis", "rows", "share")


def diagnosis_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout precision, recall and F1 of the forest per diagnosis, with the class size.

    ``records`` is the diagnosis's row count in the labelled table before
    any pruning or balancing, so weak classes can be told apart from
    small ones.
    """
    records = _records(spark, data_dir)
    metrics = class_metrics(holdout_prediction_table(spark, data_dir), "test", "predict")
    counts = class_counts(records, LABEL)
    codes = label_codes(rank_classes(counts, LABEL), LABEL)
    named = decode_labels(metrics.withColumnRenamed("class", "label_code"), codes, LABEL, "label_code", LABEL)
    named = named.join(counts.select(LABEL, F.col("rows").alias("records")), LABEL, "left")
    return named.select("label_code", LABEL, "records", "support", "predicted_rows", "true_positives",
                        "precision", "recall", "f1")


def forest_oob_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-bag accuracy of the forest on the workflow's training rows."""
    train, _ = _split_sides(spark, data_dir)
    n, acc = oob_accuracy(train.select("record_id", "copy_no", "label", "features"), seed=FOREST_SEED)
    return spark.createDataFrame([(n, acc)], "oob_rows bigint, oob_accuracy double")


def honest_diagnosis_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy when only the training side is oversampled, after the split."""
    records = _records(spark, data_dir)
    counts = class_counts(records, LABEL)
    codes = label_codes(rank_classes(counts, LABEL), LABEL)
    cohort = keep_classes(records, frequent_classes(counts), LABEL).where(F.col("Source") == F.lit(OUTPATIENT))
    split = random_split(cohort.withColumn("copy_no", F.lit(0)), ["record_id", "copy_no"], TEST_FRACTION, SPLIT_SEED)
    split = _stored(split, "honest_split")
    train = oversample(split.where(F.col("split") == "train").drop("split", "copy_no"), LABEL, seed=OVERSAMPLE_SEED)
    test = split.where(F.col("split") == "test")

    def coded(df: DataFrame) -> DataFrame:
        return with_features(encode_labels(df, codes, LABEL).withColumn("sex_code", sex_code("Sex")))

    train_f, test_f = _stored(coded(train), "honest_training"), coded(test)
    acc = accuracy(_fresh_forest(train_f).transform(test_f), "label", "prediction")
    return spark.createDataFrame([(train_f.count(), test_f.count(), acc)],
                                 "train_rows bigint, test_rows bigint, accuracy double")


def latest_share_start(rows: DataFrame, time: str, share: int = 5) -> int | None:
    """The latest ``time`` (epoch seconds) with at least one in ``share`` rows at or after it.

    Only counts per day, then per second of one day, reach the driver.
    """
    counts = rows.groupBy(F.col(time).alias("t")).agg(F.count("*").alias("n")).withColumn("day", F.expr("t div 86400")).cache()
    days = counts.groupBy("day").agg(F.sum("n").alias("n")).orderBy(F.desc("day")).collect()
    needed, after, start = sum(d["n"] for d in days), 0, None
    for day in days:
        if share * (after + day["n"]) >= needed:
            for second in counts.where(F.col("day") == day["day"]).orderBy(F.desc("t")).collect():
                after, start = after + second["n"], second["t"]
                if share * after >= needed:
                    break
            break
        after += day["n"]
    counts.unpersist()
    return start


def diagnosis_temporal_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the forest on the latest fifth of visits, trained on the earlier ones only."""
    records = _records(spark, data_dir)
    counts = class_counts(records, LABEL)
    codes = label_codes(rank_classes(counts, LABEL), LABEL)
    cohort = keep_classes(records, frequent_classes(counts), LABEL).where(F.col("Source") == F.lit(OUTPATIENT))
    visits = load_table(spark, data_dir, "patient_visits").select("record_id", "visit_timestamp")
    timed = _stored(cohort.join(visits, "record_id", "left"), "dated_records")
    dated = timed.where("visit_timestamp IS NOT NULL")
    cutoff = latest_share_start(dated, "visit_timestamp")

    def coded(df: DataFrame) -> DataFrame:
        return with_features(encode_labels(df, codes, LABEL).withColumn("sex_code", sex_code("Sex")))

    test = coded(dated.where(F.col("visit_timestamp") >= F.lit(cutoff)))
    earlier = dated.where(F.col("visit_timestamp") < F.lit(cutoff)).drop("visit_timestamp")
    train = _stored(coded(oversample(earlier, LABEL, seed=OVERSAMPLE_SEED)), "earlier_training")
    n_train = train.count()
    acc = accuracy(_fresh_forest(train).transform(test), "label", "prediction") if n_train else None
    return spark.createDataFrame(
        [(cutoff, timed.where("visit_timestamp IS NULL").count(), n_train, test.count(), acc)],
        "cutoff_timestamp bigint, undated_rows bigint, train_rows bigint, test_rows bigint, accuracy double")


def logistic_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of one-vs-rest logistic regression."""
    train, test = _split_sides(spark, data_dir)
    model = fit_logistic_ovr(train, train.count())
    acc = accuracy(model.transform(with_vector(test)), "label", "prediction")
    return spark.createDataFrame([(test.count(), acc)], "test_rows bigint, accuracy double")


def boosted_multiclass_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of multiclass boosting: 100 rounds, depth 3, rate 0.1."""
    train, test = _split_sides(spark, data_dir)
    model = fit_boosted_trees(train.select("record_id", "copy_no", "label", "features"), Settings(rounds=100, depth=3, rate=0.1, seed=FOREST_SEED))
    acc = accuracy(likeliest_class(test, model), "label", "prediction")
    return spark.createDataFrame([(test.count(), acc)], "test_rows bigint, accuracy double")


#: Many rounds on changing parts of the rows and features.
LONG_BOOSTING = Settings(rounds=1000, depth=5, rate=0.1, row_share=0.8, feature_share=0.8, seed=27)


def subsampled_boosting_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of long subsampled boosting on integer-coded features.

    Sex is coded by sorted values fitted on the training side; measurements
    are filled with -999 and every feature is truncated toward zero.
    """
    split = split_rows(prepared_rows(_records(spark, data_dir))).cache()
    train = split.where(F.col("split") == "train")
    codes = fit_string_codes(train, ["Sex"])
    coded = apply_string_codes(split, codes, {"Sex": "sex_text_code"})
    ints = [truncate_to_long(null_or_nan_to(F.col(c), MISSING)).cast("double") for c in MEASUREMENTS]
    coded = coded.withColumns({"label": F.col("label_code").cast("double"),
                               "features": F.array(F.col("sex_text_code").cast("double"), *ints)})
    train_f = coded.where(F.col("split") == "train")
    test_f = coded.where(F.col("split") == "test")
    model = fit_boosted_trees(train_f.select("record_id", "copy_no", "label", "features"), LONG_BOOSTING)
    acc = accuracy(likeliest_class(test_f, model), "label", "prediction")
    result = spark.createDataFrame([(test_f.count(), acc)], "test_rows bigint, accuracy double")
    split.unpersist()
    return result


def forest_seed_sweep(spark: SparkSession, data_dir: str, seeds=range(1, 200)) -> DataFrame:
    """Test accuracy of the forest for every seed, resumable after a stop.

    Each seed's row is written as its fit ends, below a folder keyed by the
    input and the forest's settings; a rerun reads the seeds already written and fits only the rest.
    """
    out = work_path(spark, "forest_seed_sweep", dataset_token(spark, data_dir, ["patient_records"], FOREST_TREES, FOREST_DEPTH))
    done = {int(name.split("_")[1]) for name in list_dir(spark, out) if name.startswith("seed_")
            and path_exists(spark, f"{out}/{name}/_SUCCESS")}
    todo = [s for s in seeds if s not in done]
    if todo:
        train, test = _split_sides(spark, data_dir)

        def write(seed: int, acc: float) -> None:
            spark.createDataFrame([(seed, acc)], "seed int, accuracy double").coalesce(1) \
                .write.mode("overwrite").parquet(f"{out}/seed_{seed:04d}")

        sweep_forest_seeds(train, test, todo, write)
    wanted = set(seeds)
    return spark.read.parquet(f"{out}/seed_*").where(F.col("seed").isin(sorted(wanted)))


def best_forest_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sweep's seed with the best test accuracy (ties to the smallest seed)."""
    return best_trial(forest_seed_sweep(spark, data_dir))
