"""Operators on small rows built here, including odd ones, with hand-computed results."""

from __future__ import annotations

import math

import pytest

from tabflow.functions.columns import first_parts, overlap_count, predicted_pairs, second_parts, split_tokens
from tabflow.operators.activity import add_time_parts
from tabflow.operators.classes import class_counts, decode_labels, label_codes, rank_classes
from tabflow.operators.encoding import apply_string_codes, fit_string_codes
from tabflow.operators.evaluation import accuracy, best_trial, calibration_bins, class_metrics, confusion_counts, log_loss
from tabflow.operators.history import attach_prior_positive, carry_history, history_lookup
from tabflow.operators.profile import apply_item_profile, fallback_values, item_profile, profile_fallbacks
from tabflow.operators import sampling
from tabflow.operators.sampling import oversample, random_split
from tabflow.functions.columns import truncate_to_long
from tabflow.plans.conversion import add_buy_show_rate, complete_rows, training_tables
from tabflow.plans import conversion
from tabflow.schemas import LABELLED_SCHEMA


def test_time_parts_ignore_session_zone(spark):
    df = spark.createDataFrame([(1795568399,), (1537718400,)], "context_timestamp long")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = add_time_parts(df, with_text=True).orderBy("context_timestamp").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (rows[0].time, rows[0].day, rows[0].hour) == ("2018-09-23 16:00:00", 23, 16)
    assert (rows[1].time, rows[1].day, rows[1].hour) == ("2026-11-25 00:59:59", 25, 0)
    shanghai = add_time_parts(df, tz="Asia/Shanghai").where("context_timestamp = 1537718400").first()
    assert (shanghai.day, shanghai.hour) == (24, 0)


def test_prior_purchase_counts_distinct_earlier_seconds(spark):
    rows = [(i, 7, 9, ts, trade) for i, (ts, trade) in
            enumerate([(50, 1), (50, 1), (80, 0), (90, 1), (90, 0), (120, 0)])]
    df = spark.createDataFrame(rows, "instance_id long, user_id long, item_id long, context_timestamp long, is_trade int")
    # The same user and item repartitioned in several ways gives the same counts.
    for parts in (1, 3):
        got = attach_prior_positive(df.repartition(parts)).orderBy("instance_id").select("num_user_buy_item")
        assert [r[0] for r in got.collect()] == [0, 0, 1, 1, 1, 2]


def test_prior_purchase_counts_across_hour_spans_match_brute_force(spark):
    # One user and item over several hours, with purchases on span edges
    # (3599, 3600, 7200) and a second user whose purchases must not count.
    events = [(3599, 1), (3600, 1), (3600, 0), (3601, 0), (7199, 0), (7200, 1), (7200, 1),
              (10800, 0), (0, 1), (14400, 0), (25000, 1), (25001, 0)]
    rows = [(i, 7, 9, ts, trade) for i, (ts, trade) in enumerate(events)]
    rows += [(100 + i, 8, 9, ts, 1) for i, ts in enumerate([1, 3600, 9000])]
    df = spark.createDataFrame(rows, "instance_id long, user_id long, item_id long, context_timestamp long, is_trade int")

    def brute(user: int, ts: int) -> int:
        return len({t for _, u, _, t, b in rows if u == user and b == 1 and t < ts})

    want = {i: brute(u, ts) for i, u, _, ts, _ in rows}
    for parts in (1, 4):
        got = {r.instance_id: r.num_user_buy_item for r in attach_prior_positive(df.repartition(parts)).collect()}
        assert got == want


def test_carry_history_keeps_one_row_per_scoring_row(spark):
    prior = spark.createDataFrame([(7, 9, 0), (7, 9, 2), (7, 9, 1)], "user_id long, item_id long, num_user_buy_item long")
    scoring = spark.createDataFrame([(1, 7, 9), (2, 8, 9)], "instance_id long, user_id long, item_id long")
    got = {r.instance_id: r.num_user_buy_item for r in carry_history(scoring, history_lookup(prior)).collect()}
    assert got == {1: 2, 2: 0}


def test_split_and_pair_parsing(spark):
    df = spark.createDataFrame([("a;;", "k1:v1,v2;k2:-1;k3;k1:v3:x"), ("", "")], "lst string, pcp string")
    pairs = predicted_pairs("pcp")
    rows = df.select(split_tokens("lst").alias("t"), first_parts(pairs).alias("c"),
                     second_parts(pairs).alias("p")).collect()
    assert rows[0].t == ["a", "", ""] and rows[1].t == [""]
    assert rows[0].c == ["k1", "k2", "k3", "k1"] and rows[0].p == ["v1,v2", "-1", "v3"]


def test_overlap_counts_repeats_on_the_item_side_only(spark):
    df = spark.createDataFrame([("k1;k1;k9", "v1;v3", "k1:v1,v2;k2:-1;k3;k1:v3:x")], "c string, p string, pcp string")
    pairs = predicted_pairs("pcp")
    row = df.select(overlap_count(split_tokens("c"), first_parts(pairs)).alias("cm"),
                    overlap_count(split_tokens("p"), second_parts(pairs)).alias("pm")).first()
    assert (row.cm, row.pm) == (2, 1)


def test_ratio_and_truncation(spark):
    df = spark.createDataFrame([(3, 2), (3, 0), (0, 0), (-1, -1)], "item_sales_level long, item_pv_level long")
    assert [r[0] for r in add_buy_show_rate(df).select("buy_show_rate").collect()] == [1.5, None, None, 1.0]
    nums = spark.createDataFrame([(1.9,), (-1.9,), (-999.0,), (float("inf"),), (1e30,)], "x double")
    assert [r[0] for r in nums.select(truncate_to_long("x")).collect()] == [1, -1, -999, None, None]


def test_item_profile_modes_and_fallbacks(spark):
    # (item, age, gender, is_trade); other columns fixed.
    rows = [(1, 1002, 0, 1), (1, 1004, 1, 1), (1, 1009, 1, 0), (2, 1005, 1, 0)]
    df = spark.createDataFrame(
        [(i, a, g, 2003, 3001, t) for i, a, g, t in rows],
        "item_id long, user_age_level long, user_gender_id long, user_occupation_id long, user_star_level long, "
        "is_trade int")
    fallbacks = fallback_values(profile_fallbacks(df))
    assert fallbacks["mean_age_level"] == 5.0 and fallbacks["gender_mode"] == 1
    profile = {r.item_id: r for r in item_profile(df, fallbacks).collect()}
    assert profile[1].item_user_mean_age_level == 3.0 and profile[1].item_user_gender_mode == 0
    assert profile[2].has_buyer is False
    assert (profile[2].item_user_mean_age_level, profile[2].item_user_gender_mode) == (5.0, 1)
    new = spark.createDataFrame([(10, 1), (11, 3)], "instance_id long, item_id long")
    applied = {r.instance_id: r for r in apply_item_profile(new, item_profile(df, fallbacks), fallbacks).collect()}
    assert applied[10].seen_item and not applied[11].seen_item
    assert applied[11].item_user_mean_age_level == 5.0 and applied[11].item_user_occupation_mode == 3


def test_class_codes_prune_and_order(spark):
    sizes = {"A": 10, "B": 7, "C": 6, "D": 5, "c": 6}
    df = spark.createDataFrame([(k,) for k, n in sizes.items() for _ in range(n)] + [(None,)], "Diagnosis string")
    codes = {r.Diagnosis: r.label_code for r in label_codes(rank_classes(class_counts(df, "Diagnosis"), "Diagnosis"),
                                                            "Diagnosis").collect()}
    assert codes == {"A": 0, "B": 1, "C": 2, "c": 3}
    pred = spark.createDataFrame([(1, 9)], "id long, code int")
    with pytest.raises(Exception):
        decode_labels(pred, label_codes(rank_classes(class_counts(df, "Diagnosis"), "Diagnosis"), "Diagnosis"),
                      "Diagnosis", "code", "name").collect()


def test_oversample_exact_sizes_and_reproducible(spark):
    sizes = {"A": 10, "B": 7, "C": 6}
    rows = [(k, i, float(i)) for k, n in sizes.items() for i in range(n)] + [("A", 0, 0.0)]  # a repeated row
    df = spark.createDataFrame(rows, "Diagnosis string, record_id long, x double")
    out = oversample(df, "Diagnosis", seed=5)
    counts = {r.Diagnosis: r[1] for r in out.groupBy("Diagnosis").count().collect()}
    assert counts == {"A": 11, "B": 11, "C": 11}
    assert out.where("copy_no = 0").count() == df.count()
    again = oversample(df.repartition(4), "Diagnosis", seed=5)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect()))
    # Every copy equals a stored row of its class.
    stored = {tuple(r) for r in df.collect()}
    assert all(tuple(r)[:3] in stored for r in out.where("copy_no > 0").collect())


@pytest.mark.parametrize("n", [1, 5, 15, 31])
def test_random_split_is_exact_and_stable(spark, n):
    df = spark.createDataFrame([(i, i % 3) for i in range(n)], "record_id long, copy_no long")
    split = random_split(df, ["record_id", "copy_no"], 0.2, 42)
    got = sorted(map(tuple, split.collect()))
    assert len(got) == n and sum(1 for r in got if r[2] == "test") == math.ceil(n / 5)
    other = sorted(map(tuple, random_split(df.repartition(3), ["record_id", "copy_no"], 0.2, 42).collect()))
    assert got == other


def test_string_codes_sorted_with_unseen_last(spark):
    fit = spark.createDataFrame([("male",), ("female",), ("Male",), (None,)], "Sex string")
    codes = fit_string_codes(fit, ["Sex"])
    new = spark.createDataFrame([(1, "male"), (2, "Male"), (3, None), (4, "F")], "id long, Sex string")
    got = {r.id: r.code for r in apply_string_codes(new, codes, {"Sex": "code"}).collect()}
    assert got == {1: 2, 2: 0, 3: 3, 4: 3}


def test_metrics(spark):
    probs = spark.createDataFrame([(1, 0.8), (0, 0.4)], "y int, p double")
    assert abs(log_loss(probs, "y", "p") - 0.366985) < 1e-6
    preds = spark.createDataFrame([(0, 0), (1, 1), (2, 1), (2, 2)], "y int, p int")
    assert accuracy(preds, "y", "p") == 0.75
    trials = spark.createDataFrame([(1, 0.8), (2, 0.9), (3, 0.9)], "seed int, accuracy double")
    assert best_trial(trials).first().seed == 2


def test_columns_kept_in_place(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a long, item_sales_level long, item_pv_level long")
    assert add_buy_show_rate(df).columns == ["a", "item_sales_level", "item_pv_level", "buy_show_rate"]


def test_confusion_counts_and_recall_share(spark):
    rows = [(0, 0), (0, 0), (0, 1), (1, 1), (2, 0), (2, 2), (2, 2), (2, 2)]
    df = spark.createDataFrame([(float(a), float(p)) for a, p in rows], "label double, prediction double")
    got = {(r.actual, r.predicted): (r.rows, r.share) for r in confusion_counts(df, "label", "prediction").collect()}
    want = {}
    for a, p in rows:
        want[(a, p)] = want.get((a, p), 0) + 1
    sizes = {a: sum(1 for x, _ in rows if x == a) for a, _ in rows}
    assert {k: v[0] for k, v in got.items()} == want
    for (a, p), (_, share) in got.items():
        assert share == pytest.approx(want[(a, p)] / sizes[a])


def test_calibration_bins_match_brute_force(spark):
    # Scores on bin edges, a score of exactly 1 and a missing score.
    rows = [(0, 0.0), (1, 0.1), (0, 0.0999), (1, 0.95), (1, 1.0), (0, 0.5), (1, 0.55), (0, None)]
    df = spark.createDataFrame(rows, "is_trade int, predicted_score double")
    got = {r.bin: r for r in calibration_bins(df, "is_trade", "predicted_score", bins=10).collect()}
    groups = {}
    for y, p in rows:
        if p is not None:
            groups.setdefault(min(int(math.floor(p * 10)), 9), []).append((y, p))
    assert sorted(got) == sorted(groups)
    for b, members in groups.items():
        r = got[b]
        assert r.rows == len(members)
        assert r.mean_score == pytest.approx(sum(p for _, p in members) / len(members))
        assert r.observed_rate == pytest.approx(sum(y for y, _ in members) / len(members))
        assert (r.lower, r.upper) == pytest.approx((b / 10, (b + 1) / 10))


def test_class_metrics_match_brute_force(spark):
    # Class 3 is predicted but never the label; class 2 is a label never predicted.
    rows = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 3), (2, 0), (2, 1)]
    df = spark.createDataFrame([(float(a), float(p)) for a, p in rows], "label double, prediction double")
    got = {r["class"]: r for r in class_metrics(df, "label", "prediction").collect()}
    classes = {a for a, _ in rows} | {p for _, p in rows}
    assert set(got) == classes
    for c in classes:
        tp = sum(1 for a, p in rows if a == c and p == c)
        support = sum(1 for a, _ in rows if a == c)
        predicted = sum(1 for _, p in rows if p == c)
        precision = tp / predicted if predicted else None
        recall = tp / support if support else None
        r = got[c]
        assert (r.support, r.predicted_rows, r.true_positives) == (support, predicted, tp)
        assert r.precision == (pytest.approx(precision) if precision is not None else None)
        assert r.recall == (pytest.approx(recall) if recall is not None else None)
        if precision and recall:
            assert r.f1 == pytest.approx(2 * precision * recall / (precision + recall))
        else:
            assert r.f1 is None


def test_rare_classes_get_the_same_copies_over_several_keys(spark, monkeypatch):
    rows = spark.createDataFrame([("a", i) for i in range(900)] + [("b", i) for i in range(3)] + [("c", 1)], "label string, x int")
    expected = sorted(map(tuple, sampling.oversample(rows, "label", seed=4).collect()))
    monkeypatch.setattr(sampling, "COPIES_PER_KEY", 20)
    assert sorted(map(tuple, sampling.oversample(rows, "label", seed=4).collect())) == expected and len(expected) == 2700


def test_distinct_impressions_leave_their_texts_behind(spark, monkeypatch):
    def row(**given):
        values = {f.name: "1;2" if f.dataType.typeName() == "string" else 2.0 if f.dataType.typeName() == "double" else 1 for f in LABELLED_SCHEMA}
        return tuple((values | {"context_timestamp": 1537718400} | given).values())

    rows = [row(), row(), row(item_property_list="2;1"), row(item_category_list=None), row(item_category_list=""),
            row(user_gender_id=0), row(user_gender_id=-1), row(shop_id=-1)]
    written = {}
    monkeypatch.setattr(conversion, "materialize", lambda df, name: written.setdefault(name, df.cache()))
    features = training_tables(spark.createDataFrame(rows, LABELLED_SCHEMA)).features
    distinct = written["distinct_impressions"]
    # Only the first two rows are equal; the rows with gender 0 and -1 are still two when both have gender 0.
    assert distinct.count() == 7
    assert complete_rows(distinct).count() == features.count() == 5
    assert {r.user_query_day for r in features.collect()} == {7}
    assert not [c for c, kind in distinct.dtypes if kind == "string"]
