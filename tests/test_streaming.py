"""Streaming jobs on small made-up arrivals, with restarts between them."""

from __future__ import annotations

import os

from tabflow.schemas import IMPRESSION_COLUMNS, LABELLED_SCHEMA
from tabflow.streaming import activity, history, ingest
from tabflow.streaming.common import AppendLog


def _impression(instance_id, user, item, ts, trade, gender=1):
    # A made-up impression: fixed attributes, the given keys, time and label.
    values = {"instance_id": instance_id, "item_id": item, "item_category_list": "c1;c2",
              "item_property_list": "p1", "user_id": user, "user_gender_id": gender,
              "user_age_level": 1003, "user_occupation_id": 2002, "user_star_level": 3004,
              "context_timestamp": ts, "predict_category_property": "c1:p1",
              "shop_review_positive_rate": 0.9, "shop_score_service": 0.9,
              "shop_score_delivery": 0.9, "shop_score_description": 0.9}
    row = [values.get(name, 5) for name, _ in IMPRESSION_COLUMNS]
    return tuple(row) + (trade,)


def _arrive(spark, rows, folder):
    spark.createDataFrame(rows, LABELLED_SCHEMA).coalesce(1).write.parquet(folder)


def test_late_purchase_raises_written_counts(spark, tmp_out):
    src, out, ck = f"{tmp_out}/src", f"{tmp_out}/out", f"{tmp_out}/ck"
    first = [_impression(1, 7, 9, 100, 0), _impression(2, 7, 9, 300, 0), _impression(3, 7, 9, 400, 1)]
    _arrive(spark, first, f"{src}/a")
    history.run_purchase_history(spark, f"{src}/*", out, ck)
    before = {r.instance_id: r.num_user_buy_item for r in history.purchase_history_table(spark, out).collect()}
    assert before == {1: 0, 2: 0, 3: 0}
    # A purchase at second 200 arrives late, with an exact repeat of row 1 and
    # a row that differs from row 1 only by an unknown gender.
    late = [_impression(4, 7, 9, 200, 1), _impression(1, 7, 9, 100, 0), _impression(1, 7, 9, 100, 0, gender=-1)]
    _arrive(spark, late, f"{src}/b")
    history.run_purchase_history(spark, f"{src}/*", out, ck)
    rows = history.purchase_history_table(spark, out).collect()
    after = sorted((r.instance_id, r.context_timestamp, r.num_user_buy_item) for r in rows)
    assert after == [(1, 100, 0), (1, 100, 0), (2, 300, 1), (3, 400, 1), (4, 200, 0)]


def test_batches_write_few_files_when_plans_do_not_adapt(spark, tmp_out):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    log = AppendLog(f"{tmp_out}/rows", ["id"], groups=4)
    written = log.write(session.range(2000).repartition(16), 0, spark)
    assert sorted(row["id"] for row in written.collect()) == list(range(2000))
    files = [name for _, _, names in os.walk(tmp_out) for name in names if name.endswith(".parquet")]
    assert len(files) <= 4 * log.GROUP_FILES


def test_activity_counts_late_rows_and_ignores_repeats(spark, tmp_out):
    src, out, ck = f"{tmp_out}/src", f"{tmp_out}/out", f"{tmp_out}/ck"
    _arrive(spark, [_impression(1, 7, 9, 3600, 0), _impression(2, 7, 9, 3700, 0)], f"{src}/a")
    activity.run_user_activity(spark, f"{src}/*", out, ck)
    _arrive(spark, [_impression(1, 7, 9, 3600, 0), _impression(3, 7, 9, 60, 0)], f"{src}/b")
    activity.run_user_activity(spark, f"{src}/*", out, ck)
    got = sorted(tuple(r) for r in activity.user_activity_table(spark, out).collect())
    assert got == [(7, 1, 0, 1, 3), (7, 1, 1, 2, 3)]


def test_lines_wait_for_their_header(spark, tmp_out):
    src, out, ck = f"{tmp_out}/src", f"{tmp_out}/out", f"{tmp_out}/ck"
    names = " ".join(n for n, _ in IMPRESSION_COLUMNS)
    # Made-up file content: one good data line and one with a missing field.
    good = " ".join(["1", "2", "c", "p", "3", "4", "5", "6", "7", "8", "9", "1", "1003", "2002", "3005",
                     "1795568399", "c:p", "10", "11", "0.5", "5001", "0.9", "0.8", "0.7"])
    schema = "file_name string, line_no bigint, line string"
    spark.createDataFrame([("f", 2, good), ("f", 3, good[:-4])], schema).write.parquet(f"{src}/a")
    ingest.run_impression_ingest(spark, f"{src}/*", out, ck)
    assert ingest.ingested_rows(spark, out) is None or ingest.ingested_rows(spark, out).count() == 0
    spark.createDataFrame([("f", 1, "\ufeff" + names)], schema).write.parquet(f"{src}/b")
    ingest.run_impression_ingest(spark, f"{src}/*", out, ck)
    rows = ingest.ingested_rows(spark, out).collect()
    assert [(r.file_name, r.line_no, r.instance_id) for r in rows] == [("f", 2, 1)]
    assert [(r.line_no, r.reason) for r in ingest.ingested_quarantine(spark, out).collect()] == \
        [(3, "expected 24 fields, found 23")]
    assert os.path.isdir(ck)


def test_large_file_spread_over_salts_releases_each_line_once(spark, tmp_out):
    src, out, ck = f"{tmp_out}/src", f"{tmp_out}/out", f"{tmp_out}/ck"
    names = " ".join(n for n, _ in IMPRESSION_COLUMNS)
    schema = "file_name string, line_no bigint, line string"

    def line(i: int) -> str:
        # A made-up data line whose instance id is its line number.
        return " ".join([str(i), "2", "c", "p", "3", "4", "5", "6", "7", "8", "9", "1", "1003", "2002", "3005",
                         "1795568399", "c:p", "10", "11", "0.5", "5001", "0.9", "0.8", "0.7"])

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        early = [("big", i, line(i)) for i in range(2, 152)]
        spark.createDataFrame(early, schema).write.parquet(f"{src}/a")
        ingest.run_impression_ingest(spark, f"{src}/*", out, ck)
        late = [("big", 1, names)] + [("big", i, line(i)) for i in range(152, 202)]
        spark.createDataFrame(late, schema).write.parquet(f"{src}/b")
        ingest.run_impression_ingest(spark, f"{src}/*", out, ck)
    finally:
        spark.conf.set(key, before)
    rows = ingest.ingested_rows(spark, out).collect()
    assert sorted(r.line_no for r in rows) == list(range(2, 202))
    assert all(r.instance_id == r.line_no for r in rows)


def test_salted_lines_copy_the_header_to_every_salt(spark):
    schema = "file_name string, line_no bigint, line string"
    # Made-up lines of two files; only the line numbers matter here.
    rows = [("f", i, f"l{i}") for i in range(1, 40)] + [("g", 1, "h"), ("g", 2, "x")]
    salted = ingest.salted_lines(spark.createDataFrame(rows, schema), salts=8).collect()
    for name in ("f", "g"):
        headers = [r for r in salted if r.file_name == name and r.line_no == 1]
        assert sorted(r._salt for r in headers) == list(range(8))
        assert sum(1 for r in headers if not r._echo) == 1
    data = [(r.file_name, r.line_no) for r in salted if r.line_no != 1]
    assert sorted(data) == sorted((f, n) for f, n, _ in rows if n != 1)
    assert all(not r._echo and 0 <= r._salt < 8 for r in salted if r.line_no != 1)
