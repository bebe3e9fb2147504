"""Drift, sessions and misspellings against reference SQL and plain Python."""

from __future__ import annotations

import os
import random

import pytest

from tabflow.operators.drift import distribution_drift
from tabflow.operators.sessions import user_sessions
from tabflow.operators.spelling import likely_misspellings
from tabflow.plans import conversion_reports, point_in_time
from tabflow.streaming import sessions
from tests.conftest import data_root
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (conversion_reports.conversion_feature_drift, conversion_reports.CONVERSION_FEATURE_DRIFT_SQL),
    (conversion_reports.user_sessions, conversion_reports.USER_SESSIONS_SQL),
    ])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder}")
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_drift_keeps_large_ids_apart_and_ranks_nan_last(spark):
    big = 2**60
    train = [(big, 1.0), (big + 1, float("nan")), (None, 2.0), (big, None)]
    new = [(big + 2, float("nan")), (big + 1, 3.0)]
    schema = "id long, x double"
    got = {r.feature: r for r in distribution_drift(spark.createDataFrame(train, schema), spark.createDataFrame(new, schema), ["id", "x"]).collect()}
    assert tuple(got["id"])[1:] == (3, 2, 1, 0, pytest.approx(2 / 3), 0.5)
    assert tuple(got["x"])[1:] == (3, 2, 1, 0, pytest.approx(2 / 3), 0.5)
    empty = distribution_drift(spark.createDataFrame(train, schema), spark.createDataFrame([(None, None)], schema), ["id"]).first()
    assert tuple(empty)[1:] == (3, 0, 1, 1, None, None)


def plain_sessions(rows):
    found = set()
    for user in {r[0] for r in rows}:
        groups = []
        for row in sorted(r for r in rows if r[0] == user):
            if not groups or row[1] - groups[-1][-1][1] >= 1800:
                groups.append([])
            groups[-1].append(row)
        found |= {(user, g[0][1], g[-1][1], len({r[2] for r in g}), len({r[3] for r in g}), len({r[2] for r in g if r[4]})) for g in groups}
    return found


def made_up_impressions(seed):
    """Users who stay for days, come back at midnight, or pause for exactly 30 minutes."""
    rng, rows = random.Random(seed), []
    for user in range(12):
        time = 86_400 * 3 - rng.choice([0, 1, 900, 1800])
        for _ in range(rng.choice([1, 5, 120])):
            rows.append((user, time, rng.randrange(40), rng.randrange(5), int(rng.random() < 0.2)))
            time += rng.choice([0, 1, 900, 1799, 1800, 1801, 90_000])
    return rows + rows[:20]


@pytest.mark.parametrize("seed", range(3))
def test_sessions_match_plain_version(spark, seed):
    rows = made_up_impressions(seed)
    got = user_sessions(spark.createDataFrame(rows, "user_id long, context_timestamp long, instance_id long, item_id long, is_trade int"))
    assert {tuple(r) for r in got.collect()} == plain_sessions(rows)


def test_streamed_sessions_join_when_the_gap_closes(spark, tmp_out):
    rows = made_up_impressions(9)
    random.Random(1).shuffle(rows)
    for part in range(4):
        (spark.createDataFrame(rows[part::4], "user_id long, context_timestamp long, instance_id long, item_id long, is_trade int")
         .coalesce(1).write.parquet(f"{tmp_out}/in/part={part}"))
        if part in (1, 3):
            sessions.run_user_sessions(spark, f"{tmp_out}/in/*", f"{tmp_out}/out", f"{tmp_out}/checkpoint", max_files_per_trigger=1)
    got = sessions.user_sessions_table(spark, f"{tmp_out}/out").collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_sessions(rows)


def test_misspellings_of_odd_texts(spark):
    texts = ["Gastritis"] * 5 + ["gastritis "] * 2 + ["gastrits"] + ["a", "b", "", "!", None, "é", "Type 1", "Type 2", "Type 12"]
    got = {tuple(r) for r in likely_misspellings(spark.createDataFrame([(t,) for t in texts], "d string"), "d").collect()}
    assert ("gastritis ", "Gastritis", 0, 2, 5) in got and ("gastrits", "Gastritis", 1, 1, 5) in got and ("gastrits", "gastritis ", 1, 1, 2) in got
    assert ("b", "a", 1, 1, 1) in got and ("é", "a", 1, 1, 1) in got and ("Type 2", "Type 1", 1, 1, 1) in got
    assert len(got) == 3 + 3 + 3


def test_dates_do_not_follow_the_session_time_zone(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    expected = sorted(map(str, point_in_time.point_in_time_item_profile(spark, data_dir).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(map(str, point_in_time.point_in_time_item_profile(spark, data_dir).collect())) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
