"""Related items, weekly surveillance and similar cases against SQL and plain comparisons."""

from __future__ import annotations

import math
import os
import random

import duckdb
import numpy as np
import pytest

from tabflow.operators import related
from tabflow.operators.surveillance import weekly_surveillance
from tabflow.plans import conversion_reports
from tabflow.schemas import MEASUREMENTS
from tests.conftest import data_root
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (conversion_reports.related_items, conversion_reports.RELATED_ITEMS_SQL),
    ])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, job, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("piece", [1, 3, 1000])
def test_pairs_of_busy_users_are_whole(spark, monkeypatch, piece):
    monkeypatch.setattr(related, "PIECE", piece)
    rng = random.Random(piece)
    seen = {(u, i) for u in range(9) for i in range(30) if u in (0, 1) or rng.random() < 0.2}
    users = {i: {u for u, j in seen if j == i} for i in range(30)}
    expected = {(i, j, len(users[i] & users[j])) for i in users for j in users if i < j and len(users[i] & users[j]) > 1}
    assert {tuple(r) for r in related.shared_users(spark.createDataFrame(sorted(seen), "user long, item long")).collect()} == expected


def test_related_items_of_few_and_missing_users(spark):
    rows = [(u, i) for u in (1, 2) for i in (10, 11)] + [(1, 10), (3, 12), (4, 12), (None, 10), (5, None)]
    table = spark.createDataFrame(rows, "u long, i long")
    score = round(2 * 4 * math.log(2), 6)  # two of four users saw both, the others neither
    assert {tuple(r) for r in related.related_items(table, "u", "i").collect()} == {(10, 11, 1, 2, score), (11, 10, 1, 2, score)}
    for few in (table.limit(0), table.where("u = 1")):
        assert related.related_items(few, "u", "i").count() == 0


def test_weeks_begin_on_monday_in_any_time_zone(spark):
    monday = 1_767_571_200  # 2026-01-05 00:00 UTC
    rows = [("a", monday - 1), ("b", monday), *[("a", monday + 8 * 604_800)] * 5]
    visits = spark.createDataFrame(rows, "d string, t long")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = {(r.d, str(r.week_start)): tuple(r)[2:] for r in weekly_surveillance(visits, "d", "t").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(got) == 20 and got["a", "2025-12-29"] == (1, None, None) and got["b", "2026-01-05"] == (1, None, None)
    assert got["a", "2026-03-02"] == (5, 0.0, True) and got["b", "2026-03-02"] == (0, 0.125, False)
    assert weekly_surveillance(visits.limit(0), "d", "t").count() == 0


def plain_distances(data_dir):
    """Ids of new records and of cases, and the distances between them."""
    def table(name, condition):
        return duckdb.sql(f"SELECT DISTINCT ON (record_id) record_id, {', '.join(MEASUREMENTS)} FROM '{data_dir}/{name}.parquet' "
                          f"WHERE {condition} ORDER BY record_id").df()

    cases, records = table("patient_records", "Diagnosis IS NOT NULL"), table("new_patient_records", "true")
    far = np.zeros((len(records), len(cases)))
    for c in MEASUREMENTS:
        values = np.sort(cases[c].dropna())
        places = [np.where(t[c].isna(), 0.5, np.searchsorted(values, t[c], "right") / len(values)) for t in (cases, records)]
        far += np.abs(places[1][:, None] - places[0][None])
    return records.record_id.to_numpy(), cases.record_id.to_numpy(), far
