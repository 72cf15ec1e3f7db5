"""Single searches, the growing search history, and monthly users snapshots."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from builders import CASE_LISTINGS, listings_df, request_body, requests_df
from homematch import schemas
from homematch.operators.requests import INVALID_REQUEST, NO_HOMES, NO_LOCATION
from homematch.plans import accounts
from homematch.plans.search import SearchRun
from homematch.plans.single_search import answer_request

BODIES = {
    "normal": request_body(dims=(3, 0, 1500)),
    "literal zero": request_body(mode=3, dims=(0, 0, 2800)),
    "other case": request_body(location=("NC", "WINSLOW-GRANGE", "")),
    "no homes": request_body(price=(1, 2)),
    "no location": request_body(location=("", None, "")),
    "missing dimension": request_body(dims=(None, 2, 1500)),
    "unknown type": request_body(ptype=9),
    "broken": '{"submission_type": 2',
    "null": None,
}


def test_one_request_is_answered_like_a_batch(spark):
    listings = listings_df(spark, CASE_LISTINGS)
    run = SearchRun(requests_df(spark, list(BODIES.values())), listings)
    errors = {r.request_id: r.error for r in run.final_errors.collect()}
    batch = run.recommendations.collect()
    for request_id, body in enumerate(BODIES.values(), start=1):
        rows = answer_request(listings, body).orderBy("rank").collect()
        want = sorted((r.distance, r.id) for r in batch if r.request_id == request_id)
        assert [r.error for r in rows] == [errors[request_id]] * max(len(want), 1)
        if want:
            assert sorted((r.distance, r.id) for r in rows) == want
            assert [r["rank"] for r in rows] == list(range(len(want)))
    assert set(errors.values()) == {None, NO_HOMES, NO_LOCATION, INVALID_REQUEST}


def test_lucky_request_draws_a_candidates_values(spark):
    only = [row for row in CASE_LISTINGS if row[0] == 2]
    rows = answer_request(listings_df(spark, only), request_body(mode=1, dims=(0, None, 0))).collect()
    assert [(r.id, r.distance) for r in rows] == [(2, 0.0)]


def write(spark, folder, **tables):
    for name, rows in tables.items():
        rows = rows if hasattr(rows, "write") else spark.createDataFrame(rows, schemas.TABLES[name])
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture()
def months(spark):
    users = spark.createDataFrame([(1, "ann@example.org", 5, None), (2, "bo@example.org", 1, 3)], schemas.USERS)
    events = spark.createDataFrame([
        (1, datetime(2026, 1, 5), 1, "update", "anna@example.org", None),
        (2, datetime(2026, 1, 6), 3, "register", "ann@example.org", None),  # still taken this month
        (3, datetime(2026, 2, 1), 4, "register", "ann@example.org", None),
        (4, datetime(2026, 2, 2), 2, "register", "cy@example.org", None),  # the id belongs to an older account
        (5, datetime(2026, 2, 3), 4, "login", None, True),
    ], schemas.ACCOUNT_EVENTS)
    claps = spark.createDataFrame([(1, datetime(2026, 2, 9), 2, '{"claps": 1}')], schemas.CLAP_EVENTS)
    return users, events, claps


def test_each_month_starts_from_the_one_before(spark, scratch_dir, months):
    users, events, claps = months
    root = f"{scratch_dir}/users"
    january = date(2026, 1, 1)
    accounts.fold_months(users, events.where("ts < '2026-02-01'"), claps.limit(0), root)
    assert [tuple(r) for r in accounts.monthly_changes(users, root).collect()] == [
        (january, 1, "anna@example.org", 5, None)]
    want = [(january, 1, "anna@example.org", 5, None), (date(2026, 2, 1), 2, "bo@example.org", 1, 4),
            (date(2026, 2, 1), 4, "ann@example.org", 2, None)]
    for _ in range(2):
        accounts.fold_months(users, events, claps, root)
        assert sorted(tuple(r) for r in accounts.monthly_changes(users, root).collect()) == want
    assert accounts.read_months(spark, root).groupBy("month").count().count() == 2


def test_a_month_is_written_once_it_has_ended(spark, scratch_dir, months):
    users, events, claps = months
    root, whole = f"{scratch_dir}/users", f"{scratch_dir}/whole"
    accounts.fold_months(users, events.where("ts < '2026-02-02'"), claps.limit(0), root, date(2026, 2, 2))
    assert [r.month for r in accounts.read_months(spark, root).select("month").distinct().collect()] == [date(2026, 1, 1)]
    for folder in (root, whole):
        accounts.fold_months(users, events, claps, folder, date(2026, 3, 1))
    changes = [sorted(map(str, accounts.monthly_changes(users, folder).collect())) for folder in (root, whole)]
    assert changes[0] == changes[1] and len(changes[0]) == 3
