"""Worked clap and account cases on hand-built event tables."""

from __future__ import annotations

from datetime import timedelta

import pytest

from builders import T0
from homematch import schemas
from homematch.operators import accounts as acc
from homematch.operators import engagement
from homematch.plans.accounts import fold_users


def _claps(spark, rows):
    return spark.createDataFrame(
        [(eid, T0 + timedelta(minutes=m), uid, body) for eid, m, uid, body in rows],
        schemas.CLAP_EVENTS)


def _users(spark, rows):
    return spark.createDataFrame(rows, schemas.USERS)


def _account_events(spark, rows):
    return spark.createDataFrame(
        [(eid, T0 + timedelta(minutes=m), uid, kind, email, ok)
         for eid, m, uid, kind, email, ok in rows], schemas.ACCOUNT_EVENTS)


@pytest.mark.parametrize("body, valid, clap", [
    ('{"claps": true}', True, 1), ('{"claps": 1}', True, 1), ('{"claps": false}', True, 0),
    ('{"claps": 0}', True, 0), ('{"claps": null}', True, 0), ('{"claps": 5}', True, 1),
    ('{"claps": -1}', True, 1), ('{"claps": 0.0}', True, 0), ('{"claps": "false"}', True, 1),
    ('{"claps": ""}', True, 0), ('{"claps": "yes"}', True, 1), ('{"claps": []}', True, 0),
    ('{"claps": [0]}', True, 1), ('{"claps": {}}', True, 0),
    ('{"claps": true, "post": "x"}', True, 1), ('{"clap": true}', False, None),
    ('{}', False, None), ('', False, None), ('{"claps": tru', False, None),
    ('null', False, None), ('[1]', False, None),
])
def test_clap_truthiness(spark, body, valid, clap):
    row = engagement.parse_claps(_claps(spark, [(1, 0, 7, body)])).collect()[0]
    assert (row["valid"], row["clap"]) == (valid, clap)


@pytest.mark.parametrize("start, claps, want", [
    (5, [1, 0, 1], 7), (0, [0], 0), (None, [0, 1], 2), (None, [1, 0], 1), (None, [], None),
])
def test_user_counter_rule(spark, start, claps, want):
    users = _users(spark, [(7, "a@x", 1, start)])
    bodies = [(i + 1, i, 7, f'{{"claps": {c}}}') for i, c in enumerate(claps)]
    events = _claps(spark, bodies) if bodies else spark.createDataFrame([], schemas.CLAP_EVENTS)
    got = engagement.user_claps(users, engagement.parse_claps(events)).collect()[0]["claps"]
    assert got == want


def test_first_clap_follows_time_not_arrival(spark):
    users = _users(spark, [(7, "a@x", 1, None)])
    # Arrival order puts the 1 first, but the 0 is earlier in time.
    events = _claps(spark, [(2, 5, 7, '{"claps": 1}'), (1, 1, 7, '{"claps": 0}')])
    got = engagement.user_claps(users, engagement.parse_claps(events)).collect()[0]["claps"]
    assert got == 2


def test_total_counts_anonymous_and_copies_once(spark):
    events = _claps(spark, [(1, 0, None, '{"claps": true}'), (2, 1, 7, '{"claps": 5}'),
                            (2, 1, 7, '{"claps": 5}'), (3, 2, 99, '{"claps": 0}'),
                            (4, 3, 7, '{"clap": 1}')])
    assert engagement.total_claps(engagement.parse_claps(events)).collect()[0][0] == 2
    empty = spark.createDataFrame([], schemas.CLAP_EVENTS)
    assert engagement.total_claps(engagement.parse_claps(empty)).collect()[0][0] == 0


def test_registration_decisions(spark):
    # Made-up login names for the test.
    users = _users(spark, [(1, "taken@example.com", 3, None)])
    events = _account_events(spark, [
        (10, 0, 100, "register", "a@example.com", None),
        (11, 1, 101, "register", "a@example.com", None),
        (12, 2, 102, "register", "A@example.com", None),
        (13, 3, 103, "register", "", None),
        (14, 4, 104, "register", None, None),
        (15, 5, 105, "register", "taken@example.com", None),
        (16, 6, 106, "register", " a@example.com", None),
    ])
    got = {r["event_id"]: r["error"] for r in acc.register_users(users, events).collect()}
    assert got == {10: None, 11: acc.USER_EXISTS, 12: None, 13: acc.USERNAME_REQUIRED,
                   14: acc.USERNAME_REQUIRED, 15: acc.USER_EXISTS, 16: None}


def test_late_registration_wins_by_time(spark):
    users = _users(spark, [])
    events = _account_events(spark, [(20, 9, 200, "register", "b@example.com", None),
                                     (21, 1, 201, "register", "b@example.com", None)])
    got = {r["event_id"]: r["error"] for r in acc.register_users(users, events).collect()}
    assert got == {20: acc.USER_EXISTS, 21: None}


def test_login_count_and_profile_updates(spark):
    users = _users(spark, [(1, "u@example.com", 4, 2)])
    events = _account_events(spark, [
        (30, 0, 300, "register", "new@example.com", None),
        (31, 1, 300, "login", "new@example.com", True),
        (32, 2, 300, "login", "new@example.com", False),
        (33, 3, 300, "login", "new@example.com", True),
        (34, 4, None, "login", "nobody@example.com", None),
        (35, 5, 1, "update", "b@example.com", None),
        (36, 6, 1, "update", "", None),
        (37, 7, 1, "update", None, None),
        (38, 8, 300, "update", "   ", None),
        (39, 9, 999, "update", "ghost@example.com", None),
    ])
    snap = {r["user_id"]: r for r in fold_users(users, events, spark.createDataFrame(
        [], schemas.CLAP_EVENTS)).collect()}
    assert set(snap) == {1, 300}
    assert snap[300]["login_count"] == 3 and snap[300]["email"] == "   "
    assert snap[300]["claps"] is None
    assert snap[1]["email"] == "b@example.com" and snap[1]["login_count"] == 4
    outcomes = {r["event_id"]: r["error"] for r in acc.account_event_outcomes(
        events, acc.register_users(users, events)).collect()}
    assert outcomes[32] == acc.INCORRECT_PASSWORD and outcomes[34] == acc.INCORRECT_USERNAME
    assert outcomes[31] is None and outcomes[35] is None


def test_refresh_is_stable_on_its_own_output(spark):
    users = _users(spark, [(1, "u@example.com", 4, None)])
    events = _account_events(spark, [(40, 0, 400, "register", "n@example.com", None),
                                     (41, 1, 1, "login", "u@example.com", True)])
    claps = _claps(spark, [(50, 0, 400, '{"claps": 0}'), (51, 1, 1, '{"claps": 1}')])
    first = fold_users(users, events, claps)
    again = fold_users(first, spark.createDataFrame([], schemas.ACCOUNT_EVENTS),
                       spark.createDataFrame([], schemas.CLAP_EVENTS))
    assert sorted(first.collect()) == sorted(again.collect())
    got = {r["user_id"]: (r["login_count"], r["claps"]) for r in first.collect()}
    assert got == {1: (5, 1), 400: (1, 1)}


def test_resolve_users_picks_one_account(spark):
    users = _users(spark, [(1, "dup@example.com", 1, None), (2, "dup@example.com", 1, None),
                           (3, "A@example.com", 1, None)])
    events = _account_events(spark, [(60, 0, 1, "login", "dup@example.com", True),
                                     (61, 1, None, "login", "a@example.com", False),
                                     (62, 2, None, "login", None, False)])
    got = {r["event_id"]: r["resolved_user_id"] for r in acc.resolve_users(users, events).collect()}
    assert got[60] in (1, 2) and got[61] is None and got[62] is None
