"""The aggregate-based users fold against a one-event-at-a-time Python replay."""

from __future__ import annotations

import json
from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import T0
from homematch import schemas
from homematch.plans.accounts import fold_users

# Made-up login names for the test, with case and blank variants.
NAMES = ["a@example.com", "A@example.com", " a@example.com", "b@example.com", "", None]
CLAP_BODIES = ['{"claps": true}', '{"claps": 0}', '{"claps": 5}', '{"claps": null}',
               '{"claps": "false"}', '{"clap": 1}', '{"claps": []}', '']


def _truthy(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict) or "claps" not in doc:
        return None
    return 1 if doc["claps"] else 0


def _replay(users, account_events, clap_events):
    accounts = {u: {"email": e, "login_count": n, "claps": c} for u, e, n, c in users}
    stored = {e for _, e, _, _ in users if e is not None}
    accepted = set()
    events = {e[0]: e for e in account_events}
    ordered = sorted(events.values(), key=lambda e: (e[1], e[0]))
    for _, _, uid, kind, email, _ in ordered:
        if kind == "register" and email not in (None, "") and email not in stored | accepted:
            accepted.add(email)
            accounts[uid] = {"email": email, "login_count": 1, "claps": None}
    for _, _, uid, kind, email, ok in ordered:
        if uid not in accounts:
            continue
        if kind == "login" and ok:
            accounts[uid]["login_count"] += 1
        if kind == "update" and email not in (None, ""):
            accounts[uid]["email"] = email
    claps = {e[0]: e for e in clap_events}
    for _, _, uid, body in sorted(claps.values(), key=lambda e: (e[1], e[0])):
        clap = _truthy(body)
        if uid in accounts and clap is not None:
            current = accounts[uid]["claps"]
            accounts[uid]["claps"] = 1 if current is None else current + clap
    return sorted((u, a["email"], a["login_count"], a["claps"]) for u, a in accounts.items())


account_event = st.tuples(
    st.integers(0, 5), st.sampled_from([1, 2, 100, 101, 102, None]),
    st.sampled_from(["register", "login", "update"]), st.sampled_from(NAMES),
    st.sampled_from([True, False, None]))
clap_event = st.tuples(st.integers(0, 5), st.sampled_from([1, 2, 100, None]),
                       st.sampled_from(CLAP_BODIES))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(account_event, max_size=14), st.lists(clap_event, max_size=10),
       st.sampled_from([None, 0, 3]), st.booleans())
def test_fold_matches_sequential_replay(spark, acc_rows, clap_rows, start_claps, redeliver):
    users = [(1, "a@example.com", 2, start_claps), (2, "b@example.com", 1, None)]
    account_events = []
    for i, (minute, uid, kind, email, ok) in enumerate(acc_rows):
        if kind == "register":
            uid = 100 + i
        account_events.append((1000 + i, T0 + timedelta(minutes=minute), uid, kind, email,
                               ok if kind == "login" else None))
    clap_events = [(5000 + i, T0 + timedelta(minutes=m), uid, body)
                   for i, (m, uid, body) in enumerate(clap_rows)]
    if redeliver:
        account_events += account_events[:2]
        clap_events += clap_events[:2]
    got = fold_users(
        spark.createDataFrame(users, schemas.USERS),
        spark.createDataFrame(account_events, schemas.ACCOUNT_EVENTS),
        spark.createDataFrame(clap_events, schemas.CLAP_EVENTS)).collect()
    assert sorted(tuple(r) for r in got) == _replay(users, account_events, clap_events)
