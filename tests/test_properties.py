"""Property tests: the search against a brute-force Python version, and round trips."""

from __future__ import annotations

import json
import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import listing, listings_df, request_body, requests_df
from homematch.functions.lookup import PROPERTY_TYPE_LABELS
from homematch.plans.search import SearchRun

LABELS = list(PROPERTY_TYPE_LABELS.values())
STATES = ["NC", "TX", "nc"]
CITIES = ["Winslow-Grange", "Port Calder", "O'Dorran"]


def _brute_force(listings, body, k):
    """Nearest listings of one well-formed, searchable request, by the plain formula."""
    req = json.loads(body)
    label = PROPERTY_TYPE_LABELS.get(req["property_type"])
    loc = req["location"]
    state = loc["state"].upper() if loc["state"] else None
    city = loc["city"].title() if loc["city"] else None
    zip_code = loc["zip"] or None
    lo, hi = req["price"]["min"], req["price"]["max"]
    ylo, yhi = req["year_built"]["min"], req["year_built"]["max"]
    feats = ("bedrooms", "bathrooms", "sqft")
    cands = []
    for row in listings:
        (id_, _, _, price, bed, bath, sqft, year, ptype, _, l_state, l_city, l_zip) = row[:13]
        values = (bed, bath, sqft)
        if any(v is None or math.isnan(v) for v in values):
            continue
        if ptype != label or not (lo < price < hi) or not (ylo <= year <= yhi):
            continue
        if (state and l_state != state) or (city and l_city != city) or (zip_code and l_zip != zip_code):
            continue
        cands.append((id_, values))
    if not cands:
        return []
    target = [req["dimensions"][f] for f in feats]
    weights = [0 if req["submission_type"] == 2 and t == 0 else 1 for t in target]
    ranges = []
    for i in range(3):
        col = [v[i] for _, v in cands]
        ranges.append((max(col) - min(col)) or 1.0)
    dists = sorted(math.sqrt(sum(weights[i] * ((v[i] - target[i]) / ranges[i]) ** 2
                                 for i in range(3))) for _, v in cands)
    return dists[:k]


listing_rows = st.lists(
    st.tuples(
        st.integers(50000, 500000), st.integers(1950, 2020),
        st.sampled_from([1.0, 2.0, 3.0, 4.0, float("nan")]), st.sampled_from([1.0, 1.5, 2.0, 3.0]),
        st.one_of(st.none(), st.sampled_from([800.0, 1200.0, 1500.0, 2400.0])),
        st.sampled_from(LABELS[:3] + ["single family residential"]),
        st.sampled_from(STATES), st.sampled_from(CITIES), st.sampled_from(["27101", "77410"])),
    min_size=1, max_size=25)

requests = st.lists(
    st.tuples(
        st.sampled_from([2, 3]), st.sampled_from([1, 2, 3]),
        st.integers(0, 300000), st.integers(100000, 600000),
        st.integers(1940, 2000), st.integers(1980, 2030),
        st.sampled_from([("nc", None, None), ("tx", "port calder", ""), (None, "o'dorran", None),
                         ("", "", "27101")]),
        st.tuples(st.sampled_from([0, 2, 3]), st.sampled_from([0, 1, 2]),
                  st.sampled_from([0, 1000, 2000]))),
    min_size=1, max_size=8)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(listing_rows, requests)
def test_search_matches_brute_force(spark, rows, reqs):
    listings = [listing(i + 1, p, y, b, ba, s, ptype=t, state=state, city=c, zip_code=z)
                for i, (p, y, b, ba, s, t, state, c, z) in enumerate(rows)]
    bodies = [request_body(mode=m, ptype=t, price=(plo, phi), years=(ylo, yhi), location=loc,
                           dims=dims) for m, t, plo, phi, ylo, yhi, loc, dims in reqs]
    run = SearchRun(requests_df(spark, bodies), listings_df(spark, listings), k=3)
    got = {}
    for r in run.recommendations.select("request_id", "rank", "distance").collect():
        got.setdefault(r["request_id"], []).append((r["rank"], r["distance"]))
    for i, body in enumerate(bodies):
        want = _brute_force(listings, body, 3)
        have = [d for _, d in sorted(got.get(i + 1, []))]
        assert len(have) == len(want)
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(have, want))


def test_response_documents(spark, small_tables):
    from homematch.plans.search_queries import search_run
    run = search_run(spark, small_tables)
    docs = {r["request_id"]: (r["error"], json.loads(r["response"]))
            for r in run.responses.collect()}
    ranks = {}
    for r in run.recommendations.select("request_id", "rank", "url").collect():
        ranks.setdefault(r["request_id"], []).append((r["rank"], r["url"]))
    keys = ["id", "time_stamp", "url", "price", "bedrooms", "bathrooms", "sqft", "year_built",
            "address", "state", "city", "zip", "openHouse_st", "openHouse_et", "HOA/month",
            "days_on_market", "price_per_sqft"]
    assert docs
    for request_id, (error, doc) in docs.items():
        assert doc["model"] == "knn" and doc["error"] == error
        if error is not None:
            assert "data" not in doc
            continue
        assert [rec["url"] for rec in doc["data"]] == [u for _, u in sorted(ranks[request_id])]
        for rec in doc["data"]:
            assert list(rec) == keys and rec["id"] is None
            assert isinstance(rec["time_stamp"], int)
