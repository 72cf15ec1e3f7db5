"""Worked search cases with hand-computed distances, errors and lucky draws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from builders import CASE_LISTINGS, listings_df, request_body, requests_df
from homematch.operators.requests import INVALID_REQUEST, NO_HOMES, NO_LOCATION
from homematch.plans.search import SearchRun


def _run(spark, bodies, k=10, listings=CASE_LISTINGS):
    return SearchRun(requests_df(spark, bodies), listings_df(spark, listings), k=k)


def _distances(run):
    rows = run.recommendations.orderBy("request_id", "rank").collect()
    return [(r["id"], r["distance"]) for r in rows]


def _approx(got, want):
    assert len(got) == len(want)
    for (_, d), (_, w) in zip(got, want):
        assert math.isclose(d, w, rel_tol=1e-6, abs_tol=1e-9)


def test_bounds_follow_the_filtered_set(spark):
    run = _run(spark, [request_body(dims=(3, 2, 1500))])
    b = run.bounds.collect()[0]
    # Ids 1-4 pass; 5 and 6 sit on the exclusive price bounds, 7 fails the year.
    assert b["n"] == 4
    assert (b["bedrooms_max"] - b["bedrooms_min"], b["bathrooms_max"] - b["bathrooms_min"],
            b["sqft_max"] - b["sqft_min"]) == (2.0, 2.0, 2000.0)


def test_exact_match_and_seeded_tie(spark):
    got = _distances(_run(spark, [request_body(dims=(3, 2, 1500))]))
    assert got[0] == (2, 0.0)
    assert {got[1][0], got[2][0]} == {1, 3}
    _approx(got, [(2, 0.0), (1, 0.75), (3, 0.75), (4, 0.901388)])
    again = _distances(_run(spark, [request_body(dims=(3, 2, 1500))]))
    assert again == got


def test_zero_is_ignored_in_normal_mode(spark):
    got = _distances(_run(spark, [request_body(dims=(0, 0, 2800))]))
    assert [i for i, _ in got] == [4, 3, 2, 1]
    _approx(got, [(4, 0.1), (3, 0.4), (2, 0.65), (1, 0.9)])


def test_zero_is_literal_in_other_modes(spark):
    got = _distances(_run(spark, [request_body(mode=3, dims=(0, 0, 2800))]))
    assert [i for i, _ in got] == [1, 4, 2, 3]
    _approx(got, [(1, 1.435270), (4, 1.584298), (2, 1.916377), (3, 2.531798)])


def test_all_zero_weights_give_zero_distance(spark):
    got = _distances(_run(spark, [request_body(dims=(0, 0, 0))]))
    assert sorted(i for i, _ in got) == [1, 2, 3, 4]
    assert all(d == 0.0 for _, d in got)


def test_target_is_not_clipped(spark):
    got = _distances(_run(spark, [request_body(dims=(6, 0, 0))]))
    assert got[0][0] == 3 and {got[1][0], got[2][0]} == {2, 4} and got[3][0] == 1
    _approx(got, [(3, 1.0), (2, 1.5), (4, 1.5), (1, 2.0)])


def test_zero_range_counts_as_one(spark):
    got = _distances(_run(spark, [request_body(ptype=4, dims=(4, 2, 1600))]))
    _approx(got, [(8, 100.005)])


def test_k_limits_results(spark):
    got = _distances(_run(spark, [request_body(dims=(3, 2, 1500))], k=2))
    assert [i for i, _ in got][:1] == [2] and len(got) == 2


@pytest.mark.parametrize("body, error", [
    (request_body(location=("", None, "")), NO_LOCATION),
    (request_body(location=("nc", None, "99999")), NO_HOMES),
    (request_body(location=(" ", None, None)), NO_HOMES),
    (request_body(ptype=7), INVALID_REQUEST),
    (request_body(dims=(3, None, 1500)), INVALID_REQUEST),
    ('{"submission_type": 2, "property_type": "1"}', INVALID_REQUEST),
    ('{"submission_type": 2, "pro', INVALID_REQUEST),
    ("[]", INVALID_REQUEST),
    (request_body(price=(None, 400000)), INVALID_REQUEST),
    (request_body(mode=2.0, ptype=1.0), None),
    (request_body(extra_key="x" * 1000), None),
])
def test_request_errors(spark, body, error):
    run = _run(spark, [body])
    got = run.final_errors.collect()[0]["error"]
    assert got == error
    rows = run.recommendations.count()
    assert (rows > 0) == (error is None)


def test_location_error_wins_over_no_homes(spark):
    run = _run(spark, [request_body(location=("", "", ""), price=(0, 1))])
    assert run.final_errors.collect()[0]["error"] == NO_LOCATION


def test_redelivered_request_counts_once(spark):
    body = request_body(dims=(3, 2, 1500))
    raw = requests_df(spark, [body])
    run = SearchRun(raw.unionByName(raw), listings_df(spark, CASE_LISTINGS))
    assert run.final_errors.count() == 1
    assert run.recommendations.count() == 4


def test_other_requests_do_not_change_results(spark):
    alone = _distances(_run(spark, [request_body(dims=(3, 2, 1500))]))
    batch = _run(spark, [request_body(dims=(3, 2, 1500)), request_body(dims=(0, 0, 2800)),
                         request_body(ptype=4, dims=(4, 2, 1600))])
    first = batch.recommendations.where(F.col("request_id") == 1).orderBy("rank").collect()
    assert [(r["id"], r["distance"]) for r in first] == alone


def test_lucky_draws_follow_frequencies(spark):
    # Mode 1 with bedrooms 0: candidates 1-4 hold bedrooms 2, 3, 4, 3.
    bodies = [request_body(mode=1, dims=(0, 2, 1500)) for _ in range(3000)]
    run = _run(spark, bodies)
    draws = run.draws.where(F.col("feature") == "bedrooms").groupBy("value").count().collect()
    shares = {r["value"]: r["count"] / 3000 for r in draws}
    assert set(shares) <= {2.0, 3.0, 4.0}
    assert abs(shares.get(2.0, 0) - 0.25) < 0.05
    assert abs(shares.get(3.0, 0) - 0.5) < 0.05
    assert abs(shares.get(4.0, 0) - 0.25) < 0.05
    logged = run.searches_log.select("s_id", "bedrooms").collect()
    drawn = {r["request_id"]: r["value"] for r in run.draws.collect()}
    assert all(r["bedrooms"] == drawn[r["s_id"]] for r in logged)


def test_draws_do_not_depend_on_partitioning(spark):
    bodies = [request_body(mode=1, dims=(0, 0, 0)) for _ in range(50)]
    raw = requests_df(spark, bodies)
    listings = listings_df(spark, CASE_LISTINGS)
    a = SearchRun(raw, listings).draws.collect()
    b = SearchRun(raw.repartition(7), listings.repartition(3)).draws.collect()
    assert sorted(a) == sorted(b)


def test_results_pass_filters_and_distance_never_falls(spark, medium_tables):
    from homematch.plans.search_queries import search_run
    run = search_run(spark, medium_tables)
    recs = run.recommendations.join(
        run.requests.select("request_id", "price_min", "price_max", "year_built_min",
                            "year_built_max", "type_label"), "request_id")
    listings = run.listings.select("id", F.col("property_type").alias("label"))
    bad = (recs.join(listings, "id")
           .where((F.col("price") <= F.col("price_min")) | (F.col("price") >= F.col("price_max"))
                  | (F.col("year_built") < F.col("year_built_min"))
                  | (F.col("year_built") > F.col("year_built_max"))
                  | (F.col("label") != F.col("type_label"))))
    assert bad.count() == 0
    from pyspark.sql import Window
    w = Window.partitionBy("request_id").orderBy("rank")
    falls = run.recommendations.select(
        (F.col("distance") < F.lag("distance").over(w)).alias("falls")).where("falls")
    assert falls.count() == 0
    counts = run.recommendations.groupBy("request_id").agg(F.count("*").alias("c"),
                                                           F.max("rank").alias("m"))
    bounds = run.bounds.select("request_id", "n")
    wrong = counts.join(bounds, "request_id").where(
        (F.col("c") != F.least(F.col("n"), F.lit(10))) | (F.col("m") != F.col("c") - 1))
    assert wrong.count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    from homematch.sources import read_table
    raw = read_table(spark, small_tables, "search_requests")
    listings = read_table(spark, small_tables, "listings")
    cols = ["request_id", "rank", "id", "distance"]
    a = SearchRun(raw, listings).recommendations.select(*cols).collect()
    b = SearchRun(raw.repartition(5), listings.repartition(3)).recommendations.select(*cols).collect()
    assert sorted(a) == sorted(b) and len(a) > 0


def test_demand_by_location_counts_no_homes(spark):
    from homematch.plans.search_queries import demand_by_location
    run = _run(spark, [
        request_body(dims=(3, 2, 1500)),
        request_body(price=(0, 1)),
        request_body(location=("nc", None, "99999")),
        request_body(ptype=7),
    ])
    got = {(r["state"], r["city"], r["zip"]): (r["requests"], r["no_homes"], r["no_homes_share"])
           for r in demand_by_location(run).collect()}
    assert got == {("NC", "Winslow-Grange", None): (2, 1, 0.5), ("NC", None, "99999"): (1, 1, 1.0)}
