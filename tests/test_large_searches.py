"""Searches over many listings take other ways, which must give the same rows."""

from __future__ import annotations

import random
import time
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from builders import listing, listings_df, request_body, requests_df
from homematch.operators import adjustments, matching, nearest
from homematch.plans import search_queries
from homematch.plans.search import SearchRun
from homematch.sources import read_table


@pytest.fixture(scope="module")
def runs(spark, medium_tables):
    """The same search, once with statistics from the candidates and once from summaries and cells."""
    raw, listings = (read_table(spark, medium_tables, t) for t in ("search_requests", "listings"))
    return SearchRun(raw, listings), SearchRun(raw, listings, summarize_from=0, score_all=3)


@pytest.mark.parametrize("stage", ["bounds", "frequencies", "draws", "top"])
def test_summaries_and_cells_give_the_same_rows(runs, stage):
    plain, summarized = (getattr(run, stage) for run in runs)
    columns = sorted(plain.columns)
    # Adding 0 makes -0.0, which some listings store, read like 0.0.
    rows = [sorted((tuple(v + 0 if isinstance(v, float) else v for v in row) for row in df.select(*columns).collect()),
                   key=repr) for df in (plain, summarized)]
    assert rows[0] == rows[1] and rows[0]


@pytest.mark.parametrize("stage", ["bounds", "draws"])
def test_shelves_give_the_same_rows_without_pairing_candidates(spark, runs, medium_tables, stage):
    raw, listings = (read_table(spark, medium_tables, t) for t in ("search_requests", "listings"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        run = SearchRun(raw, listings, summarize_from=0)
        found = getattr(run, stage)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plain = getattr(runs[0], stage)
    rows = [sorted(tuple(v + 0 if isinstance(v, float) else v for v in row) for row in df.select(*plain.columns).collect())
            for df in (plain, found)]
    assert rows[0] == rows[1] and rows[0]
    assert not {"candidates", "range_summary"} & set(vars(run))


def big_city(n):
    """Invented listings, nearly all of one type in one city."""
    made = random.Random(4)
    return [listing(i, made.randrange(20_000, 3_000_000, 500), made.randrange(1950, 2020), made.randrange(1, 7),
                    made.randrange(2, 8) / 2, made.randrange(500, 4000, 10)) for i in range(n)]


def test_price_bands_are_cut_only_by_limits_inside_them(spark):
    prices = [0, 1, 9_999, 10_000, 10_001, 20_000, 2 ** 40]
    bands = spark.createDataFrame([(p,) for p in prices], "price bigint").select(matching.price_band(F.col("price")))
    assert [b for b, in bands.collect()] == [0, 1, 1, 2, 3, 4, 2 * (2 ** 40 // 10_000) + 1]
    bodies = [request_body(price=(lo, hi), dims=(3, 2, 1500)) for lo, hi in [
        (10_000, 20_000), (10_000, 20_001), (10_500, 11_900), (10_500, 30_000), (20_000, 10_000), (0, 4_000_000)]]
    listings = listings_df(spark, big_city(300) + [listing(1000 + p % 997, p, 1990, 3, 2, 1500) for p in range(
        9_500, 31_000, 500)])
    plain, summarized = (SearchRun(requests_df(spark, bodies), listings, summarize_from=n).bounds for n in (10 ** 9, 0))
    assert sorted(plain.collect()) == sorted(summarized.select(*plain.columns).collect())
    assert plain.count() == 5


def test_one_large_city_spreads_over_many_tasks(spark):
    listings, requests = listings_df(spark, big_city(4000)), requests_df(spark, [
        request_body(price=(lo, lo + 900_000), dims=(3, 2, 1500)) for lo in range(0, 2_000_000, 100_000)])
    together = sorted(SearchRun(requests, listings).candidates.collect())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        run = SearchRun(requests, listings)
        keyed = matching.keyed_listings(listings).where("key_kind = 'city'")
        largest = [keyed.groupBy("type_label", "key_value", *more).count().agg(F.max("count")).first()[0]
                   for more in ([], ["price_group"])]
        assert sorted(run.candidates.collect()) == together
        assert "price_group" in matching.spread_requests(run.searchable, run.searchable_size).columns
        assert largest[1] < largest[0] / 20
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_cells_beyond_the_last_home_stay_closed(spark, monkeypatch):
    listings = listings_df(spark, big_city(4000))
    bodies = [request_body(price=(0, 4_000_000), years=(1900, 2030), dims=dims) for dims in [
        (3, 2, 1500), (6, 3.5, 3900), (0, 0, 900), (50, 40, 90_000)]]
    plain = SearchRun(requests_df(spark, bodies), listings)
    opened, scored_in = [], nearest.scored_in
    monkeypatch.setattr(nearest, "scored_in", lambda *args: opened.append(scored_in(*args)) or opened[-1])
    cells = SearchRun(requests_df(spark, bodies), listings, score_all=100)
    columns = ["request_id", "rank", "id", "distance"]
    assert sorted(cells.top.select(*columns).collect()) == sorted(plain.top.select(*columns).collect())
    assert plain.distances.count() == 16_000
    assert sum(df.count() for df in opened) < 16_000 / 5


def test_a_search_scores_few_of_the_homes_in_a_piece():
    made = random.Random(5)
    homes = nearest.Homes(pd.DataFrame([
        (i, made.randrange(20_000, 900_000), made.randrange(1950, 2020), made.randrange(1, 7) + 0.0,
         made.randrange(2, 8) / 2, made.randrange(500, 4000) + 0.0) for i in range(50_000)],
        columns=["id", "price", "year_built", "bedrooms", "bathrooms", "sqft"]))
    for weights in [(1, 1, 1), (0, 1, 1), (0, 0, 1)]:
        request = SimpleNamespace(
            request_id=9, price_min=100_000, price_max=600_000, year_built_min=1960, year_built_max=2010,
            target_bedrooms=3.0, target_bathrooms=2.0, target_sqft=1500.0, bedrooms_range=5.0, bathrooms_range=3.0,
            sqft_range=3500.0, **dict(zip(["w_bedrooms", "w_bathrooms", "w_sqft"], weights)))
        start, end = homes.within(request, 10)
        assert np.maximum(end - start, 0).sum() < 1000
        at, distance = homes.scored(request, homes.start, homes.end)
        assert np.array_equal(np.sort(distance)[:10], homes.nearest(request, 10, 42)[1])


def test_exact_matches_are_joined_without_pairing_all_candidates(runs):
    plain, summarized = runs
    expected = sorted(search_queries.draw_outcomes(plain).collect())
    assert sorted(search_queries.draw_outcomes(summarized).collect()) == expected and expected
    assert "candidates" not in vars(summarized)


def test_adjustments_are_counted_in_the_summary(runs, monkeypatch):
    plain, summarized = runs
    expected = sorted(search_queries.adjustments_of(plain).collect(), key=repr)
    monkeypatch.setattr(adjustments, "match_candidates", None)
    assert sorted(search_queries.adjustments_of(summarized).collect(), key=repr) == expected and expected


def test_finished_steps_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}
    run = SearchRun(requests_df(spark, [request_body(price=(0, 900_000), dims=(3, 2, 1500))]),
                    listings_df(spark, big_city(300)))
    # These two measure the input; their small files are no step's.
    assert run.searchable_size[0] == 1 and not run.summarized
    before = shuffled()
    assert "n" in run.bounds.columns
    for _ in range(50):
        if shuffled() <= before:
            break
        time.sleep(0.1)
    assert shuffled() <= before
