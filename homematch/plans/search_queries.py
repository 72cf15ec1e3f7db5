"""Search queries over a folder of tables: each takes (spark, tables_dir).

Each function reads ``listings`` and ``search_requests`` from ``tables_dir``
with their declared schemas and returns one stage of a ``SearchRun`` with
the default k = 10 and seed = 42, shaped as a report.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homematch.operators import adjustments, filters, matching, prices, ranking, requests as req_ops, scoring
from homematch.plans import search_log
from homematch.plans.search import DEFAULT_K, DEFAULT_SEED, SCORING_ROW_BYTES, TARGETS, SearchRun
from homematch.plans.single_search import answer_request
from homematch.schemas import FEATURES, LISTING_COLUMNS, LISTING_PAYLOAD
from homematch.session import new_work_dir
from homematch.sources import read_table


def load_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listings table as stored, checked against its 18-column schema."""
    listings = read_table(spark, tables_dir, "listings")
    ordered = [c for c in LISTING_COLUMNS if c != "property_type"] + ["property_type"]
    return listings.select(*ordered)


def search_run(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
               seed: int = DEFAULT_SEED) -> SearchRun:
    return SearchRun(read_table(spark, tables_dir, "search_requests"),
                     read_table(spark, tables_dir, "listings"), k=k, seed=seed)


def parse_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of every request and whether its body is well formed."""
    raw = read_table(spark, tables_dir, "search_requests")
    return req_ops.parse_requests(raw).select(*req_ops.PARSED_COLUMNS)


def normalize_request_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each well-formed request's location in the form stored listings use."""
    raw = read_table(spark, tables_dir, "search_requests")
    parsed = req_ops.parse_requests(raw).where(F.col("well_formed"))
    return req_ops.normalize_locations(parsed).select(
        "request_id", F.col("n_state").alias("state"), F.col("n_city").alias("city"),
        F.col("n_zip").alias("zip"))


def validate_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error each request gets before any listing is read, or null."""
    return search_run(spark, tables_dir).requests.select("request_id", "error")


def request_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final error of every request, or null when it returns homes."""
    return search_run(spark, tables_dir).final_errors


def preference_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per well-formed request, the 0/1 weight of each feature."""
    return (search_run(spark, tables_dir).requests.where(F.col("well_formed"))
            .select("request_id", *[f"w_{f}" for f in FEATURES]))


def filter_price(spark: SparkSession, tables_dir: str, lo: int = 100000,
                 hi: int = 400000) -> DataFrame:
    """Listings priced strictly between ``lo`` and ``hi``."""
    return filters.filter_price(load_listings(spark, tables_dir), lo, hi).select("id", "price")


def filter_property_type(spark: SparkSession, tables_dir: str, code: int = 1) -> DataFrame:
    """Listings of the property type ``code`` names."""
    return filters.filter_property_type(load_listings(spark, tables_dir), code).select(
        "id", "property_type")


def filter_year_built(spark: SparkSession, tables_dir: str, lo: int = 1960,
                      hi: int = 2015) -> DataFrame:
    """Listings built from ``lo`` to ``hi``, both included."""
    return filters.filter_year_built(load_listings(spark, tables_dir), lo, hi).select(
        "id", "year_built")


def filter_location(spark: SparkSession, tables_dir: str, state: str | None = "tx",
                    city: str | None = "port calder", zip_code: str | None = "") -> DataFrame:
    """Listings matching every location part given, after normalising the parts."""
    s, c, z = filters.normalize_location_args(spark, state, city, zip_code)
    return filters.filter_location(load_listings(spark, tables_dir), s, c, z).select(
        "id", "state", "city", "zip")


def match_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (request, listing) pair passing all of the request's filters."""
    return search_run(spark, tables_dir).candidates.select("request_id", "id")


def unmatched_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searchable requests with no candidate, with the no-homes message."""
    return search_run(spark, tables_dir).unmatched


def feature_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request with candidates: count and feature minimum and maximum."""
    cols = ["request_id", "n"]
    for f in FEATURES:
        cols += [f"{f}_min", f"{f}_max"]
    return search_run(spark, tables_dir).bounds.select(*cols)


def value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, feature and value: how many candidates hold it, and the share."""
    return search_run(spark, tables_dir).frequencies


def impute_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lucky-mode draws of the dimensions a request left at 0 or null."""
    return search_run(spark, tables_dir).draws


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max scaled features of every candidate, over its own request."""
    return search_run(spark, tables_dir).scaled


def weighted_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets and weighted distance of every candidate of a successful request."""
    return search_run(spark, tables_dir).distances


def shuffle_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded permutation of each request's candidates, used to break ties."""
    run = search_run(spark, tables_dir)
    return ranking.shuffle_candidates(run.candidates, run.seed, run.searchable_rows)


def rank_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate of every successful request, ranked by distance."""
    run = search_run(spark, tables_dir)
    return ranking.rank_neighbors(run.distances, run.seed, run.searchable_rows)


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first k ranked candidates of each request."""
    return search_run(spark, tables_dir).top.select("request_id", "rank", "id", "distance")


def project_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept candidates as the 17 public result fields."""
    return search_run(spark, tables_dir).public_results


def mask_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public results with the listing id nulled."""
    return search_run(spark, tables_dir).masked_results


def recommend_homes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every valid request, its k nearest listings among those passing its filters."""
    return search_run(spark, tables_dir).recommendations


def search_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON response document per request."""
    return search_run(spark, tables_dir).responses


def appended_log(spark: SparkSession, tables_dir: str, log_dir: str | None) -> str:
    """Search for all requests that ``log_dir`` does not hold yet, append them there, and return the folder."""
    root = log_dir or new_work_dir(spark, "search-log")
    search_log.answer_new_requests(read_table(spark, tables_dir, "search_requests"),
                                   read_table(spark, tables_dir, "listings"), root)
    return root


def log_searches(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append every successful search to the searches log under ``log_dir``, once, and return the log."""
    return search_log.read_searches(spark, appended_log(spark, tables_dir, log_dir))


def log_search_results(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Append the listings each successful search returned to the results log, once, and return the log."""
    return search_log.read_search_results(spark, appended_log(spark, tables_dir, log_dir))


# The literal request of the single-search entry point: single-family homes
# in NC priced 100,000 to 400,000, built 1960 to 2015, nearest to 3 bedrooms,
# 2 bathrooms and 1,800 sq ft.
NC_SINGLE_FAMILY_REQUEST = json.dumps({
    "submission_type": 2, "property_type": 1,
    "price": {"min": 100000, "max": 400000}, "year_built": {"min": 1960, "max": 2015},
    "location": {"state": "nc", "city": "", "zip": None},
    "dimensions": {"bedrooms": 3, "bathrooms": 2, "sqft": 1800},
})


def nc_single_family_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten single-family homes in NC closest to 3 bed, 2 bath, 1,800 sq ft."""
    answer = answer_request(read_table(spark, tables_dir, "listings"), NC_SINGLE_FAMILY_REQUEST)
    return answer.where(F.col("error").isNull()).select("rank", "id", "distance", *LISTING_PAYLOAD)


def search_demand_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where searches find nothing: per normalised location of the searchable requests.

    One row per (state, city, zip) as normalised for matching, over the
    requests that pass validation: how many there are, how many found no
    homes, and that share.  A location with many requests and a high share
    is one where listings are missing.
    """
    return demand_by_location(search_run(spark, tables_dir))


def demand_by_location(run: SearchRun) -> DataFrame:
    """The demand report of one search run, grouped by normalised location."""
    searchable = run.searchable.select("request_id", "n_state", "n_city", "n_zip").join(
        run.final_errors, "request_id")
    grouped = searchable.groupBy(
        F.col("n_state").alias("state"), F.col("n_city").alias("city"),
        F.col("n_zip").alias("zip")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("error") == F.lit(req_ops.NO_HOMES)).alias("no_homes"))
    return grouped.select("state", "city", "zip", "requests", "no_homes",
                          (F.col("no_homes") / F.col("requests")).alias("no_homes_share"))


def lucky_draw_outcomes(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Whether the drawn bedrooms, bathrooms and sqft of each lucky request match a home exactly."""
    run = SearchRun(
        read_table(spark, tables_dir, "search_requests"), read_table(spark, tables_dir, "listings"), seed=seed,
        prepare=lambda raw: req_ops.prepare_requests(raw).where(F.col("submission_type") == req_ops.LUCKY_MODE))
    return draw_outcomes(run)


def draw_outcomes(run: SearchRun) -> DataFrame:
    """Per successful request of ``run``: its targets, how many were drawn, and its exact matches."""
    drawn = sum((scoring.needs_draw(f).cast("int") for f in FEATURES), F.lit(0))
    targets = run.ok_requests.select("request_id", drawn.alias("drawn"), *[f"target_{f}" for f in FEATURES])
    rows, text_bytes = run.searchable_size
    exact = matching.match_candidates(
        run.scored_requests, run.listings, (rows, text_bytes + rows * SCORING_ROW_BYTES), carried=TARGETS, exact=True
    ).groupBy("request_id").agg(F.count("*").alias("exact_matches"))
    matches = F.coalesce("exact_matches", F.lit(0))
    return targets.join(exact, "request_id", "left").select(
        *targets.columns, matches.alias("exact_matches"), (matches > 0).alias("matched"))


def hidden_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that searches miss because of how they are stored, with the fields to mend."""
    return matching.hidden_listings(read_table(spark, tables_dir, "listings"))


def suggest_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every search that found no homes, each single filter change that would find some."""
    return adjustments_of(search_run(spark, tables_dir))


def adjustments_of(run: SearchRun) -> DataFrame:
    """The helpful filter changes for every search of ``run`` that found no homes."""
    unmatched = run.searchable.join(run.unmatched.select("request_id"), "request_id", "left_semi")
    return adjustments.suggest_adjustments(unmatched, run.searchable_size, run.listings, run.summarized)


def estimate_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every listed home should cost by the other listings, so that bargains and wrong prices stand out."""
    return prices.estimate_prices(read_table(spark, tables_dir, "listings"))
