"""Answer one search request given as its JSON body.

The request is read first, so its filters are literals that reach the listings
scan. One aggregate gives the value ranges, and each task then keeps its k nearest
homes. No join is needed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from homematch.operators import filters, ranking, scoring
from homematch.operators.matching import price_band, searchable_listings
from homematch.operators.requests import INVALID_REQUEST, LUCKY_MODE, NO_HOMES, prepare_requests
from homematch.operators.summary import PLACE
from homematch.plans.search import DEFAULT_K, DEFAULT_SEED
from homematch.schemas import FEATURES, LISTING_PAYLOAD, LISTINGS
from homematch.sources import read_table

REQUEST_ID = 0

# A condo in Port Calder, TX, with any number of bathrooms.
EXAMPLE_BODY = json.dumps({
    "submission_type": 2, "property_type": 5,
    "price": {"min": 50000, "max": 600000}, "year_built": {"min": 1940, "max": 2026},
    "location": {"state": "tx", "city": "port calder", "zip": ""},
    "dimensions": {"bedrooms": 2, "bathrooms": 0, "sqft": 1150},
})


def read_request(spark: SparkSession, body: str | None) -> Row:
    """The prepared request that ``body`` holds, with its validation error."""
    raw = spark.createDataFrame([(REQUEST_ID, None, None, body)],
                                "request_id bigint, user_id bigint, ts timestamp, body string")
    return prepare_requests(raw).first()


def candidates_of(listings: DataFrame, request: Row) -> DataFrame:
    """The listings that pass all filters of a valid request."""
    found = filters.filter_property_type(searchable_listings(listings), request.property_type)
    found = filters.filter_price(found, request.price_min, request.price_max)
    found = filters.filter_year_built(found, request.year_built_min, request.year_built_max)
    return filters.filter_location(found, request.n_state, request.n_city, request.n_zip).select(
        F.lit(REQUEST_ID).cast("bigint").alias("request_id"), "id", *LISTING_PAYLOAD)


def _targets(candidates: DataFrame, request: Row, seed: int) -> dict[str, float | None]:
    """The dimensions to search for; the lucky mode draws those left at 0 or null."""
    targets = {f: request[f] for f in FEATURES}
    open_ones = {f: not targets[f] for f in FEATURES}
    if request.submission_type == LUCKY_MODE and any(open_ones.values()):
        placed = candidates.withColumn("price_band", price_band(F.col("price")))
        counts = scoring.value_counts(placed, {f: F.lit(is_open) for f, is_open in open_ones.items()}, PLACE)
        targets |= {draw.feature: draw.value for draw in scoring.draw_values(counts, seed).collect()}
    return targets


def _rejected(spark: SparkSession, error: str) -> DataFrame:
    fields = [F.lit(None).cast(LISTINGS[c].dataType).alias(c) for c in LISTING_PAYLOAD]
    return spark.range(1).select(
        F.lit(None).cast("int").alias("rank"), F.lit(error).alias("error"), F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("double").alias("distance"), *fields)


def answer_request(listings: DataFrame, body: str | None, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """The k nearest homes for the request in ``body``, or one row with its error."""
    spark = listings.sparkSession
    request = read_request(spark, body)
    if request.error:
        return _rejected(spark, request.error)
    candidates = candidates_of(listings, request)
    bounds = scoring.with_ranges(scoring.feature_bounds(candidates)).first()
    if bounds is None:
        return _rejected(spark, NO_HOMES)
    targets = _targets(candidates, request, seed)
    if None in targets.values():
        return _rejected(spark, INVALID_REQUEST)
    known = {}
    for f in FEATURES:
        known |= {f"target_{f}": F.lit(targets[f]), f"w_{f}": F.lit(request[f"w_{f}"]),
                  f"{f}_range": F.lit(bounds[f"{f}_range"])}
    scored = candidates.withColumns(known).withColumn("distance", scoring.distance_expr())
    return ranking.top_k(scored, k, seed).select(
        "rank", F.lit(None).cast("string").alias("error"), "id", "distance", *LISTING_PAYLOAD)


def search_one_request(spark: SparkSession, tables_dir: str, body: str | None = EXAMPLE_BODY,
                       k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """Answer one request, given as its JSON body: its error, or its nearest homes in order."""
    return answer_request(read_table(spark, tables_dir, "listings"), body, k, seed)
