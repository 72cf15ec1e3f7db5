"""Declared schemas of the tables the package reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

LISTINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("time_stamp", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("bedrooms", T.DoubleType()),
    T.StructField("bathrooms", T.DoubleType()),
    T.StructField("sqft", T.DoubleType()),
    T.StructField("year_built", T.IntegerType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("open_house_start", T.StringType()),
    T.StructField("open_house_end", T.StringType()),
    T.StructField("hoa_per_month", T.DoubleType()),
    T.StructField("days_on_market", T.IntegerType()),
    T.StructField("price_per_sqft", T.DoubleType()),
])

PRICE_CHANGES = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("old_price", T.LongType()),
    T.StructField("new_price", T.LongType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

SEARCHES = T.StructType([
    T.StructField("s_id", T.LongType()),
    T.StructField("time_stamp", T.TimestampType()),
    T.StructField("submission_type", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.StringType()),
    T.StructField("price_max", T.LongType()),
    T.StructField("price_min", T.LongType()),
    T.StructField("bedrooms", T.DoubleType()),
    T.StructField("bathrooms", T.DoubleType()),
    T.StructField("sqft", T.DoubleType()),
    T.StructField("property_type", T.IntegerType()),
    T.StructField("year_built_max", T.IntegerType()),
    T.StructField("year_built_min", T.IntegerType()),
    T.StructField("u_id", T.LongType()),
])

SEARCH_RESULTS = T.StructType([
    T.StructField("s_id", T.LongType()),
    T.StructField("h_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("login_count", T.LongType()),
    T.StructField("claps", T.LongType()),
])

CLAP_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("body", T.StringType()),
])

ACCOUNT_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("succeeded", T.BooleanType()),
])

TABLES = {
    "listings": LISTINGS,
    "price_changes": PRICE_CHANGES,
    "search_requests": SEARCH_REQUESTS,
    "searches": SEARCHES,
    "search_results": SEARCH_RESULTS,
    "users": USERS,
    "clap_events": CLAP_EVENTS,
    "account_events": ACCOUNT_EVENTS,
}

# The 16 stored listing fields a search result shows, in output order.
LISTING_PAYLOAD = [
    "time_stamp", "url", "price", "bedrooms", "bathrooms", "sqft", "year_built",
    "address", "state", "city", "zip", "open_house_start", "open_house_end",
    "hoa_per_month", "days_on_market", "price_per_sqft",
]

# The three listing features the distance is computed on, in summation order.
FEATURES = ["bedrooms", "bathrooms", "sqft"]

# Listing column order of the declared listings schema.
LISTING_COLUMNS = [f.name for f in LISTINGS.fields]

# Column order of the searches log table.
SEARCHES_COLUMNS = [f.name for f in SEARCHES.fields]
