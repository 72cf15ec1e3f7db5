"""Shape ranked candidates into public results, response documents and log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homematch.operators.matching import maybe_broadcast
from homematch.schemas import LISTING_PAYLOAD, SEARCHES_COLUMNS

# Bytes per kept (request, rank, id, distance, targets) row.
TOP_ROW_BYTES = 64

# Response record keys in output order, with the listing field each comes from.
RESPONSE_FIELDS = [
    ("id", "id"), ("time_stamp", "time_stamp"), ("url", "url"), ("price", "price"),
    ("bedrooms", "bedrooms"), ("bathrooms", "bathrooms"), ("sqft", "sqft"),
    ("year_built", "year_built"), ("address", "address"), ("state", "state"),
    ("city", "city"), ("zip", "zip"), ("openHouse_st", "open_house_start"),
    ("openHouse_et", "open_house_end"), ("HOA/month", "hoa_per_month"),
    ("days_on_market", "days_on_market"), ("price_per_sqft", "price_per_sqft"),
]

DEFAULT_MODEL_TAG = "knn"


def attach_listings(top: DataFrame, listings: DataFrame, top_rows_bound: int | None) -> DataFrame:
    """Join the 16 stored fields onto kept rows by listing id.

    Ranking runs on narrow rows; the wide payload is fetched only for the at
    most k rows per request that survive.  When the kept rows are known to
    fit the broadcast limit they are broadcast into the listings scan, so the
    listings table is never shuffled.
    """
    small = top if top_rows_bound is None else maybe_broadcast(top, top_rows_bound, TOP_ROW_BYTES)
    payload = listings.select("id", *LISTING_PAYLOAD)
    return small.join(payload, "id", "inner")


def project_results(attached: DataFrame) -> DataFrame:
    """The 17 public fields per kept row: request, rank, listing id and payload."""
    return attached.select("request_id", "rank", "id", *LISTING_PAYLOAD)


def mask_ids(results: DataFrame) -> DataFrame:
    """The public copy: ``id`` nulled in every row but kept as a column."""
    cols = [F.lit(None).cast("bigint").alias("id") if c == "id" else F.col(c)
            for c in results.columns]
    return results.select(*cols)


def _json_value(name: str, dtype: T.DataType):
    col = F.col(name)
    if isinstance(dtype, T.DoubleType):
        return F.when(~F.isnan(col), col)
    if isinstance(dtype, T.TimestampType):
        return F.unix_millis(col)
    return col


def search_responses(errors: DataFrame, masked: DataFrame, model_tag: str = DEFAULT_MODEL_TAG) -> DataFrame:
    """One JSON response per request: its error, the model tag, and its records.

    ``errors`` has (request_id, error) for every request, ``masked`` the
    public result rows.  Records are in rank order; NaN and null values are
    written as null and never dropped; ``time_stamp`` is epoch milliseconds.
    A request has at most k records, so collecting them per request is
    bounded.
    """
    types = {f.name: f.dataType for f in masked.schema.fields}
    record = F.struct(*[_json_value(src, types[src]).alias(key) for key, src in RESPONSE_FIELDS])
    grouped = masked.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank"), record.alias("r")))).alias("_recs"))
    docs = errors.join(grouped, "request_id", "left")
    data = F.transform(F.coalesce(F.col("_recs"), F.array()), lambda x: x["r"])
    body = F.when(
        F.col("error").isNull(),
        F.struct(F.col("error"), F.lit(model_tag).alias("model"), data.alias("data")),
    )
    error_only = F.struct(F.col("error"), F.lit(model_tag).alias("model"))
    opts = {"ignoreNullFields": "false"}
    response = F.when(F.col("error").isNull(), F.to_json(body, opts)).otherwise(
        F.to_json(error_only, opts))
    return docs.select("request_id", "error", response.alias("response"))


def log_searches(requests_ok: DataFrame) -> DataFrame:
    """Rows for the searches log: one per successful search, values as used.

    ``requests_ok`` are the successful prepared requests with their targets.
    Location text is stored as received; dimensions are the targets, so lucky
    draws are logged instead of 0 or null.
    """
    mapping = {
        "s_id": F.col("request_id"), "time_stamp": F.col("ts"),
        "submission_type": F.col("submission_type"), "city": F.col("city"),
        "state": F.col("state"), "zip": F.col("zip"),
        "price_max": F.col("price_max"), "price_min": F.col("price_min"),
        "bedrooms": F.col("target_bedrooms"), "bathrooms": F.col("target_bathrooms"),
        "sqft": F.col("target_sqft"), "property_type": F.col("property_type"),
        "year_built_max": F.col("year_built_max"), "year_built_min": F.col("year_built_min"),
        "u_id": F.col("user_id"),
    }
    return requests_ok.select(*[mapping[c].alias(c) for c in SEARCHES_COLUMNS])


def log_search_results(top: DataFrame) -> DataFrame:
    """Rows for the search_results log: (s_id, h_id, rank) with real listing ids."""
    return top.select(F.col("request_id").alias("s_id"), F.col("id").alias("h_id"),
                      F.col("rank").cast("int").alias("rank"))
