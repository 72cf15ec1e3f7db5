"""Pair requests with the listings that pass all of their filters.

Optional location parts would make the join condition a disjunction
(``r.city IS NULL OR r.city = l.city``), which Spark can only run as a
nested-loop join.  Instead every request joins on exactly one location key,
its most specific part, and every listing offers up to three keys (zip, city,
state) through ``explode``.  The equi-join key is then (type label, key kind,
key value); price, year and the other location parts stay residual
predicates.  One key per request means each pair appears once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homematch.functions.lookup import PROPERTY_TYPE_LABELS
from homematch.operators.requests import NO_HOMES, normalized_city, normalized_state, normalized_zip
from homematch.schemas import FEATURES
from homematch.session import broadcast_limit_bytes
from homematch.sources.tables import spread_small_scan

# Prices group by this many dollars for joins; all from the last group on are one.
PRICE_GROUP = 100_000
LAST_PRICE_GROUP = 30

# Statistics are kept for each band of this many dollars.
PRICE_BAND = 10_000

# Fixed bytes per request row in the broadcast side of the candidate join
# (id, four bounds, row overhead); its text columns are measured, not assumed.
REQUEST_ROW_BYTES = 96

REQUEST_TEXT_COLUMNS = ["type_label", "key_kind", "key_value", "n_state", "n_city", "n_zip"]

REQUEST_MATCH_COLUMNS = [
    "request_id", "type_label", "key_kind", "key_value",
    "price_min", "price_max", "year_built_min", "year_built_max",
    "n_state", "n_city", "n_zip",
]


def searchable_listings(listings: DataFrame) -> DataFrame:
    """Listings that can match any request: filtered columns and all features set.

    A null price, year or type never passes a filter, and a null or NaN
    feature cannot be scaled, so such rows are dropped before the join.
    These predicates reach the Parquet scan.
    """
    cond = (F.col("price").isNotNull() & F.col("year_built").isNotNull()
            & F.col("property_type").isNotNull())
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f))
    return listings.where(cond)


def price_group(price: Column) -> Column:
    """Coarse price group, from 0 to LAST_PRICE_GROUP."""
    return F.greatest(F.lit(0), F.least(F.lit(LAST_PRICE_GROUP), F.floor(price / PRICE_GROUP))).cast("int")


def price_band(price: Column) -> Column:
    """Even for a whole multiple of PRICE_BAND, odd for the prices between two of them."""
    beyond = F.pmod(price, F.lit(PRICE_BAND))
    return (2 * F.floor((price - beyond) / PRICE_BAND) + (beyond > 0).cast("long")).cast("long")


def listing_keys(listings: DataFrame) -> DataFrame:
    """One row per (listing, location key kind) for each non-null part."""
    keys = F.array(
        F.struct(F.lit("zip").alias("key_kind"), F.col("zip").alias("key_value")),
        F.struct(F.lit("city").alias("key_kind"), F.col("city").alias("key_value")),
        F.struct(F.lit("state").alias("key_kind"), F.col("state").alias("key_value")),
    )
    exploded = listings.select(
        F.col("id"), F.col("property_type").alias("type_label"), "price", "year_built",
        F.col("state").alias("l_state"), F.col("city").alias("l_city"),
        F.col("zip").alias("l_zip"), *FEATURES, F.explode(keys).alias("_k"))
    return exploded.select("*", "_k.key_kind", "_k.key_value").drop("_k").where(
        F.col("key_value").isNotNull())


def fits_broadcast(spark, rows: int, row_bytes: int, extra_bytes: int = 0) -> bool:
    """Whether ``rows`` rows of ``row_bytes`` plus ``extra_bytes`` fit the broadcast limit."""
    limit = broadcast_limit_bytes(spark)
    return limit >= 0 and rows * row_bytes + extra_bytes <= limit


def maybe_broadcast(df: DataFrame, rows: int, row_bytes: int, extra_bytes: int = 0) -> DataFrame:
    """Hint a broadcast only when the measured size fits the session's limit.

    ``rows`` is counted, ``row_bytes`` bounds the fixed-width part of a row
    and ``extra_bytes`` is the measured size of its variable-width text.
    Beyond the limit the join is left to the planner: a shuffled sort-merge
    join, whose skewed partitions adaptive execution splits.
    """
    if fits_broadcast(df.sparkSession, rows, row_bytes, extra_bytes):
        return F.broadcast(df)
    return df


def request_side_size(searchable: DataFrame) -> tuple[int, int]:
    """(rows, text bytes) of the request side of the candidate join, in one job."""
    text = F.lit(0)
    for c in REQUEST_TEXT_COLUMNS:
        text = text + F.coalesce(F.octet_length(F.col(c)), F.lit(0))
    row = searchable.agg(F.count(F.lit(1)).alias("rows"),
                         F.coalesce(F.sum(text), F.lit(0)).alias("text")).first()
    return int(row["rows"]), int(row["text"])


def spread_requests(requests: DataFrame, size: tuple[int, int]) -> DataFrame:
    """The request side of a join with listings, whose measured ``size`` is (rows, text bytes).

    It is broadcast if it fits. Otherwise the price group joins the key, and a request is copied to
    each group that its price range touches, so that the listings of one large city
    spread over many tasks. Each listing lies in one group, so each pair still appears once.
    """
    open_ranges = requests.where("price_min < price_max AND year_built_min <= year_built_max")
    rows, text_bytes = size
    if fits_broadcast(requests.sparkSession, rows, REQUEST_ROW_BYTES, text_bytes):
        return F.broadcast(open_ranges)
    groups = F.sequence(price_group(F.col("price_min")), price_group(F.col("price_max")))
    return open_ranges.select("*", F.explode(groups).alias("price_group"))


def location_and_year_fit(rows: DataFrame, requests: DataFrame) -> list[Column]:
    """Join conditions for all filters but the price; ``requests`` are spread requests.

    A request's own location key stands for its most specific part. So a zip needs no condition of its own.
    """
    cond = [
        rows.type_label == requests.type_label,
        rows.key_kind == requests.key_kind,
        rows.key_value == requests.key_value,
        rows.year_built >= requests.year_built_min,
        rows.year_built <= requests.year_built_max,
        requests.n_state.isNull() | (rows.l_state == requests.n_state),
        requests.n_city.isNull() | (rows.l_city == requests.n_city),
    ]
    if "price_group" in requests.columns:
        cond.append(rows.price_group == requests.price_group)
    return cond


def keyed_listings(listings: DataFrame) -> DataFrame:
    """Searchable listings, narrow, once for each of their location keys, with their price group and band."""
    narrow = searchable_listings(listings).select(
        "id", "property_type", "price", "year_built", "state", "city", "zip", *FEATURES)
    # No request names a city together with a state key.
    return listing_keys(spread_small_scan(narrow)).withColumns({
        "price_group": price_group(F.col("price")), "price_band": price_band(F.col("price")),
        "l_city": F.when(F.col("key_kind") != "state", F.col("l_city"))})


def match_candidates(searchable: DataFrame, listings: DataFrame,
                     size: tuple[int, int] | None = None,
                     carried: list[str] | None = None,
                     listing_columns: list[str] | None = None, exact: bool = False) -> DataFrame:
    """(request_id, id, features) for every listing passing a request's filters.

    ``searchable`` holds prepared requests with a null validation error.
    ``size`` (rows, text bytes) of the request side, when known, decides
    how it is joined; it is measured here otherwise. ``carried`` and
    ``listing_columns`` name further columns of the request and the listing to keep.
    With ``exact``, only listings whose features all equal the request's carried targets.
    """
    carried, listing_columns = carried or [], listing_columns or []
    requests = spread_requests(searchable.select(*REQUEST_MATCH_COLUMNS, *carried),
                               size or request_side_size(searchable))
    rows = keyed_listings(listings)
    cond = [*location_and_year_fit(rows, requests), rows.price > requests.price_min, rows.price < requests.price_max]
    if exact:
        cond += [rows[f] == requests[f"target_{f}"] for f in FEATURES]
    return rows.join(requests, cond, "inner").select(
        requests.request_id, rows.id, *[rows[f] for f in [*FEATURES, *listing_columns]], *[requests[c] for c in carried])


def unmatched_requests(searchable: DataFrame, bounds: DataFrame) -> DataFrame:
    """Searchable requests with no candidate, with the no-homes message."""
    return (searchable.select("request_id")
            .join(bounds.select("request_id"), "request_id", "left_anti")
            .select("request_id", F.lit(NO_HOMES).alias("error")))


def hidden_listings(listings: DataFrame) -> DataFrame:
    """Listings that some or all searches miss because of how they are stored.

    ``bad_fields`` names the fields that keep a listing out of every search. A part of
    its location is missed when it is empty or not in the form that requests are
    brought to, so that no request can name it.
    """
    bad = {"price": F.col("price").isNull()}
    bad |= {f: F.col(f).isNull() | F.isnan(f) for f in FEATURES}
    bad |= {"year_built": F.col("year_built").isNull(),
            "property_type": ~F.coalesce(F.col("property_type").isin(*PROPERTY_TYPE_LABELS.values()), F.lit(False))}
    reachable = {"state": normalized_state, "city": normalized_city, "zip": normalized_zip}
    judged = listings.select(
        "id", F.array_compact(F.array(*[F.when(is_bad, F.lit(f)) for f, is_bad in bad.items()])).alias("bad_fields"),
        *[F.coalesce(form(F.col(part)) != F.col(part), F.lit(True)).alias(f"{part}_missed")
          for part, form in reachable.items()])
    never = (F.size("bad_fields") > 0) | (F.col("state_missed") & F.col("city_missed") & F.col("zip_missed"))
    return judged.withColumn("never_found", never).where("never_found OR state_missed OR city_missed OR zip_missed")
