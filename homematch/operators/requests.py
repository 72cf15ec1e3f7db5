"""Search requests: parse raw bodies, normalise locations, validate, weigh.

A raw request is one delivery of a JSON body.  Redeliveries repeat the row
exactly, so every operator here works on one row per ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homematch.functions import json as J
from homematch.functions.lookup import PROPERTY_TYPE_LABELS, property_type_label
from homematch.functions.text import blank_to_null, title_case
from homematch.schemas import FEATURES
from homematch.sources.tables import spread_small_scan

INVALID_REQUEST = "Invalid request."
NO_LOCATION = "No location parameters found."
NO_HOMES = "No homes found. Please adjust your search parameters."

# submission_type codes: lucky mode draws missing preferences, normal mode
# ignores a preference left at 0.
LUCKY_MODE = 1
NORMAL_MODE = 2

# Every key a well-formed body must hold: output column, JSON path, type test
# and Spark type of the parsed value.
REQUEST_FIELDS = [
    ("submission_type", "$.submission_type", J.is_integral, "int"),
    ("property_type", "$.property_type", J.is_integral, "int"),
    ("price_min", "$.price.min", J.is_integral, "bigint"),
    ("price_max", "$.price.max", J.is_integral, "bigint"),
    ("year_built_min", "$.year_built.min", J.is_integral, "int"),
    ("year_built_max", "$.year_built.max", J.is_integral, "int"),
    ("state", "$.location.state", J.is_string, "string"),
    ("city", "$.location.city", J.is_string, "string"),
    ("zip", "$.location.zip", J.is_string, "string"),
    ("bedrooms", "$.dimensions.bedrooms", J.is_number, "double"),
    ("bathrooms", "$.dimensions.bathrooms", J.is_number, "double"),
    ("sqft", "$.dimensions.sqft", J.is_number, "double"),
]

PARSED_COLUMNS = ["request_id", "user_id", "ts", "well_formed"] + [f[0] for f in REQUEST_FIELDS]


def parse_requests(raw: DataFrame, json_col: str = "body") -> DataFrame:
    """Typed request fields from raw request rows, one row per ``request_id``.

    A body is well formed when it is a JSON object holding every key of
    ``REQUEST_FIELDS`` with a JSON null or a value of the key's type; extra
    keys are ignored.  Anything else (a missing key, ``"2"`` for a number,
    truncated text, a non-object) gives ``well_formed = false`` and nulls.
    """
    parsed = spread_small_scan(raw).selectExpr(
        "request_id", "user_id", "ts", f"{J.parse(J.quoted(json_col))} AS _v")
    checks = [J.present_and_typed(J.field("_v", path), test) for _, path, test, _ in REQUEST_FIELDS]
    well_formed = " AND ".join([J.is_object("_v")] + checks)
    typed = parsed.selectExpr("request_id", "user_id", "ts", "_v", f"{well_formed} AS well_formed")
    out = typed.selectExpr(
        "request_id", "user_id", "ts", "well_formed",
        *[f"CASE WHEN well_formed THEN try_variant_get(_v, '{path}', '{dtype}') END AS {name}"
          for name, path, _, dtype in REQUEST_FIELDS])
    # Redeliveries are identical rows, so any one of them stands for the id.
    return out.dropDuplicates(["request_id"])


def normalized_state(state: Column) -> Column:
    return F.upper(blank_to_null(state))


def normalized_city(city: Column) -> Column:
    return title_case(blank_to_null(city))


def normalized_zip(zip_code: Column) -> Column:
    return blank_to_null(zip_code)


def normalize_locations(requests: DataFrame) -> DataFrame:
    """Add ``n_state``, ``n_city``, ``n_zip``: the location in stored form.

    A null or exactly empty part becomes null.  State is upper-cased, city is
    title-cased as Python does, zip is unchanged; nothing is trimmed, because
    stored listings are never trimmed either.
    """
    return requests.select(
        "*",
        normalized_state(F.col("state")).alias("n_state"),
        normalized_city(F.col("city")).alias("n_city"),
        normalized_zip(F.col("zip")).alias("n_zip"),
    )


def _blank(col: Column) -> Column:
    return col.isNull() | (col == F.lit(""))


def validation_error(requests: DataFrame) -> Column:
    """The first error found before any listing is read, or null."""
    no_location = _blank(F.col("state")) & _blank(F.col("city")) & _blank(F.col("zip"))
    bad_code = ~F.coalesce(F.col("property_type").isin(*PROPERTY_TYPE_LABELS), F.lit(False))
    missing_bound = (F.col("price_min").isNull() | F.col("price_max").isNull()
                     | F.col("year_built_min").isNull() | F.col("year_built_max").isNull())
    return (F.when(~F.col("well_formed"), F.lit(INVALID_REQUEST))
            .when(no_location, F.lit(NO_LOCATION))
            .when(bad_code | missing_bound, F.lit(INVALID_REQUEST)))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add the ``error`` column of the checks made before matching."""
    return requests.withColumn("error", validation_error(requests))


def weight(feature: str) -> Column:
    """0 for a feature a normal-mode request leaves at 0, else 1."""
    zero_in_normal = (F.col("submission_type") == F.lit(NORMAL_MODE)) & (F.col(feature) == F.lit(0.0))
    return F.when(F.coalesce(zero_in_normal, F.lit(False)), 0).otherwise(1)


def preference_weights(requests: DataFrame) -> DataFrame:
    """Add ``w_bedrooms``, ``w_bathrooms``, ``w_sqft`` (integers 0 or 1)."""
    return requests.select("*", *[weight(f).alias(f"w_{f}") for f in FEATURES])


def prepare_requests(raw: DataFrame, json_col: str = "body") -> DataFrame:
    """Parse, normalise, validate and weigh raw requests in one projection chain."""
    return prepare_parsed(parse_requests(raw, json_col))


def prepare_parsed(parsed: DataFrame) -> DataFrame:
    """Normalise, validate and weigh parsed requests.

    Adds the listing label the type code names (``type_label``), and the one
    location key the request joins on: its most specific non-null part,
    zip before city before state.
    """
    prepared = preference_weights(validate_requests(normalize_locations(parsed)))
    key_kind = (F.when(F.col("n_zip").isNotNull(), F.lit("zip"))
                .when(F.col("n_city").isNotNull(), F.lit("city"))
                .when(F.col("n_state").isNotNull(), F.lit("state")))
    key_value = F.coalesce(F.col("n_zip"), F.col("n_city"), F.col("n_state"))
    return prepared.select(
        "*",
        property_type_label(F.col("property_type")).alias("type_label"),
        key_kind.alias("key_kind"), key_value.alias("key_value"))


def prepare_logged_searches(searches: DataFrame) -> DataFrame:
    """Logged searches as prepared requests that run with exactly the values stored.

    Each keeps the weights of its mode. Its mode is then left null, so that nothing is
    drawn for a dimension stored as 0. A NaN dimension cannot be searched for.
    """
    parsed = searches.select(F.col("s_id").alias("request_id"), F.col("u_id").alias("user_id"),
                             F.col("time_stamp").alias("ts"), F.lit(True).alias("well_formed"),
                             *[name for name, *_ in REQUEST_FIELDS])
    nan = F.lit(False)
    for f in FEATURES:
        nan = nan | F.coalesce(F.isnan(f), F.lit(False))
    return prepare_parsed(parsed).withColumns({
        "submission_type": F.lit(None).cast("int"),
        "error": F.coalesce(F.col("error"), F.when(nan, F.lit(INVALID_REQUEST)))})
