"""Listing filters with literal bounds, as a single request applies them.

With literal arguments Catalyst pushes these predicates into the Parquet
scan, so row groups outside the bounds are skipped.  The batch search in
``matching`` applies the same rules with the bounds held in a request table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homematch.functions.lookup import PROPERTY_TYPE_LABELS
from homematch.operators.requests import normalized_city, normalized_state, normalized_zip


def filter_price(listings: DataFrame, lo: int, hi: int) -> DataFrame:
    """Listings with ``lo < price < hi``: both ends exclusive; null never passes."""
    return listings.where((F.col("price") > F.lit(lo)) & (F.col("price") < F.lit(hi)))


def filter_property_type(listings: DataFrame, code: int) -> DataFrame:
    """Listings whose label equals exactly the one ``code`` names (1 to 6).

    Case and blanks count; a code outside 1 to 6 selects nothing.
    """
    label = PROPERTY_TYPE_LABELS.get(code)
    if label is None:
        return listings.where(F.lit(False))
    return listings.where(F.col("property_type") == F.lit(label))


def filter_year_built(listings: DataFrame, lo: int, hi: int) -> DataFrame:
    """Listings with ``lo <= year_built <= hi``: both ends inclusive."""
    return listings.where(F.col("year_built").between(F.lit(lo), F.lit(hi)))


def normalize_location_args(spark, state, city, zip_code) -> tuple:
    """Normalise typed location parts exactly as request rows are normalised."""
    row = spark.range(1).select(
        normalized_state(F.lit(state).cast("string")).alias("s"),
        normalized_city(F.lit(city).cast("string")).alias("c"),
        normalized_zip(F.lit(zip_code).cast("string")).alias("z"),
    ).first()
    return row["s"], row["c"], row["z"]


def filter_location(listings: DataFrame, state: str | None, city: str | None,
                    zip_code: str | None) -> DataFrame:
    """Listings equal to every supplied (already normalised) location part.

    A null part imposes nothing; stored values are compared exactly.
    """
    cond = F.lit(True)
    for column, value in (("state", state), ("city", city), ("zip", zip_code)):
        if value is not None:
            cond = cond & (F.col(column) == F.lit(value))
    return listings.where(cond)
