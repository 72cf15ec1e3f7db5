"""Estimates of what homes cost, learned from the other listings.

A home's price is its area times what homes like it cost per square foot. That rate
is the mean over its city and property type, drawn towards the type's mean where a
city has few such homes, and that one towards the mean of all. Means are taken over
logarithms, so single extreme prices weigh little. Each listing's own price is taken
out of the sums again, so it never enters its own estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homematch.operators.matching import maybe_broadcast
from homematch.session import shared_root

LOWEST_PRICE = 1_000  # stored prices below are placeholders
SQFT_RANGE = (50, 100_000)  # areas outside are typing errors
PRIOR_HOMES = 5  # how many homes the wider group's mean counts for in a narrower one
CELL_BYTES = 128  # more than the numbers of one city and type take in a broadcast
_PLACE = ["_type", "_state", "_city"]
_KINDS = ["rate", "price"]  # logarithms of price per square foot, and of price


def _sums(rows: DataFrame, keys: list[str], level: str, source: str | None = None) -> DataFrame:
    """Number and sum of both logarithms per group, from listings or from a narrower ``source`` level."""
    found = []
    for kind in _KINDS:
        count = F.sum(f"{source}_{kind}_n") if source else F.count(f"_{kind}")
        total = F.sum(f"{source}_{kind}_sum" if source else f"_{kind}")
        found += [count.alias(f"{level}_{kind}_n"), F.coalesce(total, F.lit(0.0)).alias(f"{level}_{kind}_sum")]
    return rows.groupBy(*keys).agg(*found)


def _mean_of_others(kind: str) -> Column:
    """The mean logarithm over the other listings; null if none has one."""
    own_n = F.col(f"_{kind}").isNotNull().cast("int")
    own = F.coalesce(f"_{kind}", F.lit(0.0))
    n, total = F.col(f"all_{kind}_n") - own_n, F.col(f"all_{kind}_sum") - own
    mean = F.when(n > 0, total / n)
    for level in ("type", "city"):
        n, total = F.col(f"{level}_{kind}_n") - own_n, F.col(f"{level}_{kind}_sum") - own
        mean = (total + PRIOR_HOMES * mean) / (n + PRIOR_HOMES)
    return mean


def estimate_prices(listings: DataFrame) -> DataFrame:
    """Per listing: its price, what such a home costs, and the ratio of the two.

    Homes without a usable area get the mean price of their city and type. Types and
    places are compared in lower case without outer blanks; missing ones form a group
    of their own. The estimate is null only if no other listing has a price to learn from.
    """
    shared_root(listings.sparkSession)
    plain = [F.lower(F.trim(F.coalesce(c, F.lit("")))).alias(f"_{name}")
             for c, name in (("property_type", "type"), ("state", "state"), ("city", "city"))]
    homes = listings.select(
        "id", "price", *plain,
        F.when(F.col("sqft").between(*SQFT_RANGE), F.ln("sqft")).alias("_area"),
        F.when(F.col("price") >= LOWEST_PRICE, F.ln("price")).alias("_price"),
    ).withColumn("_rate", F.col("_price") - F.col("_area"))
    cities = _sums(homes, _PLACE, "city").checkpoint()
    types = _sums(cities, ["_type"], "type", "city")
    overall = _sums(cities, [], "all", "city").first().asDict()
    groups = cities.join(types, "_type").withColumns({name: F.lit(value) for name, value in overall.items()})
    rows, text = cities.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(F.concat(*_PLACE))), F.lit(0))).first()
    known = homes.join(maybe_broadcast(groups, rows, CELL_BYTES, text), _PLACE)
    estimate = F.exp(F.coalesce(_mean_of_others("rate") + F.col("_area"), _mean_of_others("price")))
    return known.select("id", "price", estimate.alias("estimated_price")).withColumn(
        "price_ratio", F.col("price") / F.col("estimated_price"))
