"""Statistics over the candidates of very many searches, without pairing each with its candidates.

Listings with one type, location key and price group share a shelf. A request is copied to the few shelves
that its limits touch, and a shelf answers all of its requests from tables over its prices and years.
So the work grows with listings plus requests, not with their product.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homematch.functions.hashing import seeded_u32
from homematch.operators.matching import PRICE_BAND, price_group
from homematch.schemas import FEATURES

LIMITS = ["price_min", "price_max", "year_built_min", "year_built_max"]
RANGES = [f"{f}_{end}" for f in FEATURES for end in ("min", "max")]
SHELF = ["type_label", "key_kind", "key_value", "price_group"]
# The hash of a missing name: a request that names no state or city takes homes in all of them.
ANY = 42
# Listings in a block of shelves, each up to three times; a large shelf makes a larger block.
BLOCK_LISTINGS = 100_000


def shelved_listings(keyed: DataFrame) -> DataFrame:
    """``keyed_listings`` as numbers alone: hashes stand for the names, so that little is shuffled."""
    return keyed.select(F.xxhash64(*SHELF).alias("shelf"), F.xxhash64("l_state").alias("state"),
                        F.xxhash64("l_city").alias("city"), "price", "year_built", *FEATURES)


def shelved_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Each request once for every price group it touches, with its limits and ``columns``."""
    groups = F.sequence(price_group(F.col("price_min")), price_group(F.col("price_max")))
    return requests.where("price_min < price_max AND year_built_min <= year_built_max").withColumn(
        "price_group", F.explode(groups)).select(
        F.xxhash64(*SHELF).alias("shelf"), F.xxhash64("n_state").alias("state"), F.xxhash64("n_city").alias("city"),
        "price_group", "request_id", *LIMITS, *columns)


def answered(requests: DataFrame, keyed: DataFrame, listings: int,
             answer: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """What ``answer`` gives for the requests of each shelf that name the same state and city, and the homes there.

    There are many small shelves, so a task gets whole blocks of them. ``listings`` is the number of all listings.
    """
    def search(asked: pd.DataFrame, homes: pd.DataFrame) -> pd.DataFrame:
        homes = homes.sort_values("shelf")
        shelf, found = homes["shelf"].to_numpy(), []
        for (own, state, city), some in asked.groupby(["shelf", "state", "city"]) if len(asked) and len(homes) else ():
            there = homes.iloc[np.searchsorted(shelf, own): np.searchsorted(shelf, own, "right")]
            for column, name in (("state", state), ("city", city)):
                there = there if name == ANY else there[there[column] == name]
            if len(there):
                found.append(answer(some, there))
        found = [rows for rows in found if len(rows)]
        return pd.concat(found) if found else pd.DataFrame(columns=[c.split()[0] for c in schema.split(", ")])

    block = F.pmod("shelf", F.lit(1 + listings // BLOCK_LISTINGS)).alias("block")
    return requests.groupBy(block).cogroup(shelved_listings(keyed).groupBy(block)).applyInPandas(search, schema)


def _steps(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The steps between the limits: that of each value, and the first and the end of each range ``low`` <= x < ``high``.

    Values outside all ranges have step -1.
    """
    known = np.unique(values)
    low, high, values = (np.searchsorted(known, x) for x in (low, high, values))
    cuts = np.unique(np.concatenate([low, high]))
    step = np.searchsorted(cuts, values, "right") - 1
    return np.where(step < len(cuts) - 1, step, -1), np.searchsorted(cuts, low), np.searchsorted(cuts, high)


def lowest(table: np.ndarray, top: np.ndarray, bottom: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The minimum of ``table[top:bottom, left:right]`` for each range; none is empty.

    The table is widened to the minimum of 2, 4, 8... rows and columns, and four such blocks cover a range.
    """
    found = np.empty((len(top), table.shape[2]))
    tall, wide = (np.frexp(n)[1] - 1 for n in (bottom - top, right - left))
    for i in range(tall.max() + 1):
        blocks = table
        for j in range(wide.max() + 1):
            at = np.flatnonzero((tall == i) & (wide == j))
            if len(at):
                rows, columns = (top[at], bottom[at] - (1 << i)), (left[at], right[at] - (1 << j))
                found[at] = np.minimum.reduce([blocks[r, c] for r in rows for c in columns])
            blocks = np.minimum(blocks[:, :-(1 << j)], blocks[:, 1 << j:])
        table = np.minimum(table[:-(1 << i)], table[1 << i:])
    return found


def measured(asked: pd.DataFrame, homes: pd.DataFrame) -> pd.DataFrame:
    """Per request with candidates among ``homes``: their number and the minimum and maximum of every feature."""
    price, top, bottom = _steps(homes["price"].to_numpy(), asked["price_min"].to_numpy() + 1, asked["price_max"].to_numpy())
    year, left, right = _steps(homes["year_built"].to_numpy(), asked["year_built_min"].to_numpy(),
                               asked["year_built_max"].to_numpy().astype(np.int64) + 1)
    shape = max(bottom.max(), 1), max(right.max(), 1)
    inside = np.flatnonzero((price >= 0) & (year >= 0))
    cell = price[inside] * shape[1] + year[inside]
    counts = np.zeros((shape[0] + 1, shape[1] + 1), np.int64)
    counts[1:, 1:] = np.bincount(cell, minlength=shape[0] * shape[1]).reshape(shape).cumsum(0).cumsum(1)
    n = counts[bottom, right] - counts[top, right] - counts[bottom, left] + counts[top, left]
    some = np.flatnonzero((n > 0) & (top < bottom) & (left < right))
    if not len(some):
        return pd.DataFrame(columns=["request_id", "price_group", "n", *RANGES])
    order = np.argsort(cell, kind="stable")
    full, first = np.unique(cell[order], return_index=True)
    values = homes[FEATURES].to_numpy()[inside[order]]
    table = np.full((shape[0] * shape[1], 2 * len(FEATURES)), np.inf)
    table[full] = np.minimum.reduceat(np.hstack([values, -values]), first)
    ends = lowest(table.reshape(*shape, -1), top[some], bottom[some], left[some], right[some])
    found = {"request_id": asked["request_id"].to_numpy()[some], "price_group": asked["price_group"].to_numpy()[some],
             "n": n[some]}
    for k, f in enumerate(FEATURES):
        found |= {f"{f}_min": ends[:, k], f"{f}_max": -ends[:, k + len(FEATURES)]}
    return pd.DataFrame(found)


def shelf_ranges(requests: DataFrame, keyed: DataFrame, listings: int) -> DataFrame:
    """Per request and price group with candidates: their number ``n`` and the ends of every feature."""
    return answered(shelved_requests(requests), keyed, listings, measured,
                    "request_id bigint, price_group int, n bigint, " + ", ".join(f"{c} double" for c in RANGES))


def feature_bounds(ranges: DataFrame) -> DataFrame:
    """Per request with candidates: their number ``n`` and the minimum and maximum of every feature."""
    return ranges.groupBy("request_id").agg(
        F.sum("n").alias("n"), *[(F.min if c.endswith("_min") else F.max)(c).alias(c) for c in RANGES])


def picked(asked: pd.DataFrame, homes: pd.DataFrame, feature: str) -> np.ndarray:
    """For each request the value at place ``pick`` among its candidates, in the order of price band, year and value."""
    price, year, value = (homes[c].to_numpy() for c in ("price", "year_built", feature))
    band = 2 * (price // PRICE_BAND) + (price % PRICE_BAND > 0)
    order = np.lexsort((value, year, band))
    price, value = price[order], value[order]
    bands, band = np.unique(band[order], return_inverse=True)
    years, year = np.unique(year[order], return_inverse=True)
    place = band * (len(years) + 1) + year
    found = np.empty(len(asked))
    for k, r in enumerate(asked.itertuples(index=False)):
        low, high = (2 * (x // PRICE_BAND) + (x % PRICE_BAND > 0) for x in (r.price_min, r.price_max))
        # A limit that is a whole multiple of the band's width is no price of a candidate.
        touched = np.arange(np.searchsorted(bands, low + (low % 2 == 0)), np.searchsorted(bands, high + high % 2))
        start, end = (np.searchsorted(place, touched * (len(years) + 1) + np.searchsorted(years, y))
                      for y in (r.year_built_min, r.year_built_max + 1))
        cut = {i: start[i] + np.flatnonzero((price[start[i]: end[i]] > r.price_min) & (price[start[i]: end[i]] < r.price_max))
               for i in np.flatnonzero(np.isin(bands[touched], [low, high]))}
        held = end - start
        for i, homes_left in cut.items():
            held[i] = len(homes_left)
        upto = np.cumsum(held)
        i = np.searchsorted(upto, r.pick, "right")
        at = r.pick - upto[i] + held[i]
        found[k] = value[cut[i][at] if i in cut else start[i] + at]
    return found


def drawn_values(requests: DataFrame, ranges: DataFrame, keyed: DataFrame, listings: int,
                 needed: dict[str, Column], seed: int) -> DataFrame:
    """(request_id, feature, value): a candidate's value for every feature that is ``needed``.

    A seeded hash picks one place among the request's candidates, in the order of price band, year and value,
    as ``scoring.draw_values`` does. ``ranges`` tell on which shelf the place lies.
    """
    mine = Window.partitionBy("request_id")
    upto = mine.orderBy("price_group").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    features = F.array_compact(F.array(*[F.when(need, F.lit(f)) for f, need in needed.items()]))
    counted = ranges.groupBy("request_id", "price_group").agg(F.sum("n").alias("n")).withColumns(
        {"_upto": F.sum("n").over(upto), "_all": F.sum("n").over(mine)})
    asked = shelved_requests(requests.withColumn("features", features), "features").join(
        counted, ["request_id", "price_group"]).withColumn("feature", F.explode("features"))
    pick = F.pmod(seeded_u32(seed, F.col("request_id"), F.col("feature")), F.col("_all")) - F.col("_upto") + F.col("n")
    asked = asked.withColumn("pick", pick).where("pick >= 0 AND pick < n").drop(
        "features", "price_group", "n", "_upto", "_all")

    def answer(asked: pd.DataFrame, homes: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([pd.DataFrame({"request_id": same["request_id"], "feature": f, "value": picked(same, homes, f)})
                          for f, same in asked.groupby("feature")])

    return answered(asked, keyed, listings, answer, "request_id bigint, feature string, value double")
