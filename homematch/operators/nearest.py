"""The nearest homes of very many searches, without pairing each with all of its candidates.

Listings are dealt into pieces of bounded size by type, place and price, and each request is copied to
the pieces that it can find homes in. Within a piece the homes lie in order of bedrooms, bathrooms and
area. The homes around the request's own targets give a distance that no home of the result exceeds, and
only homes that can be within it are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homematch.functions.hashing import scrambled_pairs
from homematch.operators import ranking
from homematch.operators.matching import keyed_listings, maybe_broadcast, price_group
from homematch.schemas import FEATURES
from homematch.session import checkpointed

# Homes in a piece, more or less, and requests that share one copy of the pieces.
PIECE_HOMES = 100_000
BLOCK_REQUESTS = 5_000_000
PIECE_ROW_BYTES = 160

PLACE = ["type_label", "key_kind", "key_value", "l_state", "l_city"]
PIECE = ["piece", "slice", "block"]
LIMITS = ["price_min", "price_max", "year_built_min", "year_built_max"]
SCALES = [f"{part}{f}{end}" for part, end in (("target_", ""), ("w_", ""), ("", "_range")) for f in FEATURES]

# The first look at a piece: homes on either side of the wanted area, in so many of the nearest room counts.
FIRST_ROOMS, FIRST_HOMES = 8, 100


def listing_pieces(rows: DataFrame) -> DataFrame:
    """The pieces of every place: the price groups of each, and in how many ``slices`` its homes are dealt."""
    groups = rows.groupBy(*PLACE, "price_group").agg(F.count("*").alias("n"))
    cheaper = Window.partitionBy(*PLACE).orderBy("price_group").rowsBetween(Window.unboundedPreceding, -1)
    part = F.floor(F.coalesce(F.sum("n").over(cheaper), F.lit(0)) / PIECE_HOMES)
    return groups.withColumn("part", part).groupBy(*PLACE, "part").agg(
        F.min("price_group").alias("from_group"), F.max("price_group").alias("to_group"),
        F.ceil(F.sum("n") / PIECE_HOMES).alias("slices")).withColumn("piece", F.monotonically_increasing_id())


class Homes:
    """The homes of one piece, in order of bedrooms, bathrooms and area."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values(FEATURES, kind="stable")
        self.id, self.price, self.year = (rows[c].to_numpy() for c in ("id", "price", "year_built"))
        self.features = [rows[f].to_numpy() for f in FEATURES]
        bedrooms, bathrooms, sqft = self.features
        new = np.r_[True, (np.diff(bedrooms) != 0) | (np.diff(bathrooms) != 0)]
        self.start = np.flatnonzero(new)
        self.end = np.r_[self.start[1:], len(rows)]
        self.rooms = bedrooms[self.start], bathrooms[self.start]
        # One sorted number for rooms and area together finds an area among homes of any rooms.
        self.areas = np.unique(sqft)
        self.place = (np.cumsum(new) - 1) * (len(self.areas) + 1) + np.searchsorted(self.areas, sqft)

    def before(self, rooms: np.ndarray, sqft: np.ndarray | float, side: str = "left") -> np.ndarray:
        """For each of ``rooms``, the place of its first home of at least (``right``: above) ``sqft``."""
        return np.searchsorted(self.place, rooms * (len(self.areas) + 1) + np.searchsorted(self.areas, sqft, side))

    def scored(self, request, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The candidates from each ``start`` up to its ``end``, and their distances."""
        held = np.maximum(end - start, 0)
        at = np.repeat(start - np.cumsum(held) + held, held) + np.arange(held.sum())
        price, year = self.price[at], self.year[at]
        at = at[(price > request.price_min) & (price < request.price_max)
                & (year >= request.year_built_min) & (year <= request.year_built_max)]
        return at, np.sqrt(sum(_terms(request, [x[at] for x in self.features])))

    def nearest(self, request, k: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest candidates, as ranking all of them gives."""
        at, distance = self.scored(request, *self.within(request, k))
        if len(at) > k:
            near = distance <= np.partition(distance, k - 1)[k - 1]
            at, distance = at[near], distance[near]
        ids = self.id[at]
        first = np.lexsort((ids, scrambled_pairs(seed, request.request_id, ids), distance))[:k]
        return ids[first], distance[first]

    def within(self, request, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the homes lie that can be among the ``k`` nearest: from each start up to its end."""
        by_rooms = sum(_terms(request, self.rooms))
        rooms = np.argsort(by_rooms, kind="stable")[:FIRST_ROOMS]
        middle = self.before(rooms, request.target_sqft)
        _, found = self.scored(request, np.maximum(middle - FIRST_HOMES, self.start[rooms]),
                               np.minimum(middle + FIRST_HOMES, self.end[rooms]))
        if len(found) < k:
            return self.start, self.end
        # A little more than the distance found, so that rounding loses no home.
        most = np.partition(found, k - 1)[k - 1] ** 2 * (1 + 1e-9)
        rooms = np.flatnonzero(by_rooms <= most)
        if not request.w_sqft:
            return self.start[rooms], self.end[rooms]
        reach = np.sqrt((most - by_rooms[rooms]) / request.w_sqft) * request.sqft_range * (1 + 1e-9)
        reach += 1e-9 * abs(request.target_sqft)
        return self.before(rooms, request.target_sqft - reach), self.before(rooms, request.target_sqft + reach, "right")


def _terms(request, values: list[np.ndarray]) -> Iterator[np.ndarray]:
    """What each feature adds to the squared distance, computed as ``scoring.distance_expr`` does."""
    for f, x in zip(FEATURES, values):
        d = (x - getattr(request, f"target_{f}")) / getattr(request, f"{f}_range")
        yield getattr(request, f"w_{f}") * (d * d)


def scored_in(requests: DataFrame, rows: DataFrame, k: int, seed: int) -> DataFrame:
    """(request_id, id, distance): the ``k`` nearest candidates of each request in each of its pieces."""
    def search(asked: pd.DataFrame, homes: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(homes):
            piece = Homes(homes)
            for request in asked.itertuples(index=False):
                ids, distance = piece.nearest(request, k, seed)
                found.append((np.full(len(ids), request.request_id), ids, distance))
        columns = [np.concatenate(c) for c in zip(*found)] or [[], [], []]
        return pd.DataFrame(dict(zip(["request_id", "id", "distance"], columns)))

    return requests.groupBy(*PIECE).cogroup(rows.groupBy(*PIECE)).applyInPandas(
        search, "request_id bigint, id bigint, distance double")


def nearest_homes(requests: DataFrame, size: int, listings: DataFrame, k: int, seed: int) -> DataFrame:
    """The ``k`` nearest candidates of each request, with ``distance`` and ``rank``, as ranking all of them gives.

    ``requests``, at most ``size`` of them, have their filters, targets, weights and ranges.
    """
    rows = keyed_listings(listings)
    pieces = checkpointed(listing_pieces(rows).withColumnsRenamed({c: f"at_{c}" for c in PLACE}))
    pieces = maybe_broadcast(pieces, pieces.count(), PIECE_ROW_BYTES)
    blocks = 1 + size // BLOCK_REQUESTS
    dealt = rows.join(pieces, [*[F.col(c).eqNullSafe(F.col(f"at_{c}")) for c in PLACE],
                               F.col("price_group").between(F.col("from_group"), F.col("to_group"))]).select(
        "piece", F.pmod(F.xxhash64("id"), "slices").alias("slice"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "price", "year_built", *FEATURES)
    asked = requests.where("price_min < price_max AND year_built_min <= year_built_max").join(pieces, [
        *[F.col(c) == F.col(f"at_{c}") for c in ("type_label", "key_kind", "key_value")],
        F.col("n_state").isNull() | (F.col("at_l_state") == F.col("n_state")),
        F.col("n_city").isNull() | (F.col("at_l_city") == F.col("n_city")),
        price_group(F.col("price_min")) <= F.col("to_group"), price_group(F.col("price_max")) >= F.col("from_group"),
    ]).select(F.col("piece").alias("piece"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("slice"),
              F.pmod("request_id", F.lit(blocks)).cast("int").alias("block"), "request_id", *LIMITS, *SCALES)
    return ranking.top_k(scored_in(asked, dealt, k, seed), k, seed)
