"""Listings summarised by location, type, price band and year, and merged again for each request.

A search needs statistics over all of its candidates: how many there are, the range of each
feature, how often each value occurs. Every price band that lies inside the
request's limits adds what the summary holds for it, however many listings that is. Only in
the bands that a limit cuts are listings read one by one. The price of a request so depends
on the number of bands and years it covers, not on the number of listings.

``keyed`` stands for the listings once for each location key, as ``keyed_listings`` gives them.
A price that is a whole multiple of the band's width is a band of its own, and the prices between
two multiples are another. So limits in round numbers cut no band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homematch.functions.hashing import seeded_u32
from homematch.operators.matching import (REQUEST_MATCH_COLUMNS, REQUEST_ROW_BYTES, location_and_year_fit,
                                          maybe_broadcast, price_band, spread_requests)
from homematch.schemas import FEATURES

CELL = ["type_label", "key_kind", "key_value", "l_state", "l_city", "price_group", "price_band", "year_built"]
# A request's candidates are counted off in this order.
PLACE = ["price_band", "year_built"]


def range_summary(keyed: DataFrame) -> DataFrame:
    """Count, and minimum and maximum of every feature, in each cell."""
    return keyed.groupBy(*CELL).agg(F.count("*").alias("n"), *_ranges(F.col, F.col))


def value_summary(keyed: DataFrame) -> DataFrame:
    """How often each value of every feature occurs in each cell."""
    return _values(keyed.withColumn("n", F.lit(1))).groupBy(*CELL, "feature", "value").agg(F.sum("n").alias("n"))


def _ranges(low, high) -> list[Column]:
    found = []
    for f in FEATURES:
        found += [F.min(low(f)).alias(f"{f}_min"), F.max(high(f)).alias(f"{f}_max")]
    return found


def _values(rows: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])
    return rows.select("*", F.explode(pairs).alias("_pair")).select("*", "_pair.*").drop("_pair", *FEATURES)


def merged_cells(requests: DataFrame, size: tuple[int, int], summary: DataFrame, single: DataFrame) -> DataFrame:
    """What ``summary`` holds inside each request's limits, and ``single`` listings where a limit cuts a band.

    ``single`` has the columns of ``summary`` for one listing each, and ``price``. Returns those
    columns after ``request_id``; a request has a row for each cell and each single listing.
    """
    limits = requests.select(*REQUEST_MATCH_COLUMNS, price_band(F.col("price_min")).alias("low_band"),
                             price_band(F.col("price_max")).alias("high_band"))
    inside = spread_requests(limits, size)
    whole = summary.join(inside, [*location_and_year_fit(summary, inside), summary.price_band > inside.low_band,
                                  summary.price_band < inside.high_band])
    cut_bands = F.array_distinct(F.filter(F.array("low_band", "high_band"), lambda band: band % 2 != 0))
    cut = spread_requests(limits.withColumn("cut_band", F.explode(cut_bands)), (2 * size[0], 2 * size[1]))
    parts = single.join(cut, [*location_and_year_fit(single, cut), single.price_band == cut.cut_band,
                              single.price > cut.price_min, single.price < cut.price_max])
    return whole.select(inside.request_id, *[summary[c] for c in summary.columns]).unionByName(
        parts.select(cut.request_id, *[single[c] for c in summary.columns]))


def feature_bounds(requests: DataFrame, size: tuple[int, int], summary: DataFrame, keyed: DataFrame) -> DataFrame:
    """Per request with candidates: their number ``n`` and the minimum and maximum of every feature."""
    ends = {f"{f}_{end}": F.col(f) for f in FEATURES for end in ("min", "max")}
    cells = merged_cells(requests, size, summary, keyed.withColumns({"n": F.lit(1).cast("long")} | ends))
    return cells.groupBy("request_id").agg(
        F.sum("n").alias("n"), *_ranges(lambda f: f"{f}_min", lambda f: f"{f}_max"))


def value_frequencies(requests: DataFrame, size: tuple[int, int], keyed: DataFrame) -> DataFrame:
    """Per request, feature and value: how many candidates hold it, and their share of all."""
    single = _values(keyed.withColumn("n", F.lit(1).cast("long")))
    counts = merged_cells(requests, size, value_summary(keyed), single).groupBy(
        "request_id", "feature", "value").agg(F.sum("n").alias("count"))
    everything = Window.partitionBy("request_id", "feature")
    return counts.withColumn("share", F.col("count") / F.sum("count").over(everything))


def drawn_values(requests: DataFrame, size: tuple[int, int], summary: DataFrame, keyed: DataFrame,
                 needed: dict[str, Column], seed: int) -> DataFrame:
    """(request_id, feature, value): a candidate's value for every feature that is ``needed``.

    A seeded hash picks one place among the request's candidates, in the order of price
    band, year and value, so each value is drawn as often as candidates hold it. The counts of
    the cells tell in which band and year the place lies. Only the listings there are then read and counted off.
    """
# A request's candidates are counted off in this order.
    cells = merged_cells(requests, size, summary.select(*CELL, "n"), keyed.withColumn("n", F.lit(1).cast("long")))
    counted = cells.groupBy("request_id", *PLACE).agg(F.sum("n").alias("n"))
    mine = Window.partitionBy("request_id")
    upto = mine.orderBy(*PLACE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = counted.withColumns({"_upto": F.sum("n").over(upto), "_all": F.sum("n").over(mine)})
    features = F.array_compact(F.array(*[F.when(need, F.lit(f)) for f, need in needed.items()]))
    wanted = requests.select(*REQUEST_MATCH_COLUMNS, F.explode(features).alias("feature"))
    pick = F.pmod(seeded_u32(seed, F.col("request_id"), F.col("feature")), F.col("_all"))
    chosen = counted.join(wanted, "request_id").withColumn("_pick", pick - F.col("_upto") + F.col("n")).where(
        (F.col("_pick") >= 0) & (F.col("_pick") < F.col("n"))).withColumnsRenamed(
        {"price_band": "drawn_band", "year_built": "drawn_year"})
    chosen = maybe_broadcast(chosen, len(FEATURES) * size[0], REQUEST_ROW_BYTES, len(FEATURES) * size[1])
    there = keyed.join(chosen.drop("price_group"), [
        *location_and_year_fit(keyed, chosen), keyed.price_band == chosen.drawn_band,
        keyed.year_built == chosen.drawn_year, keyed.price > chosen.price_min, keyed.price < chosen.price_max])
    value = F.coalesce(*[F.when(chosen.feature == f, keyed[f]) for f in FEATURES])
    order = Window.partitionBy("request_id", "feature").orderBy("value")
    return there.select(chosen.request_id, chosen.feature, chosen["_pick"], value.alias("value")).withColumn(
        "_place", F.row_number().over(order) - 1).where("_place = _pick").select("request_id", "feature", "value")
