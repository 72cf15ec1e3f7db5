"""What a search that found no homes would find with one of its filters lifted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homematch.functions.lookup import PROPERTY_TYPE_LABELS
from homematch.operators.matching import REQUEST_MATCH_COLUMNS, keyed_listings, match_candidates
from homematch.operators.summary import CELL, merged_cells

LOWEST, HIGHEST = -(1 << 31), (1 << 31) - 1
# The value each bound takes when it is lifted; every stored price and year lies between them.
BOUNDS = {"price_min": -(1 << 62), "price_max": 1 << 62, "year_built_min": LOWEST, "year_built_max": HIGHEST}
PARTS = {"state": "n_state", "city": "n_city", "zip": "n_zip"}
# A request becomes this many rows at most: one a bound, one a type and one a location part.
MOST_VARIANTS = len(BOUNDS) + len(PROPERTY_TYPE_LABELS) + len(PARTS)


def relaxed_requests(requests: DataFrame) -> DataFrame:
    """Each request once for every ``adjustment`` it allows, with that filter lifted.

    A location part can be lifted only if the request names another one. The search then joins on the
    most specific part that is left.
    """
    changes = [(bound, {bound: F.lit(value).cast(requests.schema[bound].dataType)}) for bound, value in BOUNDS.items()]
    changes += [("property_type", {"type_label": F.lit(label)}) for label in PROPERTY_TYPE_LABELS.values()]
    for part, column in PARTS.items():
        left = {kind: F.col(other) for kind, other in reversed(PARTS.items()) if kind != part}
        kind = F.coalesce(*[F.when(value.isNotNull(), F.lit(name)) for name, value in left.items()])
        named = F.col(column).isNotNull()
        changes.append((part, {column: F.lit(None).cast("string"), "key_value": F.coalesce(*left.values()),
                               "key_kind": F.when(named, kind)}))
    variants = [F.struct(F.lit(name).alias("adjustment"), *[
        changed.get(c, F.col(c)).alias(c) for c in REQUEST_MATCH_COLUMNS]) for name, changed in changes]
    return requests.select(F.explode(F.array(*variants)).alias("v")).select("v.*").where("key_kind IS NOT NULL")


def suggest_adjustments(unmatched: DataFrame, size: tuple[int, int], listings: DataFrame,
                        summarized: bool = False) -> DataFrame:
    """Per request and adjustment that alone finds homes: how many, and the ``nearest`` value of a lifted bound.

    ``unmatched`` are prepared requests without candidates, and ``size`` bounds their rows and text bytes.
    If ``summarized``, the homes are counted in a summary of the listings instead of one by one.
    """
    relaxed, size = relaxed_requests(unmatched), (MOST_VARIANTS * size[0], MOST_VARIANTS * size[1])
    one = {"n": F.lit(1).cast("long"), "lowest": F.col("price"), "highest": F.col("price")}
    if summarized:
        keyed = keyed_listings(listings)
        cells = keyed.groupBy(*CELL).agg(
            F.count("*").alias("n"), F.min("price").alias("lowest"), F.max("price").alias("highest"))
        variants = relaxed.withColumn("request_id", F.struct("request_id", "adjustment"))
        found = merged_cells(variants, size, cells, keyed.withColumns(one)).select(
            "request_id.*", "year_built", *one)
    else:
        found = match_candidates(relaxed, listings, size, carried=["adjustment"],
                                 listing_columns=["price", "year_built"]).withColumns(one)
    nearest = F.coalesce(*[F.when(F.col("adjustment") == bound, best) for bound, best in {
        "price_min": F.max("highest"), "price_max": F.min("lowest"),
        "year_built_min": F.max("year_built"), "year_built_max": F.min("year_built")}.items()])
    return found.groupBy("request_id", "adjustment").agg(
        F.sum("n").alias("homes"), nearest.cast("long").alias("nearest"))
