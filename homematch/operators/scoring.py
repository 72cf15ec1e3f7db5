"""Per-request feature statistics, lucky-mode draws, scaling and distance.

Every statistic is over one request's own candidates, so one listing scales
differently for different requests and nothing can be precomputed per
listing.  Bounds and value counts are plain ``groupBy`` aggregates: Spark
combines them map-side, so a request with a huge candidate set costs one
partial row per task, not one task holding all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homematch.functions.hashing import seeded_u32
from homematch.operators.requests import INVALID_REQUEST, LUCKY_MODE, NO_HOMES
from homematch.schemas import FEATURES


def feature_bounds(candidates: DataFrame) -> DataFrame:
    """Per request: candidate count ``n`` and min / max of every feature."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for f in FEATURES:
        aggs += [F.min(f).alias(f"{f}_min"), F.max(f).alias(f"{f}_max")]
    return candidates.groupBy("request_id").agg(*aggs)


def value_counts(candidates: DataFrame, needed: dict[str, Column] | None = None,
                 place: list[str] | None = None) -> DataFrame:
    """Count of candidates holding each distinct value, per request and feature.

    With ``needed``, only features for which ``needed[f]`` holds. ``place`` names columns
    of the candidates by which the counts are kept apart.
    """
    place = place or []
    entries = F.array_compact(F.array(*[
        F.when(needed[f] if needed else F.lit(True), F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")))
        for f in FEATURES]))
    rows = candidates.select("request_id", *place, F.explode(entries).alias("_f"))
    return rows.groupBy("request_id", "_f.feature", *place, "_f.value").agg(F.count(F.lit(1)).alias("count"))


def value_frequencies(candidates: DataFrame) -> DataFrame:
    """Per request, feature and distinct value: ``count`` and its ``share`` of the candidates.

    The window sees a request's distinct values of one feature, never its candidates.
    """
    everything = Window.partitionBy("request_id", "feature")
    return value_counts(candidates).withColumn("share", F.col("count") / F.sum("count").over(everything))


def needs_draw(feature: str) -> Column:
    """A lucky request leaves this dimension to chance: it is 0 or null."""
    return ((F.col("submission_type") == F.lit(LUCKY_MODE))
            & (F.col(feature).isNull() | (F.col(feature) == F.lit(0.0))))


def draw_values(counts: DataFrame, seed: int) -> DataFrame:
    """One frequency-weighted draw per (request_id, feature) of ``counts``.

    A request's candidates are counted off by price band, year and value, and the draw is the
    value at place ``h mod n``, with ``h`` a seeded hash of (seed, request, feature) and ``n``
    their number. Each value is drawn with probability ``count / n`` and the result does not
    depend on partitioning or on other requests. Both windows run over counts, never over the
    candidates themselves, and share one shuffle.
    """
    group = Window.partitionBy("request_id", "feature")
    running = group.orderBy("price_band", "year_built", "value").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        "*",
        F.sum("count").over(running).alias("_cum"),
        F.sum("count").over(group).alias("_n"))
    u = F.pmod(seeded_u32(seed, F.col("request_id"), F.col("feature")), F.col("_n"))
    return (ranked.where((F.col("_cum") - F.col("count") <= u) & (u < F.col("_cum")))
            .select("request_id", "feature", "value"))


def pivot_draws(draws: DataFrame) -> DataFrame:
    """One row per request with ``draw_<feature>`` columns (null when not drawn)."""
    return draws.groupBy("request_id").agg(
        *[F.max(F.when(F.col("feature") == F.lit(f), F.col("value"))).alias(f"draw_{f}")
          for f in FEATURES])


def request_errors(requests: DataFrame, bounds: DataFrame) -> DataFrame:
    """The final error per request, in the order a search meets them.

    ``requests`` are prepared requests with their validation ``error``;
    ``bounds`` has one row per request with candidates.
    """
    joined = requests.join(bounds.select("request_id", "n"), "request_id", "left")
    not_lucky = ~F.coalesce(F.col("submission_type") == F.lit(LUCKY_MODE), F.lit(False))
    missing_dim = F.col("bedrooms").isNull() | F.col("bathrooms").isNull() | F.col("sqft").isNull()
    error = (F.when(F.col("error").isNotNull(), F.col("error"))
             .when(F.col("n").isNull(), F.lit(NO_HOMES))
             .when(not_lucky & missing_dim, F.lit(INVALID_REQUEST)))
    return joined.select("*", error.alias("final_error")).drop("error").withColumnRenamed(
        "final_error", "error")


def with_targets(scoring: DataFrame) -> DataFrame:
    """Add ``target_<feature>``: the request's value, or its draw where drawn."""
    return scoring.select("*", *[
        F.when(needs_draw(f), F.col(f"draw_{f}")).otherwise(F.col(f)).alias(f"target_{f}")
        for f in FEATURES])


def with_ranges(bounds: DataFrame) -> DataFrame:
    """Add ``<feature>_range``: max minus min, or 1 when that is 0."""
    return bounds.select("*", *[
        F.when(F.col(f"{f}_max") - F.col(f"{f}_min") == F.lit(0.0), F.lit(1.0))
        .otherwise(F.col(f"{f}_max") - F.col(f"{f}_min")).alias(f"{f}_range")
        for f in FEATURES])


def scaled(feature: str, value: Column) -> Column:
    return (value - F.col(f"{feature}_min")) / F.col(f"{feature}_range")


def scale_features(candidates: DataFrame, ranges: DataFrame) -> DataFrame:
    """``(x - min) / range`` per candidate, with its own request's bounds."""
    joined = candidates.join(ranges, "request_id")
    return joined.select("request_id", "id", *[
        scaled(f, F.col(f)).alias(f"{f}_scaled") for f in FEATURES])


def distance_expr() -> Column:
    """``sqrt(sum w_f * ((x_f - q_f) / range_f)^2)``, summed in feature order.

    The difference is divided by the range before squaring, and the square
    is a product, so that another engine computing the same formula gets
    bit-identical distances and therefore identical ranks.
    """
    total = None
    for f in FEATURES:
        d = (F.col(f) - F.col(f"target_{f}")) / F.col(f"{f}_range")
        term = F.col(f"w_{f}").cast("double") * (d * d)
        total = term if total is None else total + term
    return F.sqrt(total)
