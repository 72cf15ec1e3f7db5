"""Ordering candidates: seeded tie breaking, full ranks and top-k.

Top-k uses ``row_number() <= k`` over a window per request, which Spark
plans with a partial ``WindowGroupLimit`` before the shuffle: each task keeps
at most k rows per request, so even a request matching a third of all
listings ships only k rows per task.

Full ranks (every candidate numbered) cannot be cut early.  A plain window
per request would put a huge request in one task, so ``rank_within`` range-
partitions on (group, order) instead: a big group spreads over many
partitions, each numbers its rows locally, and a small per-(group,
partition) count table supplies the offsets.  The positioned rows are
checkpointed to the shared checkpoint folder, so the counts and the rows
read one and the same partition layout.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homematch.functions.hashing import seeded_scramble
from homematch.operators.matching import maybe_broadcast
from homematch.session import shared_root

# Bytes per row of the (group, partition) offset table.
_OFFSET_ROW_BYTES = 40


def tie_key(seed: int) -> Column:
    """Seeded pseudo-random number per (request, listing), for breaking ties."""
    return seeded_scramble(seed, F.col("request_id"), F.col("id"))


def rank_within(df: DataFrame, group: str, order: list[str], out: str,
                group_rows: int | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the exact 0-based position of each row within its group.

    ``order`` must be unique within a group.  ``group_rows`` (the number of
    groups, when known) decides whether the small offset table is broadcast.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning first samples its input, then reads it again; keep
    # the input for those two passes only, so its upstream runs once.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (kept.repartitionByRange(parts, F.col(group), *[F.col(c) for c in order])
              .sortWithinPartitions(group, *order))
    # Within a range partition the rows of a group are contiguous and
    # sorted, so a row's position in the partition minus the group's first
    # position is its local rank.
    shared_root(spark)
    positioned = ranged.select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos")).checkpoint(eager=True)
    kept.unpersist()
    spans = positioned.groupBy(group, "_part").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.select(
        group, "_part", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if group_rows is not None:
        offsets = maybe_broadcast(offsets, group_rows + parts, _OFFSET_ROW_BYTES)
    joined = positioned.join(offsets, [group, "_part"])
    return joined.select(
        *[c for c in df.columns],
        (F.col("_offset") + F.col("_pos") - F.col("_first")).alias(out))


def shuffle_candidates(candidates: DataFrame, seed: int,
                       group_rows: int | None = None) -> DataFrame:
    """(request_id, id, tie_order): a seeded permutation 0..n-1 per request."""
    keyed = candidates.select("request_id", "id", tie_key(seed).alias("_tie"))
    ranked = rank_within(keyed, "request_id", ["_tie", "id"], "tie_order", group_rows)
    return ranked.select("request_id", "id", "tie_order")


def rank_neighbors(scored: DataFrame, seed: int,
                   group_rows: int | None = None) -> DataFrame:
    """(request_id, rank, id, distance) for every candidate, by ascending distance."""
    keyed = scored.select("request_id", "id", "distance", tie_key(seed).alias("_tie"))
    ranked = rank_within(keyed, "request_id", ["distance", "_tie", "id"], "_rank", group_rows)
    return ranked.select("request_id", F.col("_rank").cast("int").alias("rank"), "id", "distance")


def top_k(scored: DataFrame, k: int, seed: int) -> DataFrame:
    """The first ``min(k, n)`` candidates per request by (distance, tie key).

    Keeps every column of ``scored`` and adds a 0-based ``rank``.
    """
    order = Window.partitionBy("request_id").orderBy("distance", "_tie", "id")
    with_rn = scored.select("*", tie_key(seed).alias("_tie")).select(
        "*", F.row_number().over(order).alias("_rn"))
    kept = with_rn.where(F.col("_rn") <= F.lit(k))
    return kept.select("*", (F.col("_rn") - 1).cast("int").alias("rank")).drop("_rn", "_tie")
