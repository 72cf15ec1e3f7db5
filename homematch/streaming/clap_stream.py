"""Streaming clap counters: per-user counters and the site-wide total.

Clap posts are deduplicated by event_id in streaming state, then folded
into keyed aggregates (sum, first clap by (ts, event_id), post count) in
update mode.  No watermark is set, so late posts still count and take their
place in (ts, event_id) order.  Every micro-batch publishes the aggregates
it changed; the current counters are the latest published row per user
applied to the starting users snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homematch.operators import engagement
from homematch.session import new_work_dir
from homematch.sources import read_table, read_table_stream
from homematch.streaming.runs import publish_state, read_batches, start_stream, state_as_of, write_batch

_USER_AGG_SCHEMA = ("user_id bigint, clap_sum bigint, first_clap bigint, clap_posts bigint, "
                    "claps bigint")
_TOTAL_SCHEMA = "total_claps bigint"


def start_user_claps_stream(spark: SparkSession, tables_dir: str, root: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True):
    """Start the per-user clap aggregation; publishes under ``<root>/counters``.

    Each micro-batch writes, for every user whose posts changed, the
    aggregates and the resulting counter (null for ids not in users).
    """
    users = read_table(spark, tables_dir, "users").select(
        "user_id", F.col("claps").alias("stored_claps"))
    stream = read_table_stream(spark, tables_dir, "clap_events", max_files_per_trigger)
    aggregates = engagement.clap_aggregates(engagement.parse_claps(stream))

    def publish(batch: DataFrame, batch_id: int) -> None:
        known = batch.join(users, "user_id", "left").select(
            "user_id", "clap_sum", "first_clap", "clap_posts",
            engagement.counter_after_claps(F.col("stored_claps"), F.col("clap_sum"),
                                           F.col("first_clap"), F.col("clap_posts"))
            .cast("bigint").alias("claps"))
        publish_state(known, root, "counters", _USER_AGG_SCHEMA, ["user_id"], batch_id)

    writer = aggregates.writeStream.outputMode("update").foreachBatch(publish)
    return start_stream(spark, writer, f"{root}/_checkpoint_counters", available_now)


def current_user_claps(spark: SparkSession, users: DataFrame, root: str) -> DataFrame:
    """(user_id, claps) for every users row, from the counters published so far."""
    published = state_as_of(spark, root, "counters", _USER_AGG_SCHEMA, ["user_id"]).drop("claps")
    return engagement.apply_claps(users.select("user_id", "claps"), published)


def stream_user_claps(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the clap stream over what has arrived and return every user's counter."""
    root = output_dir or new_work_dir(spark, "user-claps-stream")
    start_user_claps_stream(spark, tables_dir, root, max_files_per_trigger).awaitTermination()
    return current_user_claps(spark, read_table(spark, tables_dir, "users"), root)


def start_total_claps_stream(spark: SparkSession, tables_dir: str, root: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True):
    """Start the site-wide total; publishes under ``<root>/total``."""
    stream = read_table_stream(spark, tables_dir, "clap_events", max_files_per_trigger)
    parsed = engagement.parse_claps(stream)
    total = parsed.where(F.col("valid")).agg(F.sum("clap").cast("bigint").alias("total_claps"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{root}/total", batch_id)

    writer = total.writeStream.outputMode("update").foreachBatch(publish)
    return start_stream(spark, writer, f"{root}/_checkpoint_total", available_now)


def current_total_claps(spark: SparkSession, root: str) -> DataFrame:
    """One row: the latest published total, 0 before any valid post."""
    published = read_batches(spark, f"{root}/total", _TOTAL_SCHEMA)
    return published.agg(
        F.coalesce(F.max_by("total_claps", "batch"), F.lit(0)).cast("bigint").alias("total_claps"))


def stream_total_claps(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the total stream over what has arrived and return the total."""
    root = output_dir or new_work_dir(spark, "total-claps-stream")
    start_total_claps_stream(spark, tables_dir, root, max_files_per_trigger).awaitTermination()
    return current_total_claps(spark, root)
