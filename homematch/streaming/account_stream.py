"""Streaming users snapshot from account events and clap posts.

Both event streams are unioned into one stream of typed events,
deduplicated by (source, event_id) in streaming state, and folded into a
single keyed aggregation in update mode:

* registrations are keyed by their exact login name and keep the first by
  (ts, event_id), which decides the winner whatever the arrival order;
* logins, profile updates and claps are keyed by user_id and keep their
  count, latest name by (ts, event_id), and clap sum, first clap and count.

No watermark is set, so late events take their place in order.  Each
micro-batch publishes the aggregate rows it changed and the accounts those
changes touch; the snapshot is the static starting users table folded with
the latest aggregate row per key.  Every ``COMPACT_EVERY`` batches that latest
state is written whole, so a fold reads one compacted copy and the batches
after it rather than the stream's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homematch.functions import json as J
from homematch.operators import engagement
from homematch.plans.accounts import SNAPSHOT_COLUMNS
from homematch.session import new_work_dir
from homematch.sources import read_table, read_table_stream
from homematch.streaming.runs import COMPACT_EVERY, publish_state, read_batches, start_stream, state_as_of, write_batch

_STATE_SCHEMA = ("key_kind string, key string, first_registration struct<ts: timestamp, "
                 "event_id: bigint, user_id: bigint>, logins bigint, latest_email string, "
                 "clap_sum bigint, first_clap bigint, clap_posts bigint")
_KEYS = ["key_kind", "key"]


def typed_events(account_events: DataFrame, clap_events: DataFrame) -> DataFrame:
    """Both event tables as one stream of (source, event_id, ts, user_id, kind, ...)."""
    accounts = account_events.select(
        F.lit("account").alias("source"), "event_id", "ts", "user_id", "kind", "email",
        "succeeded", F.lit(None).cast("int").alias("clap"), F.lit(None).cast("boolean")
        .alias("clap_valid"))
    value = J.field("_v", "$.claps")
    claps = clap_events.selectExpr(
        "event_id", "ts", "user_id", f"{J.parse('body')} AS _v").selectExpr(
        "'clap' AS source", "event_id", "ts", "user_id", "'clap' AS kind",
        "CAST(NULL AS STRING) AS email", "CAST(NULL AS BOOLEAN) AS succeeded",
        f"CAST({J.truthy(value)} AS INT) AS _truth",
        f"{J.is_object('_v')} AND {value} IS NOT NULL AS clap_valid").selectExpr(
        "source", "event_id", "ts", "user_id", "kind", "email", "succeeded",
        "CASE WHEN clap_valid THEN _truth END AS clap", "clap_valid")
    return accounts.unionByName(claps)


def _named(col: Column) -> Column:
    return col.isNotNull() & (col != F.lit(""))


def keyed_aggregates(events: DataFrame) -> DataFrame:
    """One aggregate row per registration name and per user id."""
    is_reg = F.col("kind") == F.lit("register")
    keyed = events.where(
        (is_reg & _named(F.col("email"))) | (~is_reg & F.col("user_id").isNotNull())
    ).select(
        "*",
        F.when(is_reg, F.lit("email")).otherwise(F.lit("user")).alias("key_kind"),
        F.when(is_reg, F.col("email")).otherwise(F.col("user_id").cast("string")).alias("key"))
    order = F.struct("ts", "event_id")
    is_update = (F.col("kind") == F.lit("update")) & _named(F.col("email"))
    is_clap = (F.col("kind") == F.lit("clap")) & F.coalesce(F.col("clap_valid"), F.lit(False))
    return keyed.groupBy("key_kind", "key").agg(
        F.min(F.when(is_reg, F.struct("ts", "event_id", "user_id"))).alias("first_registration"),
        F.count_if((F.col("kind") == F.lit("login"))
                   & F.coalesce(F.col("succeeded"), F.lit(False))).cast("bigint").alias("logins"),
        F.max_by(F.col("email"), F.when(is_update, order)).alias("latest_email"),
        F.sum(F.when(is_clap, F.col("clap"))).cast("bigint").alias("clap_sum"),
        F.min_by(F.col("clap"), F.when(is_clap, order)).cast("bigint").alias("first_clap"),
        F.count_if(is_clap).cast("bigint").alias("clap_posts"))


def snapshot_from_state(users: DataFrame, state: DataFrame) -> DataFrame:
    """Fold the latest aggregate per key into the starting users snapshot."""
    taken = users.where(F.col("email").isNotNull()).select("email").distinct().select(
        F.col("email").alias("key"), F.lit(True).alias("_taken"))
    names = state.where(F.col("key_kind") == F.lit("email")).join(taken, "key", "left")
    new_accounts = names.where(F.col("_taken").isNull()).select(
        F.col("first_registration.user_id").alias("user_id"), F.col("key").alias("email"),
        F.lit(1).cast("bigint").alias("login_count"), F.lit(None).cast("bigint").alias("claps"))
    accounts = users.select(*SNAPSHOT_COLUMNS).unionByName(new_accounts)
    per_user = state.where(F.col("key_kind") == F.lit("user")).select(
        F.col("key").cast("bigint").alias("user_id"), "logins", "latest_email", "clap_sum",
        "first_clap", "clap_posts")
    joined = accounts.join(per_user, "user_id", "left")
    return joined.select(
        "user_id",
        F.coalesce(F.col("latest_email"), F.col("email")).alias("email"),
        (F.col("login_count") + F.coalesce(F.col("logins"), F.lit(0))).cast("bigint")
        .alias("login_count"),
        engagement.counter_after_claps(F.col("claps"), F.col("clap_sum"), F.col("first_clap"),
                                       F.col("clap_posts")).cast("bigint").alias("claps"))


def account_state(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """The latest aggregate row per key after ``batch_id`` (all batches when None)."""
    return state_as_of(spark, root, "state", _STATE_SCHEMA, _KEYS, batch_id)


def _affected_users(changed: DataFrame, previous: DataFrame) -> DataFrame:
    """User ids whose snapshot row a batch's changed aggregates can alter.

    A changed user key touches that user.  A changed registration name
    touches its new winner and the winner it had before this batch (taken
    from ``previous``, the state as of the batch before), who may have lost
    the name to a late, earlier registration.
    """
    users = changed.where(F.col("key_kind") == F.lit("user")).select(
        F.col("key").cast("bigint").alias("user_id"))
    names = changed.where(F.col("key_kind") == F.lit("email"))
    before = previous.where(F.col("key_kind") == F.lit("email")).join(
        names.select("key"), "key", "left_semi")
    winners = names.unionByName(before, allowMissingColumns=True).select(
        F.col("first_registration.user_id").alias("user_id"))
    return users.unionByName(winners).distinct()


def changed_accounts(users: DataFrame, state: DataFrame, touched: DataFrame) -> DataFrame:
    """Snapshot rows of the touched users, and a ``removed`` row for any that lost its account."""
    current = snapshot_from_state(users, state).join(touched, "user_id", "left_semi")
    gone = touched.join(current.select("user_id"), "user_id", "left_anti")
    return current.select("*", F.lit(False).alias("removed")).unionByName(
        gone.select("user_id", F.lit(None).cast("string").alias("email"),
                    F.lit(None).cast("bigint").alias("login_count"),
                    F.lit(None).cast("bigint").alias("claps"), F.lit(True).alias("removed")))


def start_account_stream(spark: SparkSession, tables_dir: str, root: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True, compact_every: int = COMPACT_EVERY):
    """Start the account stream; publishes under ``<root>/state`` and ``<root>/accounts``."""
    users = read_table(spark, tables_dir, "users")
    events = typed_events(
        read_table_stream(spark, tables_dir, "account_events", max_files_per_trigger),
        read_table_stream(spark, tables_dir, "clap_events", max_files_per_trigger))
    aggregates = keyed_aggregates(events.dropDuplicates(["source", "event_id"]))

    def publish(batch: DataFrame, batch_id: int) -> None:
        previous = account_state(spark, root, batch_id - 1)
        publish_state(batch, root, "state", _STATE_SCHEMA, _KEYS, batch_id, compact_every)
        state = account_state(spark, root, batch_id)
        # The rows as written: each further use of ``batch`` would update the streaming state again.
        changed = read_batches(spark, f"{root}/state", _STATE_SCHEMA).where(F.col("batch") == batch_id).drop("batch")
        write_batch(changed_accounts(users, state, _affected_users(changed, previous)), f"{root}/accounts", batch_id)

    writer = aggregates.writeStream.outputMode("update").foreachBatch(publish)
    return start_stream(spark, writer, f"{root}/_checkpoint", available_now)


def current_snapshot(spark: SparkSession, users: DataFrame, root: str) -> DataFrame:
    """The users snapshot from the aggregates published so far."""
    return snapshot_from_state(users, account_state(spark, root))


def stream_account_events(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          max_files_per_trigger: int | None = None,
                          compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Run the account stream over what has arrived and return the snapshot."""
    root = output_dir or new_work_dir(spark, "account-stream")
    start_account_stream(spark, tables_dir, root, max_files_per_trigger,
                         compact_every=compact_every).awaitTermination()
    return current_snapshot(spark, read_table(spark, tables_dir, "users"), root)
