"""The users snapshot fold: registrations, logins, profile updates and claps."""

from __future__ import annotations

from calendar import timegm
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homematch.operators import accounts as acc
from homematch.operators import engagement
from homematch.streaming.runs import read_committed, write_attempt

SNAPSHOT_COLUMNS = ["user_id", "email", "login_count", "claps"]


def fold_users(users: DataFrame, account_events: DataFrame, clap_events: DataFrame) -> DataFrame:
    """The new users snapshot after all events, one row per account.

    New accounts from accepted registrations start with login_count 1 and
    null claps; then every account gets its latest profile email, its
    successful logins and its claps.  All three event summaries are keyed by
    user_id, so the accounts side is shuffled once and joined to each.
    """
    events = acc.distinct_events(account_events)
    return _fold_events(acc.all_accounts(users, acc.register_users(users, events)), events, clap_events)


def _fold_events(accounts: DataFrame, events: DataFrame, clap_events: DataFrame) -> DataFrame:
    joined = (accounts
              .join(acc.latest_emails(events), "user_id", "left")
              .join(acc.login_totals(events), "user_id", "left")
              .join(engagement.clap_aggregates(engagement.parse_claps(clap_events)),
                    "user_id", "left"))
    return joined.select(
        "user_id",
        F.coalesce(F.col("_new_email"), F.col("email")).alias("email"),
        (F.col("login_count") + F.coalesce(F.col("_logins"), F.lit(0))).cast("bigint")
        .alias("login_count"),
        engagement.counter_after_claps(F.col("claps"), F.col("clap_sum"), F.col("first_clap"),
                                       F.col("clap_posts")).cast("bigint").alias("claps"))


def write_snapshot(snapshot: DataFrame, output_path: str) -> None:
    """Write a snapshot as a new table version at ``output_path``.

    The path must not exist yet: earlier versions are never touched or
    replaced.  The same inputs always produce the same rows, so a rerun into
    a new version path writes the same snapshot.
    """
    snapshot.select(*SNAPSHOT_COLUMNS).write.mode("errorifexists").parquet(output_path)


SNAPSHOT_SCHEMA = "user_id bigint, email string, login_count bigint, claps bigint"


def read_months(spark: SparkSession, root: str) -> DataFrame:
    """All complete monthly snapshots under ``root``, with their ``month``."""
    return read_committed(spark, root, f"{SNAPSHOT_SCHEMA}, month date").select(
        F.col("month").cast("date").alias("month"), *SNAPSHOT_COLUMNS)


def utc_month(ts: str) -> Column:
    """First day of the UTC month in which ``ts`` lies, whatever the session's time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int")), "month")


def _month(events: DataFrame, month: date) -> DataFrame:
    """Events of one UTC month; the bounds are instants, which reach the scan."""
    following = (month.replace(day=28) + timedelta(days=4)).replace(day=1)
    start, end = (F.timestamp_seconds(F.lit(timegm(day.timetuple()))) for day in (month, following))
    return events.where((F.col("ts") >= start) & (F.col("ts") < end))


def fold_months(users: DataFrame, account_events: DataFrame, clap_events: DataFrame, root: str,
                today: date | None = None) -> None:
    """Write one users snapshot under ``root`` for each ended month of events after its latest one.

    A month has ended if ``today`` (by default the current UTC date) lies in a later one.
    Until then it waits for a later run, which finds all of its events.

    Every snapshot starts from the one before it, the first from ``users``. A month
    is complete once its write is committed, and is never applied or written again.
    Months are those of UTC.
    """
    spark = users.sparkSession
    latest = read_months(spark, root).agg(F.max("month")).first()[0]
    months = account_events.select("ts").union(clap_events.select("ts")).select(
        utc_month("ts").alias("month")).distinct()
    found = sorted(month for (month,) in months.where(F.col("month").isNotNull()).collect())
    current = (today or datetime.now(timezone.utc).date()).replace(day=1)
    for month in found:
        if (latest and month <= latest) or month >= current:
            continue
        before = users if latest is None else read_months(spark, root).where(F.col("month") == F.lit(latest))
        events = acc.distinct_events(_month(account_events, month))
        accounts = acc.oldest_accounts(before, acc.register_users(before, events), events)
        write_attempt(_fold_events(accounts, events, _month(clap_events, month)), root, "month", str(month))
        latest = month


def monthly_changes(users: DataFrame, root: str) -> DataFrame:
    """Per month, the accounts that are new in its snapshot or differ there from the one before."""
    start = users.select(F.lit(None).cast("date").alias("month"), *SNAPSHOT_COLUMNS)
    values = F.struct(*SNAPSHOT_COLUMNS[1:])
    earlier = F.lag(values).over(Window.partitionBy("user_id").orderBy("month"))
    compared = start.unionByName(read_months(users.sparkSession, root)).withColumn("_before", earlier)
    return compared.where(F.col("month").isNotNull() & ~values.eqNullSafe(F.col("_before"))).select(
        "month", *SNAPSHOT_COLUMNS)
