"""History, clap and account queries over a folder of tables: (spark, tables_dir)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from homematch.operators import accounts as acc
from homematch.operators import engagement, history
from homematch.plans.accounts import fold_months, fold_users, monthly_changes, write_snapshot
from homematch.plans.search_log import read_history
from homematch.session import new_work_dir
from homematch.sources import read_table


# -- history ----------------------------------------------------------------
# ``log_dir`` names the output folder of a search job whose searches count, too.
def recent_searches(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Each signed-in user's ten most recent searches, newest first."""
    searches, _ = read_history(spark, tables_dir, log_dir)
    return history.recent_searches(searches)


def replay_searches(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Every signed-in user's logged searches replayed with current listing values."""
    searches, found = read_history(spark, tables_dir, log_dir)
    return history.replay_searches(history.owner_lookups(searches), found,
                                   read_table(spark, tables_dir, "listings"))


def recent_search_results(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """The listings of each user's ten most recent searches."""
    searches, found = read_history(spark, tables_dir, log_dir)
    return history.recent_search_results(searches, found, read_table(spark, tables_dir, "listings"))


# -- claps ------------------------------------------------------------------
def parse_claps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct clap post reduced to 0 or 1, with its validity."""
    return engagement.parse_claps(read_table(spark, tables_dir, "clap_events"))


def total_claps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site-wide clap total."""
    return engagement.total_claps(parse_claps(spark, tables_dir))


def user_claps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's clap counter after their posts."""
    return engagement.user_claps(read_table(spark, tables_dir, "users"),
                                 parse_claps(spark, tables_dir))


# -- accounts -----------------------------------------------------------------
def _account_inputs(spark: SparkSession, tables_dir: str):
    users = read_table(spark, tables_dir, "users")
    events = acc.distinct_events(read_table(spark, tables_dir, "account_events"))
    return users, events


def register_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decision on every registration."""
    users, events = _account_inputs(spark, tables_dir)
    return acc.register_users(users, events)


def login_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account's login count after its successful logins."""
    users, events = _account_inputs(spark, tables_dir)
    accounts = acc.all_accounts(users, acc.register_users(users, events))
    return acc.login_counts(accounts, events)


def apply_profile_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every users row's login name after its profile updates."""
    users, events = _account_inputs(spark, tables_dir)
    return acc.apply_profile_updates(users, events)


def resolve_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account each login attempt names, by exact login name."""
    users, events = _account_inputs(spark, tables_dir)
    return acc.resolve_users(users, events)


def account_event_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message every account event would return."""
    users, events = _account_inputs(spark, tables_dir)
    return acc.account_event_outcomes(events, acc.register_users(users, events))


def refresh_users(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Batch job: fold all events into a new users snapshot, written as a new version.

    The snapshot is written to ``output_path`` (a fresh folder under the
    session's shared root when not given) and read back from there.
    """
    snapshot = fold_users(read_table(spark, tables_dir, "users"),
                          read_table(spark, tables_dir, "account_events"),
                          read_table(spark, tables_dir, "clap_events"))
    path = output_path or new_work_dir(spark, "users-snapshot")
    write_snapshot(snapshot, path)
    return spark.read.parquet(path)


def monthly_users_snapshots(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Batch job: write a users snapshot for every new month of events, and list what each month changed.

    A month that has not ended is left for a later run into the same ``output_dir``;
    without one there is no later run, and every month is written.
    """
    root = output_dir or new_work_dir(spark, "users-months")
    users = read_table(spark, tables_dir, "users")
    fold_months(users, read_table(spark, tables_dir, "account_events"),
                read_table(spark, tables_dir, "clap_events"), root, None if output_dir else date.max)
    return monthly_changes(users, root)
