"""Accounts: registrations, logins and profile updates folded into users.

Every decision that depends on event order uses (ts, event_id), never
arrival order, so late events take their proper place.  Decisions are
aggregates keyed by login name or user id (``min`` of a struct, ``max_by``,
``count_if``), combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USERNAME_REQUIRED = "Username is required."
USER_EXISTS = "User already exists."
INCORRECT_USERNAME = "Incorrect username."
INCORRECT_PASSWORD = "Incorrect password."

NEW_ACCOUNT_LOGIN_COUNT = 1


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id; redeliveries are identical copies."""
    return events.dropDuplicates(["event_id"])


def _order_key():
    return F.struct("ts", "event_id")


def register_users(users: DataFrame, events: DataFrame) -> DataFrame:
    """(event_id, user_id, email, error) per registration.

    The first registration by (ts, event_id) for an exact login name wins
    unless a users row already has that name; later ones, and names already
    taken, get ``User already exists.``; a null or empty name gets
    ``Username is required.``.
    """
    regs = events.where(F.col("kind") == F.lit("register")).select(
        "event_id", "ts", "user_id", "email")
    named = regs.where(F.col("email").isNotNull() & (F.col("email") != F.lit("")))
    first = named.groupBy("email").agg(F.min(_order_key()).alias("_first"))
    taken = users.where(F.col("email").isNotNull()).select("email").distinct().select(
        "email", F.lit(True).alias("_taken"))
    decided = regs.join(first, "email", "left").join(taken, "email", "left")
    blank = F.col("email").isNull() | (F.col("email") == F.lit(""))
    error = (F.when(blank, F.lit(USERNAME_REQUIRED))
             .when(F.coalesce(F.col("_taken"), F.lit(False)), F.lit(USER_EXISTS))
             .when(_order_key() == F.col("_first"), F.lit(None).cast("string"))
             .otherwise(F.lit(USER_EXISTS)))
    return decided.select("event_id", "user_id", "email", error.alias("error"))


def accepted_accounts(registrations: DataFrame) -> DataFrame:
    """New accounts from accepted registrations: their id and login name."""
    return registrations.where(F.col("error").isNull()).select("user_id", "email")


def login_totals(events: DataFrame) -> DataFrame:
    """Per user_id, the number of successful logins."""
    return (events.where((F.col("kind") == F.lit("login")) & F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count_if(F.coalesce(F.col("succeeded"), F.lit(False))).alias("_logins")))


def login_counts(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """(user_id, login_count): stored count (1 for new accounts) plus good logins."""
    joined = accounts.select("user_id", "login_count").join(login_totals(events), "user_id", "left")
    return joined.select("user_id", (F.col("login_count") + F.coalesce(F.col("_logins"), F.lit(0)))
                         .cast("bigint").alias("login_count"))


def latest_emails(events: DataFrame) -> DataFrame:
    """Per user_id, the latest non-null, non-empty new login name by (ts, event_id)."""
    return (events.where((F.col("kind") == F.lit("update")) & F.col("user_id").isNotNull()
                         & F.col("email").isNotNull() & (F.col("email") != F.lit("")))
            .groupBy("user_id")
            .agg(F.max_by("email", _order_key()).alias("_new_email")))


def apply_profile_updates(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """(user_id, email) after profile updates; no update keeps the stored name."""
    joined = accounts.select("user_id", "email").join(latest_emails(events), "user_id", "left")
    return joined.select("user_id", F.coalesce(F.col("_new_email"), F.col("email")).alias("email"))


def resolve_users(users: DataFrame, events: DataFrame) -> DataFrame:
    """(event_id, email, resolved_user_id) per login, by exact login name.

    When several users rows share a name, the smallest user_id is taken, so
    each login resolves to at most one account.
    """
    logins = events.where(F.col("kind") == F.lit("login")).select("event_id", "email")
    by_name = (users.where(F.col("email").isNotNull()).groupBy("email")
               .agg(F.min("user_id").alias("resolved_user_id")))
    return logins.join(by_name, "email", "left").select("event_id", "email", "resolved_user_id")


def account_event_outcomes(events: DataFrame, registrations: DataFrame) -> DataFrame:
    """(event_id, kind, error): the message each account event would return."""
    joined = events.select("event_id", "kind", "user_id", "succeeded").join(
        registrations.select("event_id", F.col("error").alias("_reg_error")), "event_id", "left")
    error = (F.when(F.col("kind") == F.lit("register"), F.col("_reg_error"))
             .when((F.col("kind") == F.lit("login")) & F.col("user_id").isNull(),
                   F.lit(INCORRECT_USERNAME))
             .when((F.col("kind") == F.lit("login"))
                   & ~F.coalesce(F.col("succeeded"), F.lit(False)), F.lit(INCORRECT_PASSWORD)))
    return joined.select("event_id", "kind", error.alias("error"))


def all_accounts(users: DataFrame, registrations: DataFrame) -> DataFrame:
    """Stored users plus accounts from accepted registrations, as users rows."""
    new = accepted_accounts(registrations).select(
        "user_id", "email", F.lit(NEW_ACCOUNT_LOGIN_COUNT).cast("bigint").alias("login_count"),
        F.lit(None).cast("bigint").alias("claps"))
    return users.select("user_id", "email", "login_count", "claps").unionByName(new)


def oldest_accounts(users: DataFrame, registrations: DataFrame, events: DataFrame) -> DataFrame:
    """``all_accounts`` with one row per user_id, the oldest account's, and none without an id."""
    stored = users.select("user_id", F.struct(
        F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("bigint").alias("event_id"),
        "email", "login_count", "claps").alias("account"))
    new = registrations.where(F.col("error").isNull()).join(events.select("event_id", "ts"), "event_id").select(
        "user_id", F.struct("ts", "event_id", "email",
                            F.lit(NEW_ACCOUNT_LOGIN_COUNT).cast("bigint").alias("login_count"),
                            F.lit(None).cast("bigint").alias("claps")).alias("account"))
    # A stored account has no registration time, and null sorts before any time.
    return (stored.union(new).where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min("account").alias("account"))
            .select("user_id", "account.email", "account.login_count", "account.claps"))
