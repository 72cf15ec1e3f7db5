"""Claps: parse posts to 0 or 1, the site-wide total and per-user counters.

The per-user rule is order dependent: a null counter becomes 1 on the first
post whatever its value, and later posts add theirs.  That is
``1 + sum - first`` with the first post by (ts, event_id), so it needs only
ordinary aggregates (``sum``, ``min_by``, ``count``), which Spark combines
map-side and which also run as streaming state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homematch.functions import json as J


def parse_claps(raw: DataFrame, json_col: str = "body") -> DataFrame:
    """(event_id, ts, user_id, valid, clap) per distinct post.

    A post is valid when its body is a JSON object with a ``claps`` key; its
    clap is the Python truthiness of that value as 0 or 1, and null when the
    post is invalid.
    """
    parsed = raw.selectExpr("event_id", "ts", "user_id", f"{J.parse(J.quoted(json_col))} AS _v")
    value = J.field("_v", "$.claps")
    out = parsed.selectExpr(
        "event_id", "ts", "user_id", f"{J.is_object('_v')} AND {value} IS NOT NULL AS valid",
        f"CAST({J.truthy(value)} AS INT) AS _truth").selectExpr(
        "event_id", "ts", "user_id", "valid", "CASE WHEN valid THEN _truth END AS clap")
    return out.dropDuplicates(["event_id"])


def total_claps(parsed: DataFrame) -> DataFrame:
    """One row: the sum of every valid post's clap, 0 when there is none."""
    return parsed.where(F.col("valid")).agg(
        F.coalesce(F.sum("clap"), F.lit(0)).cast("bigint").alias("total_claps"))


def clap_aggregates(parsed: DataFrame) -> DataFrame:
    """Per signed-in user: clap sum, first clap by (ts, event_id) and post count."""
    return (parsed.where(F.col("valid") & F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.sum("clap").cast("bigint").alias("clap_sum"),
                 F.min_by("clap", F.struct("ts", "event_id")).cast("bigint").alias("first_clap"),
                 F.count(F.lit(1)).alias("clap_posts")))


def counter_after_claps(stored: Column, clap_sum: Column, first_clap: Column,
                        posts: Column) -> Column:
    """The counter after the posts: stored + sum, or 1 + sum - first from null."""
    return (F.when(F.coalesce(posts, F.lit(0)) == F.lit(0), stored)
            .when(stored.isNotNull(), stored + clap_sum)
            .otherwise(F.lit(1) + clap_sum - first_clap))


def apply_claps(accounts: DataFrame, aggregates: DataFrame) -> DataFrame:
    """``accounts`` with ``claps`` advanced by each user's clap aggregates.

    Posts of users not in ``accounts`` change nothing.
    """
    joined = accounts.join(aggregates, "user_id", "left")
    claps = counter_after_claps(F.col("claps"), F.col("clap_sum"), F.col("first_clap"),
                                F.col("clap_posts"))
    cols = [claps.cast("bigint").alias("claps") if c == "claps" else F.col(c)
            for c in accounts.columns]
    return joined.select(*cols)


def user_claps(users: DataFrame, parsed: DataFrame) -> DataFrame:
    """(user_id, claps) for every users row after its clap posts."""
    return apply_claps(users.select("user_id", "claps"), clap_aggregates(parsed))
