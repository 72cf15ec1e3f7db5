"""Tables with files that don't match, logs that only grow, and what a long session leaves on disk."""

from __future__ import annotations

import gc
import os
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from builders import CASE_LISTINGS, listings_df, request_body, requests_df
from homematch import schemas
from homematch.plans import accounts, search_queries
from homematch.session import shared_root
from homematch.sources import read_table, read_table_stream
from homematch.sources.tables import SchemaMismatch
from homematch.streaming import search_stream


def _add_file(rows, folder, table):
    rows.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


@pytest.mark.parametrize("table, column", [("listings", "price"), ("listings", "url"), ("listings", "sqft"),
                                           ("listings", "time_stamp"), ("account_events", "succeeded")])
def test_one_file_without_a_column_is_rejected(spark, small_tables, scratch_dir, table, column):
    rows = read_table(spark, small_tables, table).limit(50)
    for _ in range(2):
        _add_file(rows, scratch_dir, table)
    assert read_table(spark, scratch_dir, table).count() == 100
    _add_file(rows.drop(column), scratch_dir, table)
    with pytest.raises(SchemaMismatch, match=column):
        read_table(spark, scratch_dir, table)


def test_a_stream_fails_on_a_later_file_without_a_column(spark, small_tables, scratch_dir):
    rows = read_table(spark, small_tables, "clap_events").limit(20)

    def run():
        seen = read_table_stream(spark, scratch_dir, "clap_events").writeStream.foreachBatch(
            lambda batch, _: _add_file(batch, scratch_dir, "seen"))
        seen.option("checkpointLocation", f"{scratch_dir}/progress").trigger(availableNow=True).start().awaitTermination()

    for _ in range(2):
        _add_file(rows, scratch_dir, "clap_events")
    run()
    assert spark.read.parquet(f"{scratch_dir}/seen.parquet").schema == schemas.CLAP_EVENTS
    stream = read_table_stream(spark, scratch_dir, "clap_events")
    _add_file(rows.drop("body"), scratch_dir, "clap_events")
    writer = stream.writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/other")
    with pytest.raises(StreamingQueryException, match="lacks a declared column"):
        writer.trigger(availableNow=True).start().awaitTermination()


def _tables(spark, folder, bodies):
    _add_file(listings_df(spark, CASE_LISTINGS), folder, "listings")
    _add_file(requests_df(spark, bodies, user_id=7), folder, "search_requests")
    _add_file(spark.createDataFrame([], schemas.SEARCHES), folder, "searches")
    _add_file(spark.createDataFrame([], schemas.SEARCH_RESULTS), folder, "search_results")


def test_searches_are_appended_to_the_log_once(spark, scratch_dir):
    log = f"{scratch_dir}/log"
    _tables(spark, scratch_dir, [request_body(), request_body(price=(0, 1))])
    first = search_queries.log_searches(spark, scratch_dir, log).collect()
    assert [r.s_id for r in first] == [1]
    assert search_queries.log_search_results(spark, scratch_dir, log).count() == 4
    later = requests_df(spark, [request_body(), request_body(), request_body(dims=(2, 1, 900))], user_id=7)
    _add_file(later.where("request_id = 3"), scratch_dir, "search_requests")
    assert sorted(r.s_id for r in search_queries.log_searches(spark, scratch_dir, log).collect()) == [1, 3]
    assert search_queries.log_search_results(spark, scratch_dir, log).groupBy("s_id").count().count() == 2
    recent = search_queries.search_log.read_history(spark, scratch_dir, log)[0]
    assert {r.s_id for r in recent.collect()} == {1, 3}


def test_a_new_checkpoint_keeps_what_an_earlier_stream_answered(spark, scratch_dir):
    _tables(spark, scratch_dir, [request_body()])
    root = f"{scratch_dir}/answers"
    assert search_stream.stream_search_requests(spark, scratch_dir, root, f"{scratch_dir}/first").count() == 1
    later = requests_df(spark, [request_body()] * 2).where("request_id = 2")
    other = f"{scratch_dir}/other"
    os.makedirs(other)
    _add_file(listings_df(spark, CASE_LISTINGS), other, "listings")
    _add_file(later, other, "search_requests")
    answers = search_stream.stream_search_requests(spark, other, root, f"{scratch_dir}/second")
    assert {r.request_id for r in answers.collect()} == {1, 2}
    saved = [name for _, _, names in os.walk(f"{scratch_dir}/first/state") for name in names]
    assert any(name.endswith((".changelog", ".zip")) for name in saved)  # state is kept by RocksDB


def test_months_are_utc_and_a_stray_future_event_ends_none(spark, scratch_dir):
    users = spark.createDataFrame([(1, "anna@example.org", 1, None)], schemas.USERS)
    # Invented logins: the last is dated far ahead by mistake.
    stamps = ["2026-01-31 23:30:00", "2026-02-01 00:30:00", "2099-01-01 00:00:00"]
    events = spark.createDataFrame([(i, s) for i, s in enumerate(stamps)], "event_id bigint, at string").select(
        "event_id", F.col("at").cast("timestamp").alias("ts"), F.lit(1).cast("bigint").alias("user_id"),
        F.lit("login").alias("kind"), F.lit(None).cast("string").alias("email"), F.lit(True).alias("succeeded")
    ).checkpoint()
    claps = spark.createDataFrame([], schemas.CLAP_EVENTS)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        accounts.fold_months(users, events, claps, scratch_dir + "/users", date(2026, 2, 10))
        accounts.fold_months(users, events, claps, scratch_dir + "/users", date(2026, 3, 1))
        found = accounts.monthly_changes(users, scratch_dir + "/users").select("month", "login_count").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert sorted(map(tuple, found)) == [(date(2026, 1, 1), 2), (date(2026, 2, 1), 3)]


def test_checkpoints_of_finished_searches_are_cleaned(spark):
    root = shared_root(spark)
    stored = lambda: sum(name.startswith("part-") for _, _, names in os.walk(root) for name in names)

    def settled():
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(2)
        return stored()

    listings, requests = listings_df(spark, CASE_LISTINGS), requests_df(spark, [request_body()])
    before = settled()
    for _ in range(3):
        search_queries.SearchRun(requests, listings).recommendations.collect()
    assert stored() > 0
    assert any(settled() <= before for _ in range(10))
