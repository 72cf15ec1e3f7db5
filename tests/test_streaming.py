"""Streams over several micro-batches, with a restart, equal the batch jobs."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from compare import rows_of
from homematch.plans import account_queries
from homematch.streaming import account_stream, clap_stream
from homematch.streaming.runs import latest_per_key, read_batches


def _chunked_tables(src: str, dst: str, streamed: list[str], chunks: int) -> dict[str, list]:
    """Copy static tables; split streamed ones into row-ordered pieces.

    Each piece repeats one row of the previous piece (a redelivery) and the
    last piece carries the table's earliest row again, so copies cross
    micro-batch boundaries and late rows arrive after newer ones.
    """
    os.makedirs(dst, exist_ok=True)
    pieces = {}
    for name in ("listings", "users"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    for name in streamed:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        step = -(-table.num_rows // chunks)
        parts = [table.slice(i * step, step) for i in range(chunks)]
        for i in range(1, chunks):
            parts[i] = pa.concat_tables([parts[i], parts[i - 1].slice(0, 1)])
        parts[-1] = pa.concat_tables([parts[-1], table.slice(0, 1)])
        os.makedirs(os.path.join(dst, f"{name}.parquet"), exist_ok=True)
        pieces[name] = parts
    return pieces


def _land(dst: str, name: str, part: pa.Table, index: int) -> None:
    path = os.path.join(dst, f"{name}.parquet", f"part-{index:04d}.parquet")
    pq.write_table(part, path)
    os.utime(path, (1_700_000_000 + index, 1_700_000_000 + index))


def _same(a, b, columns):
    assert rows_of(a.toPandas(), columns) == rows_of(b.toPandas(), columns)


def test_clap_streams_restart_equal_batch(spark, small_tables, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    pieces = _chunked_tables(small_tables, tables, ["clap_events"], 3)
    counters, total = os.path.join(scratch_dir, "counters"), os.path.join(scratch_dir, "total")
    _land(tables, "clap_events", pieces["clap_events"][0], 0)
    clap_stream.stream_user_claps(spark, tables, counters, max_files_per_trigger=1)
    clap_stream.stream_total_claps(spark, tables, total, max_files_per_trigger=1)
    for i in (1, 2):
        _land(tables, "clap_events", pieces["clap_events"][i], i)
    users = clap_stream.stream_user_claps(spark, tables, counters, max_files_per_trigger=1)
    summed = clap_stream.stream_total_claps(spark, tables, total, max_files_per_trigger=1)
    expected = account_queries.user_claps(spark, tables)
    _same(users, expected, ["user_id", "claps"])
    _same(summed, account_queries.total_claps(spark, tables), ["total_claps"])

    # The last published counter of every known user is its final counter.
    published = latest_per_key(read_batches(spark, os.path.join(counters, "counters"),
                                            "user_id bigint, claps bigint"), ["user_id"]).select("user_id", "claps")
    _same(published.join(expected.select("user_id"), "user_id", "left_semi"),
          expected.join(published.select("user_id"), "user_id", "left_semi"),
          ["user_id", "claps"])


def test_account_stream_restart_equals_refresh(spark, small_tables, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    pieces = _chunked_tables(small_tables, tables, ["account_events", "clap_events"], 5)
    root = os.path.join(scratch_dir, "accounts")
    for name in ("account_events", "clap_events"):
        _land(tables, name, pieces[name][0], 0)
    account_stream.stream_account_events(spark, tables, root, max_files_per_trigger=1,
                                         compact_every=2)
    for i in range(1, 5):
        for name in ("account_events", "clap_events"):
            _land(tables, name, pieces[name][i], i)
    snapshot = account_stream.stream_account_events(spark, tables, root, max_files_per_trigger=1,
                                                    compact_every=2)
    refreshed = account_queries.refresh_users(spark, tables, os.path.join(scratch_dir, "snap"))
    _same(snapshot, refreshed, ["user_id", "email", "login_count", "claps"])
    assert spark.read.parquet(os.path.join(root, "compacted")).count() > 0

    # Replaying the published changes, last batch wins, gives the same snapshot.
    published = read_batches(spark, os.path.join(root, "accounts"), "user_id bigint")
    from pyspark.sql import functions as F
    replayed = latest_per_key(published, ["user_id"]).where(~F.col("removed"))
    users = spark.read.parquet(os.path.join(tables, "users.parquet"))
    untouched = users.join(replayed.select("user_id"), "user_id", "left_anti")
    rebuilt = untouched.unionByName(replayed.drop("removed"))
    # Users no event touched keep their stored row; the rest come from the changes.
    _same(rebuilt.join(refreshed.select("user_id"), "user_id", "left_semi"), refreshed,
          ["user_id", "email", "login_count", "claps"])


def test_account_stream_computes_each_batch_once(spark, small_tables, scratch_dir, monkeypatch):
    computed, aggregates = spark.sparkContext.accumulator(0), account_stream.keyed_aggregates

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    def counted_aggregates(events):
        rows = aggregates(events)
        return rows.mapInArrow(counted, rows.schema)

    monkeypatch.setattr(account_stream, "keyed_aggregates", counted_aggregates)
    root = os.path.join(scratch_dir, "accounts")
    account_stream.stream_account_events(spark, small_tables, root)
    assert computed.value == read_batches(spark, os.path.join(root, "state"), "key string").count() > 0


def test_retried_batch_keeps_one_attempt(spark, scratch_dir):
    from homematch.streaming.runs import read_batches, write_batch
    rows = spark.createDataFrame([(1, 10), (2, 20)], "user_id bigint, claps bigint")
    root = os.path.join(scratch_dir, "published")
    write_batch(rows, root, 0)
    write_batch(rows, root, 0)
    write_batch(rows.limit(1), root, 1)
    got = read_batches(spark, root, "user_id bigint, claps bigint")
    assert sorted((r["batch"], r["user_id"]) for r in got.collect()) == [(0, 1), (0, 2), (1, 1)]
