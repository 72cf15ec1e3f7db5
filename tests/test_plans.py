"""Physical plan shape, schema enforcement and the skew-safe full rank."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from homematch.operators.ranking import rank_within
from homematch.plans import search_queries as S
from homematch.sources import SchemaMismatch, read_table


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_flagship_plan_is_broadcast_with_partial_top_k(spark, small_tables, capsys):
    plan = _plan(S.recommend_homes(spark, small_tables), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_reach_the_scan(spark, small_tables, capsys):
    plan = _plan(S.filter_price(spark, small_tables), capsys)
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,100000), LessThan(price,400000)]" in plan
    assert "ReadSchema: struct<id:bigint,price:bigint>" in plan


def test_history_uses_partial_group_limit(spark, small_tables, capsys):
    from homematch.plans import account_queries as A
    plan = _plan(A.recent_searches(spark, small_tables), capsys)
    assert "WindowGroupLimit" in plan


def test_schema_drift_is_rejected(spark, scratch_dir):
    table = pa.table({"id": pa.array([1], pa.int64()), "price": pa.array(["1"], pa.string())})
    pq.write_table(table, os.path.join(scratch_dir, "listings.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch_dir, "listings")


def test_full_rank_of_a_hot_group_matches_brute_force(spark):
    # One group holds most rows, with many equal sort values; ranks must be
    # exact and gap-free even though the group spans many partitions.
    rows = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 7).cast("long")
        .alias("request_id"),
        (F.col("id") % 13).cast("double").alias("distance"),
        F.col("id").alias("id"))
    ranked = rank_within(rows, "request_id", ["distance", "id"], "rank", partitions=16)
    got = sorted((r["request_id"], r["rank"], r["id"]) for r in ranked.collect())
    pdf = rows.toPandas().sort_values(["request_id", "distance", "id"])
    pdf["rank"] = pdf.groupby("request_id").cumcount()
    want = sorted(zip(pdf["request_id"], pdf["rank"], pdf["id"]))
    assert got == want


def test_scan_listings_binds_physical_names(spark, small_tables, scratch_dir):
    from homematch import schemas
    from homematch.sources import scan_listings
    listings = read_table(spark, small_tables, "listings")
    physical = [f"col {i}" for i in range(len(schemas.LISTING_COLUMNS))]
    renamed = listings.toDF(*physical)
    path = os.path.join(scratch_dir, "export")
    renamed.write.parquet(path)
    bound = scan_listings(spark, path, physical)
    assert bound.schema == listings.schema
    from compare import rows_of
    cols = listings.columns
    assert rows_of(bound.toPandas(), cols) == rows_of(listings.toPandas(), cols)
    with pytest.raises(SchemaMismatch):
        scan_listings(spark, path, physical[:-1])


def test_stream_reader_checks_existing_files(spark, scratch_dir):
    from homematch.sources import read_table_stream
    table = pa.table({"event_id": pa.array([1], pa.int64()), "body": pa.array(["{}"])})
    pq.write_table(table, os.path.join(scratch_dir, "clap_events.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table_stream(spark, scratch_dir, "clap_events")
