"""Readers see committed attempts only, and empty or drifted inputs have a defined result."""

import pytest

from homematch import schemas
from homematch.sources import read_table
from homematch.sources.tables import SchemaMismatch
from homematch.streaming import runs


def test_partial_attempt_does_not_hide_the_complete_one(spark, scratch_dir):
    root = f"{scratch_dir}/counts"
    rows = spark.range(8)
    # A job that died while moving its files leaves some of them; its name sorts first.
    rows.limit(3).write.parquet(f"{root}/batch=000000000000/attempt=a0")
    assert runs.read_batches(spark, root, "id long").count() == 0
    runs.write_batch(rows, root, 0)
    runs.write_batch(rows, root, 0)
    runs.write_batch(spark.range(8, 10), root, 1)
    assert sorted(r.id for r in runs.read_batches(spark, root, "id long").collect()) == list(range(10))


def empty_tables(spark, folder):
    for name in ("search_requests", "listings"):
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("change", ["string(price) AS price", "price, 1 AS extra"])
def test_one_drifted_file_fails_the_read(spark, scratch_dir, small_tables, change):
    good = read_table(spark, small_tables, "listings")
    path = f"{scratch_dir}/listings.parquet"
    good.coalesce(1).write.parquet(path)
    drifted = [change if c == "price" else c for c in good.columns]
    good.limit(5).selectExpr(*(part for c in drifted for part in c.split(", "))).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch_dir, "listings")
