"""Per-micro-batch output folders and reading back the latest row per key.

Every write goes to a folder that did not exist before:
``<table_root>/batch=<id>/attempt=a<random>``. Nothing is overwritten or deleted.
Once a write has succeeded, its attempt is listed in the table ``<table_root>-commits``,
and readers see only listed attempts. Files of an attempt that died on the way stay
unseen, whichever committer moved them into place. A retried micro-batch has the same
id and the same rows, so readers keep one listed attempt per batch.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Every this many micro-batches the latest state per key is written out whole,
# so folding the state reads one compacted copy plus at most this many batches.
COMPACT_EVERY = 16

# Streaming state on the executors' disks instead of their heap, saved as changes.
_STATE = "spark.sql.streaming.stateStore"
DISK_STATE = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


def start_stream(spark: SparkSession, writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start ``writer`` with its state on disk, so that ids seen can outgrow the memory.

    A stream takes its settings along when it starts; the session's own are put back.
    """
    before = {key: spark.conf.get(key, None) for key in DISK_STATE}
    try:
        for key, value in DISK_STATE.items():
            spark.conf.set(key, value)
        writer = writer.option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_attempt(rows: DataFrame, table_root: str, part: str, value: str) -> None:
    """Write ``rows`` to a new folder ``<table_root>/<part>=<value>/attempt=a<random>``, then commit it."""
    root, attempt = table_root.rstrip("/"), f"a{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(f"{root}/{part}={value}/attempt={attempt}")
    commit = rows.sparkSession.createDataFrame([(value, attempt)], "value string, attempt string")
    commit.coalesce(1).write.mode("append").parquet(f"{root}-commits")


def read_committed(spark: SparkSession, table_root: str, schema: str) -> DataFrame:
    """Rows of one committed attempt per batch or run, or none of ``schema`` before the first commit."""
    try:
        commits = spark.read.parquet(f"{table_root.rstrip('/')}-commits")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    chosen = commits.groupBy("value").agg(F.min("attempt").alias("attempt")).select("attempt")
    return spark.read.parquet(table_root).join(chosen, "attempt", "left_semi").drop("attempt")


def write_batch(rows: DataFrame, table_root: str, batch_id: int) -> None:
    """Write one micro-batch's rows into a new attempt folder of its batch."""
    write_attempt(rows, table_root, "batch", f"{batch_id:012d}")


def read_batches(spark: SparkSession, table_root: str, schema: str) -> DataFrame:
    """All committed batches, one attempt each, with their ``batch`` number."""
    return read_committed(spark, table_root, f"{schema}, batch long")


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch for each key (update-mode state output).

    Each key has at most one row per batch, so the result is one row per key;
    the per-key reduction is an ordinary combinable aggregate.
    """
    values = [c for c in rows.columns if c not in keys and c != "batch"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, "_v.*")


def state_as_of(spark: SparkSession, root: str, name: str, schema: str, keys: list[str],
                batch_id: int | None = None) -> DataFrame:
    """The latest row per key of the state ``name`` under ``root`` after ``batch_id`` (all batches when None)."""
    history, compacted = (read_batches(spark, f"{root}/{folder}", schema) for folder in (name, "compacted"))
    if batch_id is not None:
        history, compacted = (rows.where(F.col("batch") <= batch_id) for rows in (history, compacted))
    last = compacted.agg(F.max("batch")).first()[0]
    if last is not None:
        history = compacted.where(F.col("batch") == last).unionByName(history.where(F.col("batch") > last))
    return latest_per_key(history, keys)


def publish_state(changed: DataFrame, root: str, name: str, schema: str, keys: list[str], batch_id: int,
                  compact_every: int = COMPACT_EVERY) -> None:
    """Write the rows a micro-batch changed, and now and then the latest row of every key."""
    write_batch(changed, f"{root}/{name}", batch_id)
    if (batch_id + 1) % compact_every == 0:
        write_batch(state_as_of(changed.sparkSession, root, name, schema, keys, batch_id), f"{root}/compacted", batch_id)
