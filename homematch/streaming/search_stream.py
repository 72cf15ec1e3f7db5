"""Batch and streaming search jobs that answer requests and append the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homematch.plans import search_log
from homematch.plans.search import DEFAULT_K, DEFAULT_SEED, SearchRun, shared_summary
from homematch.session import new_work_dir
from homematch.sources import read_table, read_table_stream
from homematch.streaming.runs import start_stream


def answer_search_requests(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                           k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """Batch job: answer every request once and append its answer and log rows.

    Requests already answered under ``output_dir`` are skipped, so a rerun
    on the same input appends nothing twice.  Returns (request_id, error,
    n_results, model) for every request answered under ``output_dir``.
    """
    root = output_dir or new_work_dir(spark, "search-answers")
    search_log.answer_new_requests(read_table(spark, tables_dir, "search_requests"),
                                   read_table(spark, tables_dir, "listings"), root, k, seed)
    return search_log.read_answers(spark, root).select(*search_log.ANSWER_COLUMNS)


def start_search_stream(spark: SparkSession, tables_dir: str, root: str,
                        checkpoint: str | None = None, k: int = DEFAULT_K,
                        seed: int = DEFAULT_SEED, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start the streaming search job; returns the running query.

    Requests stream from ``<tables_dir>/search_requests.parquet``; listings
    are a static table.  Redeliveries are dropped by streaming
    deduplication on request_id, whose state lives in the checkpoint, so a
    request is answered once across micro-batches and restarts.  No
    watermark is set: late rows are answered like any other.  Each
    micro-batch writes its answers and logs as one new attempt folder under
    its batch id; readers keep one attempt per batch, so a retried batch
    never duplicates log rows.
    """
    listings = read_table(spark, tables_dir, "listings")
    known = shared_summary(listings)
    stream = read_table_stream(spark, tables_dir, "search_requests", max_files_per_trigger)
    fresh = stream.dropDuplicates(["request_id"])

    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        # The stream's own id comes first, as a new checkpoint numbers its batches from 0 again.
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch = batch.persist()
        try:
            run = SearchRun(batch, listings, k=k, seed=seed, range_summary=known)
            if run.requests.limit(1).count() > 0:
                search_log.write_run(search_log.answer_rows(run), root, f"{stream_id}-{batch_id:012d}")
        finally:
            batch.unpersist()

    return start_stream(spark, fresh.writeStream.foreachBatch(answer_batch),
                        checkpoint or f"{root.rstrip('/')}/_checkpoint", available_now)


def stream_search_requests(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                           checkpoint: str | None = None, k: int = DEFAULT_K,
                           seed: int = DEFAULT_SEED,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the search stream over what has arrived, then return the answers so far."""
    root = output_dir or new_work_dir(spark, "search-stream")
    query = start_search_stream(spark, tables_dir, root, checkpoint, k, seed,
                                max_files_per_trigger)
    query.awaitTermination()
    return search_log.read_answers(spark, root).select(*search_log.ANSWER_COLUMNS)
