"""Embedding columns: which vectors can be compared, and how tasks read them."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows and queries that one task compares at most (on average).
ROWS_PER_TASK = 1 << 14
QUERIES_PER_TASK = 1 << 14
_LEAST_ROWS = 256


def is_complete(vector: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite, F.lit(False))


def one_row_each(rows: DataFrame) -> DataFrame:
    """``rows`` with one row for each ``id``: the smallest by the other columns, in order."""
    if rows.groupBy("id").count().where("count > 1").isEmpty():
        return rows
    others = [c for c in rows.columns if c != "id"]
    return rows.groupBy("id").agg(F.min(F.struct(*others)).alias("first")).select("id", "first.*")


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row a vector, in double precision. Vectors shorter than ``width`` end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return values.reshape(-1, width)
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


def best_places(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` highest scores of each group, ties to smaller ids; groups and scores in order."""
    order = np.lexsort((ids, -score, group))
    ranked = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def dealt_pairs(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table],
                schema: str) -> DataFrame:
    """Runs ``search`` on every block of ``queries`` with every part of ``rows``, each pair in a task of its own.

    Both are dealt by a hash of ``id``, so parts are even whatever the rows hold.
    """
    n_rows, n_queries = rows.count(), queries.count()
    tasks = 4 * rows.sparkSession.sparkContext.defaultParallelism
    parts = max(n_rows // ROWS_PER_TASK, min(tasks, n_rows // _LEAST_ROWS)) + 1
    blocks = n_queries // QUERIES_PER_TASK + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    dealt_rows = rows.select("*", own(parts).alias("part"), every(blocks).alias("block"))
    # Renaming keeps apart the columns of two frames that come from one table.
    dealt_queries = queries.toDF(*queries.columns).select("*", own(blocks).alias("block"), every(parts).alias("part"))
    return dealt_queries.groupBy("part", "block").cogroup(dealt_rows.groupBy("part", "block")).applyInArrow(
        search, schema)
