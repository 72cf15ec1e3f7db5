"""Nearest neighbours by cosine, through a forest of random-projection trees.

Each tree halves the vectors again and again: level by level it projects them onto a random
direction, orthogonal to those above, and cuts every cell at the median. A query opens
the leaves of all trees through one priority queue, by the squared distance from the query to
the leaf's cell, so each query spends its visits in the trees that suit it best. All
vectors in the opened leaves are then compared exactly.

How many leaves to open depends on the data. It is learned from the sample that the trees are
fitted on: the fewest that find the wanted share of the sample's true neighbours.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homematch.llm.samples import bounded_sample
from homematch.llm.vectors import QUERIES_PER_TASK, ROWS_PER_TASK, as_matrix, best_places, is_complete, one_row_each
from homematch.session import shared_root

NEIGHBOURS = 5
TREES = 4
# At most about this many vectors are sampled to fit the trees, and this many of them try them out.
SAMPLE = 20_000
TRIALS = 200
LEAF_ROWS = 512
# Least number of sampled vectors that a leaf's median rests on.
LEAF_SAMPLE = 16
FOUND_SHARE = 0.95


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Each row divided by its length, without overflow for very large or small rows."""
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, initial=0))[1][:, None])
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


@dataclass
class Tree:
    """Directions by level, and the cuts of every level's cells from left to right."""

    directions: np.ndarray
    cuts: list[np.ndarray]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        along, cell = vectors @ self.directions.T, np.zeros(len(vectors), int)
        for level, cuts in enumerate(self.cuts):
            cell = 2 * cell + (along[:, level] > cuts[cell])
        return cell


def grown_tree(sample: np.ndarray, depth: int, seed: int) -> Tree:
    noise = np.random.default_rng(seed).normal(size=(sample.shape[1], depth))
    tree = Tree(np.linalg.qr(noise)[0].T, [])
    along = sample @ tree.directions.T
    for level in range(depth):
        cell = tree.leaves(sample)
        order = np.lexsort((along[:, level], cell))
        middle = (np.searchsorted(cell[order], np.arange(2 ** level)) + np.searchsorted(
            cell[order], np.arange(2 ** level), side="right")) // 2
        tree.cuts.append(along[order, level][np.minimum(middle, len(order) - 1)])
    return tree


def opened_leaves(trees: list[Tree], query: np.ndarray, visits: int) -> list[tuple[int, int]]:
    """The ``visits`` leaves (tree, leaf) nearest to ``query``, from one queue over all trees."""
    along = [(tree.directions @ query).tolist() for tree in trees]
    queue, opened = [(0.0, k, 0, 0) for k in range(len(trees))], []
    while queue and len(opened) < visits:
        distance, k, level, cell = heapq.heappop(queue)
        cuts = trees[k].cuts
        while level < len(cuts):
            beyond = along[k][level] - cuts[level][cell]
            cell = 2 * cell + (beyond > 0)
            level += 1
            heapq.heappush(queue, (distance + beyond * beyond, k, level, cell ^ 1))
        opened.append((k, cell))
    return opened


class Forest:
    """Trees fitted to a sample, the number of leaves to open, and how many parts each leaf is dealt into."""

    def __init__(self, sample: np.ndarray, n_rows: int, k: int):
        """``sample`` has one vector a row, all of length 1, from ``n_rows`` in total."""
        widest = int(min(n_rows // LEAF_ROWS, len(sample) // LEAF_SAMPLE))
        depth = min(max(widest, 1).bit_length() - 1, sample.shape[1])
        self.trees = [grown_tree(sample, depth, seed) for seed in range(TREES if depth else 1)]
        places = [tree.leaves(sample) for tree in self.trees]
        held = np.array([np.bincount(place, minlength=2 ** depth) for place in places])
        self.parts = (held * (n_rows // max(len(sample), 1) + 1) // ROWS_PER_TASK + 1).ravel()
        self.first = np.cumsum(self.parts) - self.parts
        self.visits = self._visits(sample, places, k)

    def _visits(self, sample: np.ndarray, places: list[np.ndarray], k: int) -> int:
        """The fewest leaves that find FOUND_SHARE of the true neighbours of TRIALS sampled vectors."""
        needed = []
        for query in range(min(TRIALS, len(sample))):
            near = sample @ sample[query]
            near[query] = -np.inf
            near = np.argsort(-near)[: min(k, len(sample) - 1)]
            turn = {leaf: n for n, leaf in enumerate(opened_leaves(self.trees, sample[query], len(self.parts)), 1)}
            needed += [min(turn[tree, int(place[row])] for tree, place in enumerate(places)) for row in near]
        return int(np.quantile(needed, FOUND_SHARE, method="higher")) if needed else len(self.parts)

    def cells_of_row(self, row_id: int, leaves: list[int]) -> list[int]:
        """The cell of a row in each tree."""
        leaf = np.arange(len(leaves)) * (len(self.parts) // len(self.trees)) + leaves
        return (self.first[leaf] + row_id % self.parts[leaf]).tolist()

    def cells_of_query(self, query: np.ndarray) -> list[int]:
        """All cells that a query is compared with."""
        leaf = [k * (len(self.parts) // len(self.trees)) + n for k, n in opened_leaves(self.trees, query, self.visits)]
        return [cell for n in leaf for cell in range(self.first[n], self.first[n] + self.parts[n])]


def _with_cells(rows: DataFrame, forest: Forest, width: int, as_queries: bool) -> DataFrame:
    """``rows`` once for each of their cells, with the column ``cell``."""

    def place(ids: pa.Array, vectors: pa.Array) -> pa.Array:
        units = unit_rows(as_matrix(vectors, width))
        if as_queries:
            return pa.array([forest.cells_of_query(unit) for unit in units], pa.list_(pa.int32()))
        leaves = np.stack([tree.leaves(units) for tree in forest.trees], axis=1)
        return pa.array([forest.cells_of_row(i, own) for i, own in zip(ids.to_pylist(), leaves)], pa.list_(pa.int32()))

    place.__annotations__ = {"ids": pa.Array, "vectors": pa.Array, "return": pa.Array}
    return rows.select("*", F.explode(F.arrow_udf(place, "array<int>")("id", "vector")).alias("cell"))


def nearest_in_cell(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                    k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` nearest rows with another id: query, row and cosine.

    A matrix product finds those that may be among them. Their cosines are then summed in one fixed
    order, so that equal vectors tie wherever they lie.
    """
    found = []
    for start in range(0, len(queries), 64):
        rough = queries[start: start + 64] @ rows.T
        rough[query_ids[start: start + 64, None] == ids] = -np.inf
        least = -np.partition(-rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        query, row = np.nonzero((rough >= least[:, None] - 1e-12) & np.isfinite(rough))
        query += start
        exact = [(queries[query[i: i + 50_000]] * rows[row[i: i + 50_000]]).sum(axis=1)
                 for i in range(0, len(query), 50_000)]
        score = np.concatenate([np.zeros(0), *exact])
        best = best_places(query, score, ids[row], k)
        found.append((query[best], row[best], score[best]))
    return tuple(map(np.concatenate, zip(*found)))


def nearest_vectors(rows: DataFrame, is_query: str, k: int = NEIGHBOURS) -> DataFrame:
    """For each query, the ``k`` rows of largest cosine found: ``query_id``, ``rank`` from 1, ``id``, ``score``.

    ``rows`` has ``id`` and ``vector``; ``is_query`` is an SQL condition on ``id``. Nearer rows come first, ties by
    smaller id, and a query is not its own neighbour. Every row is indexed, and results are exact
    for tables of fewer than 1,024 vectors, which fill one leaf.

    Rows with a null id, an incomplete vector or one that is all zeros take no part. Shorter vectors count as
    ending in zeros. Of rows that repeat an id, the one with the smallest vector counts. An empty table and
    a table with a single vector give no rows. Other columns are ignored.
    """
    shared_root(rows.sparkSession)
    usable = one_row_each(rows.where(F.col("id").isNotNull() & is_complete("vector") & F.exists(
        "vector", lambda x: x != 0)).select(F.col("id").cast("long"), "vector"))
    queries = usable.where(is_query)
    n_rows, width = usable.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    sample = bounded_sample(usable, SAMPLE, "id").select("vector").toArrow().column(0)
    forest = Forest(unit_rows(as_matrix(sample, width)), n_rows, k)
    blocks = queries.count() // QUERIES_PER_TASK + 1

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        if not len(own) or not len(others):
            empty = np.zeros(0, np.int64)
            return pa.table({"query_id": empty, "id": empty, "score": np.zeros(0)})
        names, ids = own.column("id").to_numpy(), others.column("id").to_numpy()
        query, row, score = nearest_in_cell(unit_rows(as_matrix(own.column("vector"), width)), names,
                                            unit_rows(as_matrix(others.column("vector"), width)), ids, k)
        return pa.table({"query_id": names[query], "id": ids[row], "score": score})

    dealt_queries = _with_cells(queries, forest, width, True).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    dealt_rows = _with_cells(usable, forest, width, False).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = dealt_queries.groupBy("cell", "block").cogroup(dealt_rows.groupBy("cell", "block")).applyInArrow(
        search, "query_id bigint, id bigint, score double")
    # A row met in several trees has the same score each time and takes one rank.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score").distinct()
