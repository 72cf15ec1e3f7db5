"""Hard negatives for contrastive training, by threshold joins on inner products.

For each anchor, the nearest rows of its own label are its positives. Rows of other labels
that are almost as near as a positive are the negatives worth training on. Both are
windows of scores, and both are filled by a join that only finds pairs above a threshold,
which falls until the windows are full.

At a high threshold some dimensions need no index: by Cauchy and Schwarz they cannot add
more than the product of the norms there. The indexed dimensions are summed first, pairs
that the rest cannot lift over the threshold are dropped, and only the others are summed to the
end. A lower threshold indexes more dimensions and continues the sums it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homematch.llm.vectors import as_matrix, best_places, dealt_pairs, is_complete, one_row_each
from homematch.session import shared_root

POSITIVES = 5
NEGATIVES = 3
# A negative scores between these shares of its positive, in percent.
LEAST_PERCENT = 50
MOST_PERCENT = 95
UNITS = 256
# The largest score; whole numbers are exact up to here.
LARGEST = 2.0 ** 53
ANCHORS_AT_ONCE = 64
# Each threshold as a share of the one before; after the last, every pair counts.
FALL = 0.75
THRESHOLDS = 12
# Dimensions stay out of the index while they can add this share of the threshold at most.
UNINDEXED = 0.4
_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def norms_from(vectors: np.ndarray) -> np.ndarray:
    """Entry (v, d): the norm of vector v's dimensions from d on; one more column of zeros."""
    squares = np.cumsum((vectors * vectors)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([squares, np.zeros((len(vectors), 1))]))


class Windows:
    """Ranges of scores, each to be filled with the ``k`` best rows for one anchor."""

    def __init__(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
        order = np.argsort(anchor, kind="stable")
        self.anchor, self.low, self.high, self.names, self.k = anchor[order], low[order], high[order], order, k
        self.window, self.row, self.score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)

    def add(self, anchor: np.ndarray, row: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Offers pairs, which score no higher than all those before, to their anchor's windows."""
        first, end = (np.searchsorted(self.anchor, anchor, side) for side in ("left", "right"))
        pair = np.repeat(np.arange(len(anchor)), end - first)
        window = np.arange(len(pair)) - np.repeat(np.cumsum(end - first) - end, end - first)
        fits = (score[pair] >= self.low[window]) & (score[pair] <= self.high[window])
        window, row, score = (np.concatenate([old, new[fits]]) for old, new in (
            (self.window, window), (self.row, row[pair]), (self.score, score[pair])))
        best = best_places(window, score, ids[row], self.k)
        self.window, self.row, self.score = window[best], row[best], score[best]

    def unfilled(self, limits: np.ndarray) -> np.ndarray:
        """Anchors for which a row below their limit could still enter a window."""
        filled = np.bincount(self.window, minlength=len(self.anchor)) >= self.k
        return np.unique(self.anchor[~filled & (self.low < limits[self.anchor]) & (self.low <= self.high)])


def fill_windows(anchors: np.ndarray, anchor_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                 windows: Windows) -> None:
    """Joins ``anchors`` with ``rows`` at falling thresholds until ``windows`` are full. Ids that are equal don't pair."""
    width = anchors.shape[1]
    anchor_rest, row_rest = norms_from(anchors), norms_from(rows)
    most = row_rest.max(axis=0)
    sums, indexed = np.zeros((len(anchors), len(rows))), 0
    limits = np.full(len(anchors), np.inf)
    waiting = windows.unfilled(limits)
    for step in range(1, THRESHOLDS + 1):
        if not len(waiting):
            return
        before, last = limits[waiting], step == THRESHOLDS
        limits[waiting] = -np.inf if last else FALL ** step * anchor_rest[waiting, 0] * most[0]
        limit = limits[waiting]
        small = (anchor_rest[waiting] * most <= UNINDEXED * np.maximum(limit, 0)[:, None]).all(axis=0)
        upto = max(indexed, width if last else int(np.argmax(small)))
        sums[waiting] += anchors[waiting, indexed:upto] @ rows[:, indexed:upto].T
        indexed = upto
        reach = sums[waiting] + anchor_rest[waiting, upto, None] * row_rest[:, upto]
        # Scores are whole numbers, so 1 less allows for rounded norms.
        a, row = np.nonzero(reach >= limit[:, None] - 1)
        anchor = waiting[a]
        score = sums[anchor, row]
        for d in range(upto, width):
            score += anchors[anchor, d] * rows[row, d]
        new = (score >= limit[a]) & (score < before[a]) & (anchor_ids[anchor] != ids[row])
        windows.add(anchor[new], row[new], score[new], ids)
        waiting = windows.unfilled(limits)


def best_in_windows(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each window of ``anchors``, the ``k`` best rows of the anchor's label or of other labels.

    ``anchors`` has a row for each anchor and window: ``id``, ``label``, ``vector``,
    ``positive_id``, ``positive_score``, ``low`` and ``high``.
    """

    def search(own: pa.Table, others: pa.Table) -> pa.Table:
        if not len(own) or not len(others):
            return pa.table({name: pa.array([], pa.int64()) for name in (
                "anchor_id", "positive_id", "positive_score", "id", "score")})
        width = max(pc.max(pc.list_value_length(t.column("vector"))).as_py() for t in (own, others))
        wanted, vectors = as_matrix(own.column("vector"), width), as_matrix(others.column("vector"), width)
        names, ids, low, high = (t.column(c).to_numpy() for t, c in (
            (own, "id"), (others, "id"), (own, "low"), (own, "high")))
        labels, other_labels = own.column("label").to_numpy(), others.column("label").to_numpy()
        found = []
        for label in np.unique(labels):
            pool = np.flatnonzero((other_labels == label) == same_label)
            mine = np.flatnonzero(labels == label)
            _, single, anchor = np.unique(names[mine], return_index=True, return_inverse=True)
            for start in range(0, len(single) if len(pool) else 0, ANCHORS_AT_ONCE):
                some = mine[single[start: start + ANCHORS_AT_ONCE]]
                here = np.flatnonzero((anchor >= start) & (anchor < start + ANCHORS_AT_ONCE))
                windows = Windows(anchor[here] - start, low[mine[here]], high[mine[here]], k)
                fill_windows(wanted[some], names[some], vectors[pool], ids[pool], windows)
                found.append((mine[here[windows.names[windows.window]]], pool[windows.row], windows.score))
        window, row, score = map(np.concatenate, zip(*found)) if found else (np.zeros(0, int),) * 3
        chosen = own.select(["id", "positive_id", "positive_score"]).take(pa.array(window, pa.int64()))
        return pa.table([*chosen.columns, pa.array(ids[row]), pa.array(np.clip(score, -LARGEST, LARGEST).astype(np.int64))],
                        ["anchor_id", "positive_id", "positive_score", "id", "score"])

    found = dealt_pairs(anchors, rows, search, _FOUND)
    window = ["anchor_id", "positive_id", "positive_score"]
    order = Window.partitionBy(*window).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """For each anchor and positive: up to ``negatives`` rows of other labels that score almost as high.

    ``rows`` has ``id``, ``label`` (whole numbers) and ``vector``; ``is_anchor`` is an SQL condition on ``id`` and ``label``.
    Components count in whole 256ths, rounded down, so that scores are exact whole numbers
    and count as 2^53 if larger. Higher scores come first, ties by smaller id. An anchor's positives are the
    first ``positives`` other rows of its label. Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id or label, or without a complete vector, take no part. Shorter vectors count as
    ending in zeros. Of rows that repeat an id, the one with the smallest label and vector counts. An
    anchor without a positive or without a fitting negative gives no row, and an empty table gives none. Other
    columns are ignored.
    """
    shared_root(rows.sparkSession)
    whole = F.transform("vector", lambda x: F.floor(F.lit(UNITS) * x.cast("double")).cast("double"))
    usable = one_row_each(rows.where(is_complete("vector") & F.col("id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("id").cast("long"), F.col("label").cast("long"), "vector"))
    others = usable.select("id", "label", whole.alias("vector"))
    anchors = others.where(is_anchor)
    everything = anchors.withColumns({"positive_id": F.lit(0).cast("long"), "positive_score": F.lit(0).cast("long"),
                                      "low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    chosen = best_in_windows(everything, others, positives, same_label=True).select(
        F.col("anchor_id").alias("id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    # No negative lies between the two shares of a positive that scores below 0.
    ranges = chosen.where("positive_score >= 0").withColumns({
        "low": F.ceil(least_percent * F.col("positive_score") / 100).cast("double"),
        "high": F.floor(most_percent * F.col("positive_score") / 100).cast("double")})
    found = best_in_windows(anchors.join(ranges.checkpoint(), "id"), others, negatives, same_label=False)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
