"""Searches over small invented embedding tables, compared with brute force."""

import math
import random

import numpy as np
import pytest

from homematch.llm import hard_negatives, nearest_vectors
from homematch.llm.vectors import is_complete, one_row_each

SCHEMA = "id bigint, label int, vector array<float>, part string, block int, rank int, score string"

HUGE = [3e38] * 8


def complete(vector):
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def vector_rows(n, seed=1, width=8):
    """Vectors around a few centres, with copies, a large group of near copies, nulls and other odd rows."""
    made = random.Random(seed)
    gauss = lambda centre, spread: [float(np.float32(x + made.gauss(0, spread))) for x in centre]
    centres = [gauss([0] * width, 1) for _ in range(6)]
    rows = [(i, made.randrange(4), gauss(made.choice(centres), 0.5)) for i in range(n)]
    rows += [(n + i, made.randrange(4), gauss(centres[0], 0.01)) for i in range(n // 3)]
    rows += [(2 * n + i, i % 3, rows[7][2]) for i in range(20)]
    odd = [None, [], [0.0] * width, [float("nan")] + [1.0] * (width - 1), [float("inf")] * width,
           [None] + [1.0] * (width - 1), [1.0, -2.0], HUGE]
    rows += [(3 * n + i, 1, v) for i, v in enumerate(odd)]
    rows += [(4 * n, None, centres[1]), (None, 1, centres[1]), (4 * n + 1, 9, centres[2])]
    return rows


@pytest.fixture(scope="module")
def table(spark):
    return lambda rows: spark.createDataFrame([(*r, "x", 1, 2, "y") for r in rows], SCHEMA)


def mined(rows, positives=5, negatives=3):
    """Every anchor compared with every row, one by one."""
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if i is not None and label is not None and complete(v)]
    out = set()
    for anchor, label, v in whole:
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in whole if i != anchor)
        for positive, p, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
            out |= {(anchor, p, k, i, -positive, -s) for k, (s, i, _) in enumerate(fitting[:negatives], 1)}
    return out


def test_hard_negatives_equal_those_of_comparing_all_pairs(table):
    rows = [r for r in vector_rows(400) if r[2] != HUGE]
    found = hard_negatives.hard_negatives(table(rows), "id % 10 = 0")
    want = mined(rows)
    assert want and {tuple(r) for r in found.collect()} == want
    assert hard_negatives.hard_negatives(table(rows + [(5001, 1, HUGE)]), "id % 10 = 0").count() > 0
    assert hard_negatives.hard_negatives(table(rows[:0]), "id % 10 = 0").count() == 0
    assert hard_negatives.hard_negatives(table(rows[:1]), "id % 10 = 0").count() == 0


def test_pairs_above_falling_thresholds_fill_any_window():
    made = np.random.default_rng(3)
    anchors, rows = (np.floor(made.normal(size=(n, 24)) * 90) for n in (5, 3000))
    scores = anchors @ rows.T
    low, high = np.array([-np.inf, 9e4, -1e3, 0, 5]), np.array([np.inf, 1e5, 1e3, -1, 1e4])
    windows = hard_negatives.Windows(np.arange(5), low, high, k=4)
    hard_negatives.fill_windows(anchors, np.arange(5), rows, np.arange(10, 3010), windows)
    for a in range(5):
        fitting = np.flatnonzero((scores[a] >= low[a]) & (scores[a] <= high[a]))
        best = sorted(fitting, key=lambda r: (-scores[a, r], r))[:4]
        assert list(windows.row[windows.window == a]) == best


def nearest(rows, k=5):
    """Each query's neighbours and cosines, from all rows."""
    units = {i: np.array(v) / np.linalg.norm(v) for i, _, v in rows if i is not None and complete(v) and any(v)}
    width = max(map(len, units.values()))
    units = {i: np.pad(u, (0, width - len(u))) for i, u in units.items()}
    return {q: sorted((-round(float(units[q] @ u), 12), i) for i, u in units.items() if i != q)[:k]
            for q in units if q % 10 == 0}


def test_small_tables_give_exact_neighbours(table):
    rows = vector_rows(200)
    found = {}
    for r in nearest_vectors.nearest_vectors(table(rows), "id % 10 = 0").orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-round(r.score, 12), r.id))
    want = nearest(rows)
    assert found.keys() == want.keys()
    for query, near in want.items():
        assert [s for s, _ in found[query]] == pytest.approx([s for s, _ in near], abs=1e-11)
        assert len({i for _, i in found[query]}) == 5 and query not in {i for _, i in found[query]}
    copies = found[410]
    assert copies == sorted(copies) and [i for _, i in copies] == [7, 400, 401, 402, 403]
    assert nearest_vectors.nearest_vectors(table(rows[:0]), "id % 10 = 0").count() == 0
    assert nearest_vectors.nearest_vectors(table(rows[:1]), "id % 10 = 0").count() == 0


def test_forest_finds_nine_tenths_of_all_neighbours(table):
    made = np.random.default_rng(5)
    rows = [(i, 1, v.tolist()) for i, v in enumerate(made.normal(size=(6000, 16)).astype(np.float32))]
    rows += [(6000 + i, 1, rows[3][2]) for i in range(3000)]  # a third of all rows are copies of one
    want = nearest(rows)
    found = nearest_vectors.nearest_vectors(table(rows), "id % 10 = 0").collect()
    assert len(found) == 5 * len(want)
    hits = sum(-round(r.score, 12) <= want[r.query_id][-1][0] for r in found)
    assert hits >= 0.9 * len(found)
    copies = [r.id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 6010]
    assert copies == [3, 6000, 6001, 6002, 6003]


def test_vectors_are_checked_and_ids_made_unique(spark, table):
    rows = vector_rows(10)
    assert {r.id for r in table(rows).where(is_complete("vector")).collect()} == {i for i, _, v in rows if complete(v)}
    twice = spark.createDataFrame([(1, [2.0]), (1, [1.0]), (2, [3.0])], "id bigint, vector array<float>")
    assert {(r.id, r.vector[0]) for r in one_row_each(twice).collect()} == {(1, 1.0), (2, 3.0)}
