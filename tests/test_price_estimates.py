"""Price estimates equal plain counting over all listings but the one estimated."""

from __future__ import annotations

import math
import statistics

from builders import listing, listings_df
from homematch.operators.prices import PRIOR_HOMES, estimate_prices
from homematch.plans.search_queries import estimate_prices as estimate_stored_prices

# Invented listings: few and many per city, placeholders, missing and impossible fields.
ROWS = [
    *[listing(i, 200_000 + 7_000 * i, 1990, 3, 2, 1_000 + 90 * i) for i in range(12)],
    *[listing(20 + i, 90_000 * (i + 1), 1990, 3, 2, 900, ptype="Townhouse", city=c)
      for i, c in enumerate(["Ardel", "ardel ", "Bly"])],
    listing(30, None, 1990, 3, 2, 1_500), listing(31, 1, 1990, 3, 2, 1_500), listing(32, 300_000, 1990, 3, 2, None),
    listing(33, 300_000, 1990, 3, 2, float("nan")), listing(34, 300_000, 1990, 3, 2, 0),
    listing(35, None, None, 1, 1, None, ptype=None, state=None, city=None), listing(36, 10**15, 1990, 3, 2, 1e300),
]


def plain_estimate(row, others):
    """The estimate of one listing tuple from the others, without any sums prepared."""
    area = lambda r: math.log(r[6]) if r[6] is not None and 50 <= r[6] <= 100_000 else None
    place = lambda r: tuple((r[k] or "").strip().lower() for k in (8, 10, 11))
    priced = [r for r in others if r[3] is not None and r[3] >= 1_000]

    def mean(values):
        found = statistics.fmean(v for _, v in values)
        for depth in (1, 3):
            near = [v for p, v in values if p[:depth] == place(row)[:depth]]
            found = (sum(near) + PRIOR_HOMES * found) / (len(near) + PRIOR_HOMES)
        return found

    rates = [(place(r), math.log(r[3]) - area(r)) for r in priced if area(r) is not None]
    if area(row) is not None and rates:
        return math.exp(mean(rates) + area(row))
    return math.exp(mean([(place(r), math.log(r[3])) for r in priced])) if priced else None


def test_estimates_equal_plain_counting(spark):
    found = {r.id: r for r in estimate_prices(listings_df(spark, ROWS)).collect()}
    assert len(found) == len(ROWS)
    for row in ROWS:
        expected = plain_estimate(row, [r for r in ROWS if r is not row])
        assert math.isclose(found[row[0]].estimated_price, expected, rel_tol=1e-9)
        assert (found[row[0]].price_ratio is None) == (row[3] is None)


def test_null_only_without_other_prices(spark):
    found = {r.id: r.estimated_price for r in estimate_prices(listings_df(spark, [ROWS[0], ROWS[15]])).collect()}
    assert found[0] is None and found[30] > 0
    assert estimate_prices(listings_df(spark, [])).count() == 0


def test_half_of_the_estimates_are_within_a_quarter(spark, medium_tables):
    rows = estimate_stored_prices(spark, medium_tables).where("price >= 1000").collect()
    assert statistics.median(abs(r.estimated_price - r.price) / r.price for r in rows) < 0.25
