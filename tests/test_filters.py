"""Literal listing filters on hand-built rows with edge values."""

from __future__ import annotations

from builders import listing, listings_df
from homematch.operators import filters


def _ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def _rows(spark):
    rows = [
        listing(1, 100000, 1960, 3, 2, 1500),
        listing(2, 100001, 2015, 3, 2, 1500),
        listing(3, 399999, 1959, 3, 2, 1500, ptype="single family residential"),
        listing(4, 400000, 0, 3, 2, 1500, ptype="Single Family Residential "),
        listing(5, None, None, 3, 2, 1500, ptype=None, state=None, zip_code="02101"),
        listing(6, 250000, 2016, 3, 2, 1500, state="NC ", city="Winslow-Grange", zip_code="02101"),
    ]
    return listings_df(spark, rows)


def test_price_bounds_are_exclusive(spark):
    assert _ids(filters.filter_price(_rows(spark), 100000, 400000)) == [2, 3, 6]


def test_year_bounds_are_inclusive(spark):
    assert _ids(filters.filter_year_built(_rows(spark), 1960, 2015)) == [1, 2]


def test_type_label_is_exact(spark):
    assert _ids(filters.filter_property_type(_rows(spark), 1)) == [1, 2, 6]
    assert _ids(filters.filter_property_type(_rows(spark), 7)) == []


def test_location_parts_are_normalised_then_exact(spark):
    state, city, zip_code = filters.normalize_location_args(spark, "nc", "winslow-grange", "")
    assert (state, city, zip_code) == ("NC", "Winslow-Grange", None)
    assert _ids(filters.filter_location(_rows(spark), state, city, zip_code)) == [1, 2, 3, 4]
    _, _, z = filters.normalize_location_args(spark, None, None, "02101")
    assert _ids(filters.filter_location(_rows(spark), None, None, z)) == [5, 6]
    blank = filters.normalize_location_args(spark, " ", None, None)
    assert blank == (" ", None, None)
    assert _ids(filters.filter_location(_rows(spark), *blank)) == []
