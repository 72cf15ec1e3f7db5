"""Small hand-built tables for worked cases."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from homematch import schemas

T0 = datetime(2026, 1, 1, 12, 0, 0)


def listing(id_, price, year, bedrooms, bathrooms, sqft, ptype="Single Family Residential",
            state="NC", city="Winslow-Grange", zip_code="27101"):
    return (id_, T0, f"https://homes.example.net/{id_}", price, float(bedrooms), float(bathrooms),
            float(sqft) if sqft is not None else None, year, ptype, f"{id_} Main St", state, city,
            zip_code, None, None, None, 10, None)


def listings_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LISTINGS)


def request_body(mode=2, ptype=1, price=(100000, 400000), years=(1990, 2010),
                 location=("nc", "winslow-grange", None), dims=(3, 2, 1500), **extra):
    body = {"submission_type": mode, "property_type": ptype,
            "price": {"min": price[0], "max": price[1]},
            "year_built": {"min": years[0], "max": years[1]},
            "location": {"state": location[0], "city": location[1], "zip": location[2]},
            "dimensions": {"bedrooms": dims[0], "bathrooms": dims[1], "sqft": dims[2]}}
    body.update(extra)
    return json.dumps(body)


def requests_df(spark, bodies, user_id=None):
    rows = [(i + 1, user_id, T0 + timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.SEARCH_REQUESTS)


# Listings of the worked search cases: all in NC, Winslow-Grange, 27101.
CASE_LISTINGS = [
    listing(1, 200000, 1990, 2, 1, 1000),
    listing(2, 250000, 2000, 3, 2, 1500),
    listing(3, 300000, 2010, 4, 3, 2000),
    listing(4, 350000, 2005, 3, 1, 3000),
    listing(5, 100000, 2000, 3, 2, 1500),
    listing(6, 400000, 2000, 3, 2, 1500),
    listing(7, 250000, 1989, 9, 9, 9000),
    listing(8, 250000, 2000, 3, 2, 1500, ptype="Townhouse"),
]
