"""homematch: listing search and the analytics around it, written as Spark jobs.

Given a table or stream of raw search requests, the package filters listings
by price, type, year built and location, min-max scales their features per
request, fills in missing preferences by reproducible sampling in lucky mode,
and returns each request's nearest listings by weighted distance.  It also
keeps a search log with per-user history and replay, and folds clap and
account events into counters and a users snapshot.

Every operator is a DataFrame-in, DataFrame-out function built from Spark's
own expressions, so Catalyst plans it and the work spreads over the cluster.
"""

__all__ = ["schemas", "session"]
