"""DataFrame-in, DataFrame-out operators of the search and account jobs."""
