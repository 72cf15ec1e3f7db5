"""One search run: every stage from raw requests to ranked, shaped results.

``SearchRun`` builds the stages as lazy DataFrames, each once, so a caller
asks only for what it needs (the candidates, the bounds, the responses...)
and Catalyst plans the whole chain.  Two steps are eager: the prepared
requests are checkpointed once, and the searchable requests are measured
(rows and text bytes), which decides whether the request-sized sides of the
joins are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homematch.operators import matching, nearest, ranking, results, scoring, shelves, summary
from homematch.operators.requests import prepare_requests
from homematch.schemas import FEATURES
from homematch.session import checkpointed, ship_package

DEFAULT_K = 10
DEFAULT_SEED = 42

# With fewer listings, a summary has almost as many cells as there are listings.
SUMMARIZE_FROM = 1_000_000

# Requests with more candidates than this in all are answered by searching pieces of the listings.
SCORE_ALL = 50_000_000

TARGETS = [f"target_{f}" for f in FEATURES]
DISTANCE_COLUMNS = [*TARGETS, *[f"w_{f}" for f in FEATURES], *[f"{f}_range" for f in FEATURES]]

# Bytes per row of the per-request scoring table (targets, weights, bounds)
# and of the pivoted draws (id and three doubles): all fixed-width, so counted
# rows bound their size.
SCORING_ROW_BYTES = 120
DRAW_ROW_BYTES = 40


def shared_summary(listings: DataFrame) -> DataFrame | None:
    """A summary that many runs over the same listings can share, or null if there are few listings."""
    if listings.count() < SUMMARIZE_FROM:
        return None
    return checkpointed(summary.range_summary(matching.keyed_listings(listings)))


class SearchRun:
    """All stages of answering ``raw_requests`` against ``listings``.

    ``prepare`` turns the raw rows into prepared requests. A ``range_summary`` made from the same
    listings before saves making it again.
    """

    def __init__(self, raw_requests: DataFrame, listings: DataFrame,
                 k: int = DEFAULT_K, seed: int = DEFAULT_SEED,
                 model_tag: str = results.DEFAULT_MODEL_TAG,
                 prepare: Callable[[DataFrame], DataFrame] = prepare_requests,
                 range_summary: DataFrame | None = None, summarize_from: int = SUMMARIZE_FROM,
                 score_all: int = SCORE_ALL):
        self.raw_requests = raw_requests
        self.listings = listings
        self.k = k
        self.seed = seed
        self.model_tag = model_tag
        self.prepare = prepare
        self.known_summary = range_summary
        self.summarize_from = summarize_from
        self.score_all = score_all

    # -- requests -----------------------------------------------------------
    @cached_property
    def requests(self) -> DataFrame:
        """Prepared requests, one row per request_id, with validation error.

        Every later stage reads them, so they are parsed once and written to
        the shared checkpoint folder: later plans start from those files
        instead of repeating the JSON parse, and a lost executor costs a
        re-read rather than a re-parse.
        """
        return checkpointed(self.prepare(self.raw_requests))

    @cached_property
    def searchable(self) -> DataFrame:
        return self.requests.where(F.col("error").isNull())

    @cached_property
    def searchable_size(self) -> tuple[int, int]:
        """(rows, text bytes) of the searchable requests, measured in one job."""
        return matching.request_side_size(self.searchable)

    @cached_property
    def searchable_rows(self) -> int:
        return self.searchable_size[0]

    # -- candidates and their statistics -------------------------------------
    @cached_property
    def candidates(self) -> DataFrame:
        """(request_id, id, features) for every searchable request."""
        return matching.match_candidates(self.searchable, self.listings, self.searchable_size)

    @cached_property
    def summarized(self) -> bool:
        """Whether statistics come from a summary of the listings, not from the candidates themselves."""
        return self.known_summary is not None or self.listings.count() >= self.summarize_from

    @cached_property
    def keyed(self) -> DataFrame:
        return matching.keyed_listings(self.listings)

    @cached_property
    def range_summary(self) -> DataFrame:
        """Counts and feature ranges of the listings, from which every request's are merged."""
        if self.known_summary is not None:
            return self.known_summary
        return checkpointed(summary.range_summary(self.keyed))

    @cached_property
    def shelved(self) -> bool:
        """Whether there are also too many requests to send all of them to every task that reads listings."""
        rows, text_bytes = self.searchable_size
        return self.summarized and not matching.fits_broadcast(
            self.listings.sparkSession, rows, matching.REQUEST_ROW_BYTES, text_bytes)

    @cached_property
    def shelf_ranges(self) -> DataFrame:
        """Candidate counts and feature ranges of every request by price group. Bounds and draws both read them."""
        ship_package(self.listings.sparkSession)
        return checkpointed(shelves.shelf_ranges(self.searchable, self.keyed, self.listings.count()))

    @cached_property
    def bounds(self) -> DataFrame:
        """One row for each request with candidates. Most later stages read it, so it is written once."""
        if not self.summarized:
            return checkpointed(scoring.feature_bounds(self.candidates))
        if self.shelved:
            return checkpointed(shelves.feature_bounds(self.shelf_ranges))
        return checkpointed(summary.feature_bounds(
            self.searchable, self.searchable_size, self.range_summary, self.keyed))

    @cached_property
    def small_bounds(self) -> DataFrame:
        """``bounds`` hinted for broadcast when the request count allows it."""
        return matching.maybe_broadcast(self.bounds, self.searchable_rows, SCORING_ROW_BYTES)

    @cached_property
    def frequencies(self) -> DataFrame:
        if not self.summarized:
            return scoring.value_frequencies(self.candidates)
        return summary.value_frequencies(self.searchable, self.searchable_size, self.keyed)

    @cached_property
    def ranges(self) -> DataFrame:
        return scoring.with_ranges(self.bounds)

    @cached_property
    def unmatched(self) -> DataFrame:
        return matching.unmatched_requests(self.searchable, self.bounds)

    @cached_property
    def errors(self) -> DataFrame:
        """Prepared requests with their final ``error`` and candidate count ``n``."""
        return scoring.request_errors(self.requests, self.small_bounds)

    # -- lucky mode ------------------------------------------------------------
    @cached_property
    def lucky(self) -> DataFrame:
        """Searchable lucky requests with at least one dimension to draw."""
        need_any = None
        for f in FEATURES:
            need_any = scoring.needs_draw(f) if need_any is None else need_any | scoring.needs_draw(f)
        return self.searchable.where(need_any)

    @cached_property
    def draws(self) -> DataFrame:
        """(request_id, feature, value) for each drawn dimension."""
        needed = {f: scoring.needs_draw(f) for f in FEATURES}
        if not self.summarized:
            lucky = self.lucky.withColumns({f"need_{f}": need for f, need in needed.items()})
            found = matching.match_candidates(lucky, self.listings, self.searchable_size,
                                              carried=[f"need_{f}" for f in FEATURES], listing_columns=summary.PLACE)
            return checkpointed(scoring.draw_values(scoring.value_counts(
                found, {f: F.col(f"need_{f}") for f in FEATURES}, summary.PLACE), self.seed))
        if self.shelved:
            return checkpointed(shelves.drawn_values(
                self.lucky, self.shelf_ranges, self.keyed, self.listings.count(), needed, self.seed))
        return checkpointed(summary.drawn_values(self.lucky, self.searchable_size, self.range_summary, self.keyed,
                                                 needed, self.seed))

    # -- scoring -----------------------------------------------------------------
    @cached_property
    def ok_requests(self) -> DataFrame:
        """Requests that return homes, with targets, weights and feature ranges."""
        ok = self.errors.where(F.col("error").isNull())
        drawn = matching.maybe_broadcast(scoring.pivot_draws(self.draws),
                                         self.searchable_rows, DRAW_ROW_BYTES)
        with_draws = ok.join(drawn, "request_id", "left")
        ranges = matching.maybe_broadcast(self.ranges.drop("n"), self.searchable_rows, SCORING_ROW_BYTES)
        return scoring.with_targets(with_draws).join(ranges, "request_id")

    @cached_property
    def scored_requests(self) -> DataFrame:
        """Requests that return homes, with their filters and all that a distance depends on."""
        return self.ok_requests.select(*matching.REQUEST_MATCH_COLUMNS, *DISTANCE_COLUMNS, "n")

    def distances_of(self, requests: DataFrame) -> DataFrame:
        """(request_id, id, targets, distance) of all candidates of some ``scored_requests``."""
        rows, text_bytes = self.searchable_size
        found = matching.match_candidates(requests, self.listings, (rows, text_bytes + rows * SCORING_ROW_BYTES),
                                          carried=DISTANCE_COLUMNS)
        return found.select("request_id", "id", *TARGETS, scoring.distance_expr().alias("distance"))

    @cached_property
    def distances(self) -> DataFrame:
        return self.distances_of(self.scored_requests)

    @cached_property
    def scaled(self) -> DataFrame:
        ranges = matching.maybe_broadcast(self.ranges.drop("n"), self.searchable_rows, SCORING_ROW_BYTES)
        return scoring.scale_features(self.candidates, ranges)

    # -- ordering ----------------------------------------------------------------
    @cached_property
    def top(self) -> DataFrame:
        """Kept rows: (request_id, id, targets, distance, rank), rank < k.

        Requests with more than ``score_all`` candidates in all search for their nearest homes
        instead of scoring every candidate. Both ways give the same rows.
        """
        if (self.bounds.agg(F.sum("n")).first()[0] or 0) <= self.score_all:
            return ranking.top_k(self.distances, self.k, self.seed)
        ship_package(self.listings.sparkSession)
        requests = checkpointed(self.scored_requests)
        found = nearest.nearest_homes(requests, self.searchable_rows, self.listings, self.k, self.seed)
        targets = matching.maybe_broadcast(requests.select("request_id", *TARGETS), self.searchable_rows, DRAW_ROW_BYTES)
        # The answers, the results log and the responses all read these rows, so they are searched for once.
        return checkpointed(found.join(targets, "request_id"))

    @cached_property
    def top_rows_bound(self) -> int:
        return self.k * self.searchable_rows

    @cached_property
    def attached(self) -> DataFrame:
        return results.attach_listings(self.top, self.listings, self.top_rows_bound)

    @cached_property
    def recommendations(self) -> DataFrame:
        """Kept rows with targets, distance and the listing's 16 stored fields."""
        return self.attached.select(
            "request_id", "rank", "id", "distance",
            *[f"target_{f}" for f in FEATURES], *results.LISTING_PAYLOAD)

    @cached_property
    def public_results(self) -> DataFrame:
        return results.project_results(self.attached)

    @cached_property
    def masked_results(self) -> DataFrame:
        return results.mask_ids(self.public_results)

    @cached_property
    def final_errors(self) -> DataFrame:
        return self.errors.select("request_id", "error")

    @cached_property
    def responses(self) -> DataFrame:
        return results.search_responses(self.final_errors, self.masked_results, self.model_tag)

    @cached_property
    def searches_log(self) -> DataFrame:
        return results.log_searches(self.ok_requests)

    @cached_property
    def search_results_log(self) -> DataFrame:
        return results.log_search_results(self.top)
