"""Response logs: one row per HTTP attempt, with `response_id`, `fetched_at`, `status` and `body`."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from wattlake.functions.json import with_payload
from wattlake.functions.sql import exprs, literal
from wattlake.operators.joins import filter_by_keys

INDEX_REQUEST_KEY = ["area_id", "filter_id", "resolution"]
CHUNK_REQUEST_KEY = [*INDEX_REQUEST_KEY, "chunk_ms"]
WEATHER_REQUEST_KEY = ["site_id", "endpoint", "start_date", "end_date"]

_LATEST_RESPONSE_EXPR = "max(struct(fetched_at, response_id, status, body)) AS answer"


class Source(Protocol):
    """Interface that provides responses to scans.

    A request table may contain duplicates, and a source may also return responses to other requests.
    """

    def indexes(self, requests: DataFrame) -> DataFrame:
        """Return the responses to the given index requests."""

    def chunks(self, requests: DataFrame) -> DataFrame:
        """Return the responses to the given chunk requests."""

    def weather_ranges(self, requests: DataFrame) -> DataFrame:
        """Return the responses to the given weather requests."""

    def weather_days(self, days: DataFrame) -> DataFrame:
        """Return responses whose date ranges cover each requested `site_id`, `endpoint` and `day`."""


@dataclass(frozen=True)
class RecordedSource:
    """Serves requests from recorded responses, scanning only the relevant part of each log."""

    log: Callable[[str], DataFrame]
    """Returns the response log for a feed: `index`, `chunk` or `weather`."""

    def indexes(self, requests: DataFrame) -> DataFrame:
        """Return the logged attempts for the given index requests."""
        return _filter_log_by_requests(
            self.log("index"), requests.select(INDEX_REQUEST_KEY), "filter_id"
        )

    def chunks(self, requests: DataFrame) -> DataFrame:
        """Return the logged attempts for the given chunk requests."""
        return _filter_log_by_requests(
            self.log("chunk"), requests.select(CHUNK_REQUEST_KEY), "chunk_ms"
        )

    def weather_ranges(self, requests: DataFrame) -> DataFrame:
        """Return the logged attempts for the given weather requests."""
        return _filter_log_by_requests(
            self.log("weather"), requests.select(WEATHER_REQUEST_KEY), "start_date"
        )

    def weather_days(self, days: DataFrame) -> DataFrame:
        """Return the logged attempts for the given sites and endpoints that overlap the date range of `days`."""
        count, min_day, max_day = days.selectExpr(
            "count(*)", "min(day)", "max(day)"
        ).first()
        in_range = self.log("weather").where(
            f"start_date <= {literal(max_day)} AND end_date >= {literal(min_day)}"
        )
        return filter_by_keys(in_range, days.select("site_id", "endpoint"), count)


def _filter_log_by_requests(
    log: DataFrame, requests: DataFrame, range_col: str
) -> DataFrame:
    """Filter the log to `requests`, pushing down the bounds of `range_col` so a daily run skips older weeks."""
    count, lo, hi = requests.selectExpr(
        "count(*)", f"min({range_col})", f"max({range_col})"
    ).first()
    return filter_by_keys(
        log.where(f"{range_col} >= {literal(lo)} AND {range_col} <= {literal(hi)}"),
        requests,
        count,
    )


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Drop duplicate deliveries, keeping one row per `response_id`."""
    return responses.dropDuplicates(["response_id"])


def get_latest_responses(responses: DataFrame, request_key: Sequence[str]) -> DataFrame:
    """Return the latest response per request, even if it is invalid. There is no fallback to an older one."""
    return (
        responses.groupBy(*request_key)
        .agg(*exprs(_LATEST_RESPONSE_EXPR))
        .select(*request_key, "answer.*")
    )


def join_latest_responses(
    requests: DataFrame, responses: DataFrame, request_key: Sequence[str]
) -> DataFrame:
    """Left join each distinct request to its latest response. Unmatched requests have null response columns."""
    return (
        responses.unionByName(
            requests.selectExpr(*request_key, "TRUE AS asked"), allowMissingColumns=True
        )
        .groupBy(*request_key)
        .agg(*exprs(_LATEST_RESPONSE_EXPR, "bool_or(asked) AS asked"))
        .where("asked")
        .select(*request_key, "answer.*")
    )


def parse_bodies(responses: DataFrame, schema: str, unless: str = "FALSE") -> DataFrame:
    """Add `payload`, the body parsed with `schema`, and `problem`, the reason a response is invalid.

    Rows matching the `unless` predicate are assumed to have a valid body and are not parsed.
    """
    return with_payload(
        responses, f"IF(status = 200 AND NOT ({unless}), body, NULL)", schema
    ).selectExpr(
        "*",
        f"""CASE WHEN response_id IS NULL THEN 'absent'
                 WHEN status IS NULL THEN 'no_connection'
                 WHEN status != 200 THEN 'http_error'
                 WHEN payload IS NULL AND NOT ({unless}) THEN 'not_json' END AS problem""",
    )
