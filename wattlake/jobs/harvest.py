"""Landing stage of ingestion: fetch the raw responses for a table of runs without decoding them."""

from pyspark.sql import DataFrame

from wattlake.functions.sql import exprs
from wattlake.plans.market import expand_ranges_by_signal, plan_chunks
from wattlake.plans.runs import resolve_run_ranges
from wattlake.plans.weather import weather_requests
from wattlake.session import run_concurrently
from wattlake.sources.live import LiveSource
from wattlake.sources.responses import (
    CHUNK_REQUEST_KEY,
    INDEX_REQUEST_KEY,
    WEATHER_REQUEST_KEY,
)


def harvest(source: LiveSource, runs: DataFrame) -> DataFrame:
    """Fetch the required indexes, chunks and weather ranges, deduplicating requests across runs.

    Returns, per feed and area, the number of `requests`, the total `attempts`, and the number of requests
    whose final status was `ok` or `failed`.
    """
    ranges = resolve_run_ranges(runs)

    def fetch_market() -> DataFrame:
        signal_ranges = expand_ranges_by_signal(ranges, source.catalog)
        indexes = source.indexes(signal_ranges)
        chunks = source.chunks(
            plan_chunks(signal_ranges, indexes).where("chunk_ms IS NOT NULL")
        )
        return _summarize_requests("index", indexes, INDEX_REQUEST_KEY).unionByName(
            _summarize_requests("chunk", chunks, CHUNK_REQUEST_KEY)
        )

    def fetch_weather() -> DataFrame:
        attempts = source.weather_ranges(weather_requests(ranges, source.sites))
        return _summarize_requests(
            "weather",
            attempts.join(source.sites, "site_id"),
            ["area_id", *WEATHER_REQUEST_KEY],
        )

    return DataFrame.unionByName(
        *run_concurrently(runs.sparkSession, fetch_market, fetch_weather)
    )


def _summarize_requests(
    feed: str, attempts: DataFrame, request_key: list[str]
) -> DataFrame:
    requests = attempts.groupBy(*request_key).agg(
        *exprs(
            "count(*) AS attempts",
            "max(struct(fetched_at, response_id, status)).status <=> 200 AS ok",
        )
    )
    return requests.groupBy(*exprs(f"'{feed}' AS feed", "area_id")).agg(
        *exprs(
            "count(*) AS requests",
            "sum(attempts) AS attempts",
            "count_if(ok) AS ok",
            "count_if(NOT ok) AS failed",
        )
    )
