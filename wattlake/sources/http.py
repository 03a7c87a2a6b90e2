"""Fetch a DataFrame of URLs on the executors, with bounded concurrency, rate limiting and exponential backoff."""

import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Transport = Callable[[str, float], tuple[int | None, str | None]]

RATE_LIMITED = 429
FIRST_SERVER_ERROR = 500

_ATTEMPT_SCHEMA = pa.schema(
    [
        ("fetched_at", pa.timestamp("us", "UTC")),
        ("status", pa.int32()),
        ("body", pa.string()),
    ]
)
_ATTEMPTS_PER_BATCH = 256


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Send a GET request and return `(status, body)`, or `(None, None)` if no complete response is received."""
    try:
        try:
            response = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff policy for rate-limited requests, server errors and connection failures."""

    attempts: int = 3
    rate_limit_wait_seconds: int = 5
    error_wait_seconds: int = 1

    def wait_seconds(self, status: int | None, attempt: int) -> int | None:
        """Return the backoff after the given attempt (1-based), or None if the request should not be retried."""
        is_transient = (
            status is None or status == RATE_LIMITED or status >= FIRST_SERVER_ERROR
        )
        if not is_transient or attempt >= self.attempts:
            return None
        initial_backoff = (
            self.rate_limit_wait_seconds
            if status == RATE_LIMITED
            else self.error_wait_seconds
        )
        return initial_backoff * 2 ** (attempt - 1)


@dataclass(frozen=True)
class Fetcher:
    """Distributed HTTP client. `connections` and `requests_per_second` are cluster-wide limits for each fetch."""

    transport: Transport = http_get
    policy: RetryPolicy = RetryPolicy()
    timeout_seconds: float = 30
    connections: int = 4
    requests_per_second: float = 8
    sleep: Callable[[float], None] = time.sleep

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch each row's `url` and return one row per attempt, adding `fetched_at`, `status` and `body`.

        Every evaluation of the result resends the requests, so materialize it before use.
        """
        output_schema = (
            f"{requests.schema.toDDL()}, fetched_at TIMESTAMP, status INT, body STRING"
        )
        return requests.repartition(self.connections, "url").mapInArrow(
            self._fetch_batches, output_schema
        )

    def tries(self, url: str) -> Iterator[dict]:
        """Yield each attempt of a request, throttled so that all connections combined stay within the rate limit."""
        for attempt in range(1, self.policy.attempts + 1):
            start_time = time.monotonic()
            status, body = self.transport(url, self.timeout_seconds)
            yield {"fetched_at": datetime.now(UTC), "status": status, "body": body}
            backoff = self.policy.wait_seconds(status, attempt)
            throttle_delay = self.connections / self.requests_per_second - (
                time.monotonic() - start_time
            )
            self.sleep(max(backoff or 0, throttle_delay))
            if backoff is None:
                return

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            attempts = (
                (i, attempt)
                for i, url in enumerate(batch["url"].to_pylist())
                for attempt in self.tries(url)
            )
            for group in batched(attempts, _ATTEMPTS_PER_BATCH):
                requests = batch.take([i for i, _ in group])
                results = pa.RecordBatch.from_pylist(
                    [attempt for _, attempt in group], _ATTEMPT_SCHEMA
                )
                yield pa.record_batch(
                    requests.columns + results.columns,
                    requests.schema.names + _ATTEMPT_SCHEMA.names,
                )
