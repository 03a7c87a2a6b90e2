"""Tests for HTTP fetching. Transports are stubbed, so no test opens a network connection."""

import io
import urllib.error
import urllib.request
import urllib.response
from datetime import date

import pytest

from tests.rows import DAY, make_dataframe, collect_sorted
from wattlake import germany, schemas
from wattlake.sources.http import Fetcher, http_get
from wattlake.sources.live import LiveSource
from wattlake.sources.tables import Tables


@pytest.mark.parametrize(
    ("statuses", "waits"),
    [
        ([429, 503, 200], [5, 2]),
        ([500, 500, 500], [1, 2]),
        ([None, 429, 429], [1, 10]),
        ([404], []),
        ([200], []),
    ],
)
def test_retries_only_transient_failures(statuses, waits):
    status_iter = iter([*statuses, 200])
    sleep_calls = []
    fetcher = Fetcher(
        lambda url, timeout: (next(status_iter), ""),
        requests_per_second=float("inf"),
        sleep=sleep_calls.append,
    )
    assert [attempt["status"] for attempt in fetcher.tries("url")] == statuses
    assert sleep_calls == [*waits, 0]


def test_connections_share_the_rate_limit():
    sleep_calls, timeouts = [], []

    def transport(url: str, timeout: float):
        timeouts.append(timeout)
        return 200, ""

    list(
        Fetcher(
            transport, connections=6, requests_per_second=2, sleep=sleep_calls.append
        ).tries("url")
    )
    assert (sleep_calls, timeouts) == ([pytest.approx(3, abs=0.5)], [30])


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (
            urllib.response.addinfourl(io.BytesIO("°C".encode()), {}, "url", 200),
            (200, "°C"),
        ),
        (
            urllib.error.HTTPError("url", 429, "", {}, io.BytesIO(b"slow down")),
            (429, "slow down"),
        ),
        (urllib.error.URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_status_and_body_on_success_and_failure(
    monkeypatch, outcome, expected
):
    def fake_urlopen(url: str, timeout: float):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get("url", 30) == expected


@pytest.fixture
def source(spark, tmp_path):
    """Return a LiveSource whose transport echoes the URL and always responds with 503 for the price index."""
    fetcher = Fetcher(
        lambda url, timeout: (503 if "DE-LU/index" in url else 200, url),
        sleep=lambda seconds: None,
    )
    areas = make_dataframe(spark, schemas.MARKET_AREAS, germany.AREAS)
    sites = make_dataframe(spark, schemas.WEATHER_SITES, germany.SITES)
    return LiveSource(
        str(tmp_path),
        areas,
        sites,
        germany.CATALOG,
        fetcher,
        "market",
        "archive",
        "forecast",
    )


def test_deduplicates_market_requests_and_logs_every_attempt(spark, source):
    schema = "area_id BIGINT, filter_id BIGINT, resolution STRING, chunk_ms BIGINT"
    requests = make_dataframe(
        spark,
        schema,
        [(1, 4067, "hour", 5), (1, 4067, "hour", 5), (1, 4169, "quarter-hour", 6)],
    )
    source.indexes(requests)
    assert collect_sorted(source.chunks(requests), "body") == [
        ("market/4067/DE/4067_DE_hour_5.json",),
        ("market/4169/DE-LU/4169_DE-LU_quarter-hour_6.json",),
    ]
    log_df = Tables(spark, source.log_folder).index_responses.dropDuplicates(
        ["response_id"]
    )
    assert collect_sorted(log_df, "status", "body") == [
        (200, "market/4067/DE/index_hour.json"),
        *[(503, "market/4169/DE-LU/index_quarter-hour.json")] * 3,
    ]


def test_batches_consecutive_weather_days_into_one_request(spark, source):
    start_date = date(2024, 1, 10)
    days = [(3, "archive", start_date + offset * DAY) for offset in (0, 1, 1, 3)] + [
        (3, "forecast", start_date)
    ]
    urls = collect_sorted(
        source.weather_days(
            make_dataframe(spark, "site_id BIGINT, endpoint STRING, day DATE", days)
        ),
        "body",
    )
    url_template = (
        "{}?latitude=48.13&longitude=11.58&start_date=2024-01-{}&end_date=2024-01-{}"
        "&hourly=wind_speed_100m,wind_direction_100m,shortwave_radiation,cloud_cover,temperature_2m"
        "&timezone=UTC&utc_offset_seconds=0"
    )
    expected_requests = [("archive", 10, 11), ("archive", 13, 13), ("forecast", 10, 10)]
    assert urls == [(url_template.format(*request),) for request in expected_requests]
