"""Client for the public market and weather APIs. Every attempt is written to a response log before it is read."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wattlake import schemas
from wattlake.catalog import WEATHER_VARIABLES, Catalog
from wattlake.functions.sql import literal
from wattlake.operators.stretches import find_consecutive_runs
from wattlake.session import write_table
from wattlake.sources.http import Fetcher
from wattlake.sources.market import CHUNK_PATH_EXPR, INDEX_PATH_EXPR, REGION_CODE_EXPR
from wattlake.sources.responses import (
    CHUNK_REQUEST_KEY,
    INDEX_REQUEST_KEY,
    WEATHER_REQUEST_KEY,
)

# Public base URLs of the market API and the two weather API endpoints.
MARKET_URL = "https://www.smard.de/app/chart_data"
WEATHER_ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"
WEATHER_FORECAST_URL = "https://api.open-meteo.com/v1/forecast"

# Maximum number of consecutive days batched into one request per site. Keeps a response body near 100 KB.
MAX_REQUEST_DAYS = 92


@dataclass(frozen=True)
class LiveSource:
    """Sends requests to the live APIs and appends every attempt to the three response logs in `log_folder`."""

    log_folder: str
    areas: DataFrame
    sites: DataFrame
    catalog: Catalog
    fetcher: Fetcher = Fetcher()
    market_url: str = MARKET_URL
    archive_url: str = WEATHER_ARCHIVE_URL
    forecast_url: str = WEATHER_FORECAST_URL

    def indexes(self, requests: DataFrame) -> DataFrame:
        """Fetch each distinct index."""
        return self._land(
            "index_responses",
            self.with_market_url(requests.select(INDEX_REQUEST_KEY).distinct()),
        )

    def chunks(self, requests: DataFrame) -> DataFrame:
        """Fetch each distinct chunk."""
        return self._land(
            "chunk_responses",
            self.with_market_url(requests.select(CHUNK_REQUEST_KEY).distinct()),
        )

    def weather_ranges(self, requests: DataFrame) -> DataFrame:
        """Fetch each distinct weather request."""
        return self._land(
            "weather_responses",
            self.with_weather_url(requests.select(WEATHER_REQUEST_KEY).distinct()),
        )

    def weather_days(self, days: DataFrame) -> DataFrame:
        """Fetch weather for `days`, batching consecutive days into requests of at most `MAX_REQUEST_DAYS`."""
        batches = days.selectExpr(
            "site_id",
            "endpoint",
            "day",
            f"unix_date(day) DIV {MAX_REQUEST_DAYS} AS batch",
        )
        runs = find_consecutive_runs(
            batches.distinct(), ["site_id", "endpoint", "batch"], "unix_date(day)"
        )
        date_exprs = (
            f"date_from_unix_date(run_{bound}) AS {bound}_date"
            for bound in ("start", "end")
        )
        return self.weather_ranges(runs.selectExpr("*", *date_exprs))

    def with_market_url(self, requests: DataFrame) -> DataFrame:
        """Add a `url` column: the chunk URL if `requests` has a `chunk_ms` column, otherwise the index URL."""
        path_expr = (
            CHUNK_PATH_EXPR if "chunk_ms" in requests.columns else INDEX_PATH_EXPR
        )
        return (
            self.catalog.tag(requests)
            .join(self.areas, "area_id")
            .selectExpr(
                "*",
                f"replace(url_encode({REGION_CODE_EXPR}), '+', '%20') AS region_code",
            )
            .selectExpr(
                *requests.columns,
                f"concat({literal(self.market_url)}, '/', {path_expr}) AS url",
            )
        )

    def with_weather_url(self, requests: DataFrame) -> DataFrame:
        """Add a `url` column to weather requests."""
        template = "%s?latitude=%s&longitude=%s&start_date=%s&end_date=%s&hourly=%s&timezone=UTC&utc_offset_seconds=0"
        format_args = (
            f"IF(endpoint = 'archive', {literal(self.archive_url)}, {literal(self.forecast_url)})",
            *(
                f"string({name})"
                for name in ("latitude", "longitude", "start_date", "end_date")
            ),
            literal(",".join(WEATHER_VARIABLES)),
        )
        return requests.join(self.sites, "site_id").selectExpr(
            *requests.columns,
            f"format_string('{template}', {', '.join(format_args)}) AS url",
        )

    def _land(self, log_name: str, requests: DataFrame) -> DataFrame:
        attempts = self.fetcher.fetch(requests).selectExpr(
            "*",
            f"xxhash64({', '.join(requests.columns)}, fetched_at, status) AS response_id",
        )
        path = f"{self.log_folder}/{log_name}.parquet/fetch={uuid.uuid4().hex}"
        return write_table(
            attempts.select(schemas.column_names(schemas.SCHEMAS_BY_TABLE[log_name])),
            path,
        )
