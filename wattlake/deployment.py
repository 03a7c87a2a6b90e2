"""A deployment: one data folder and its associated lake, warehouse and model registry."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wattlake.forecasting import training
from wattlake.forecasting.registry import Registry
from wattlake.functions.sql import literal
from wattlake.jobs.feeds import MarketFeed, WeatherFeed
from wattlake.jobs.ingest import ingest
from wattlake.jobs.morning import morning_run
from wattlake.jobs.outlook import run_daily_forecast
from wattlake.jobs.refetch import backfill_weather_archive
from wattlake.jobs.revisions import repair_market
from wattlake.jobs.scans import scan_market, scan_weather
from wattlake.plans.market import expand_ranges_by_signal
from wattlake.plans.weather import weather_requests
from wattlake.sources.http import Fetcher
from wattlake.sources.live import LiveSource
from wattlake.sources.tables import Tables
from wattlake.warehouse.build import Warehouse
from wattlake.warehouse.database import Database, publish_warehouse


class Deployment:
    """Runs the scheduled and manual jobs for all areas in a data folder, as of `now`.

    All output is written under `root`, which defaults to the data folder. If a `fetcher` is given, the
    live APIs are called; otherwise responses are replayed from the folder's response logs.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        now: datetime,
        root: str | None = None,
        fetcher: Fetcher | None = None,
    ):
        self.tables = tables = Tables(spark, data_dir)
        self.now = now
        self.root = root or tables.folder
        self.source = tables.source
        if fetcher:
            self.source = LiveSource(
                self.root, tables.areas, tables.sites, tables.catalog, fetcher
            )
        self.market_feed = MarketFeed(self.source, tables.catalog)
        self.weather_feed = WeatherFeed(self.source, tables.sites, now)
        self.lake = tables.lake(self.root)
        self.warehouse = Warehouse(
            spark, f"{self.root}/warehouse", tables.catalog, tables.sites
        )
        self.registry = Registry(spark, f"{self.root}/models")

    def read_market(
        self,
        start: datetime,
        end: datetime,
        signal: str | None = None,
        resolution: str = "hour",
    ) -> DataFrame:
        """Read one or all signals from the source for an inclusive time range, without storing them."""
        catalog = self.tables.catalog.only(signal) if signal else self.tables.catalog
        scan = scan_market(
            self.source,
            expand_ranges_by_signal(self._ranges(start, end), catalog, resolution),
            ["area_id"],
        )
        self.lake.reports.file_failures("dropped_market_reads", scan.failures)
        return scan.rows.orderBy("ts", "area_id", "signal")

    def read_weather(self, start: datetime, end: datetime) -> DataFrame:
        """Read weather for all sites from the source for the days in a time range, without storing it."""
        scan = scan_weather(
            self.source,
            weather_requests(self._ranges(start, end), self.tables.sites),
            ["area_id"],
        )
        self.lake.reports.file_failures("dropped_weather_reads", scan.failures)
        return scan.rows

    def ingest(
        self,
        start_date: date | None = None,
        end_date: date | None = None,
        overwrite: bool = False,
    ) -> None:
        """Backfill or overwrite a date range, or refresh yesterday and today if no dates are given."""
        feeds = [self.market_feed, self.weather_feed]
        ingest(
            self.lake,
            feeds,
            self.tables.areas,
            self.now,
            start_date,
            end_date,
            overwrite,
        )

    def top_up(self) -> DataFrame:
        """Backfill archive weather for stored days that still use forecast values."""
        return backfill_weather_archive(
            self.lake, self.source, self.tables.sites, self.now
        )

    def repair(self) -> DataFrame:
        """Refetch the stored market days that have missing or null hours."""
        series = expand_ranges_by_signal(self.tables.areas, self.tables.catalog)
        return repair_market(self.lake, self.source, self.tables.catalog, series)

    def refresh(self) -> DataFrame:
        """Update the warehouse from the lake and run its data quality tests."""
        return self.warehouse.catch_up(self.lake, self.now)

    def retrain(self) -> DataFrame:
        """Retrain and register the price, wind and solar models on the warehouse's feature table."""
        return training.retrain(
            self.warehouse.table("fct_ml_features").read(), self.registry, self.now
        )

    def morning(self) -> DataFrame:
        """Run the daily pipeline: ingest, refresh, retrain on Mondays, and deliver the daily overview."""
        feeds = [
            (feed, self.tables.areas) for feed in (self.market_feed, self.weather_feed)
        ]
        return morning_run(self.lake, feeds, self.warehouse, self.registry, self.now)

    def forecast(self, day: date) -> DataFrame:
        """Forecast prices and generation for a day using the latest models and weather data."""
        return run_daily_forecast(
            self.lake,
            self.weather_feed,
            self.registry,
            self.tables.catalog,
            self.tables.areas,
            day,
        )

    def publish(self, url: str) -> DataFrame:
        """Publish the warehouse's changed days to the database at a JDBC URL."""
        return publish_warehouse(self.warehouse, Database(self.tables.spark, url))

    def _ranges(self, start: datetime, end: datetime) -> DataFrame:
        bounds = {"range_start": start, "range_end": end, "requested_at": self.now}
        return self.tables.areas.selectExpr(
            "area_id", *(f"{literal(ts)} AS {name}" for name, ts in bounds.items())
        )
