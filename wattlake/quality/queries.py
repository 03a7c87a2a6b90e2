"""Data quality reports for the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattlake import clock
from wattlake.quality import audits, plausibility, profiles, responses
from wattlake.session import new_run_path
from wattlake.sources.tables import Tables


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report physically impossible current values, which reach the warehouse and models unfiltered."""
    tables = Tables(spark, data_dir)
    market = plausibility.find_implausible_market_values(tables.market, tables.catalog)
    return market.unionByName(
        plausibility.find_implausible_weather_values(tables.weather, tables.sites)
    )


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ingested data per area and dataset: row and null counts, series and time range."""
    tables = Tables(spark, data_dir)
    return profiles.profile_by_area(tables.market, tables.weather, tables.sites)


def approx_lake_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's distinct series and observations without deduplicating the lake."""
    tables = Tables(spark, data_dir)
    return profiles.sketch_by_year(tables.market, tables.weather)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every range of missing hours within a market series, so it can be refetched or flagged."""
    tables = Tables(spark, data_dir)
    return audits.find_series_gaps(tables.market, tables.catalog)


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, size and delay of source revisions for each market series."""
    return audits.summarise_revisions(Tables(spark, data_dir).market)


def residual_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours where published residual load differs from consumption minus wind and solar."""
    return audits.find_residual_load_mismatches(Tables(spark, data_dir).market)


def lake_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify a backfill by comparing the market lake with the source's latest chunks, hour by hour."""
    tables = Tables(spark, data_dir)
    return audits.reconcile(tables.chunk_responses, tables.market, tables.catalog)


def quarter_hour_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring quarter-hourly chunks to hours and set them beside the lake's hourly values."""
    tables = Tables(spark, data_dir)
    return audits.roll_up_quarter_hours(
        tables.chunk_responses, tables.market, tables.catalog
    )


def response_quarantine(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Validate every landed response, quarantine the invalid ones and return them with a reason."""
    _, quarantined = responses.quarantine(
        Tables(spark, data_dir).source, new_run_path(spark, root, "responses")
    )
    return quarantined.select("feed", "response_id", "fetched_at", "status", "reason")


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's daily counts of successful, rate-limited and failed fetch attempts."""
    return responses.compute_daily_reliability(Tables(spark, data_dir).source)
