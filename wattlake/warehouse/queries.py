"""Queries that compute the warehouse tables from the raw observations in a data folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattlake import clock
from wattlake.functions.sql import literal
from wattlake.session import materialize, new_work_path
from wattlake.sources.lake import Lake
from wattlake.sources.partitioned import DAILY, PartitionLayout
from wattlake.sources.tables import Tables
from wattlake.warehouse import marts, staging
from wattlake.warehouse.price_mart import PriceMart


def stg_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return generation and consumption, deduplicated to one row per area, signal and hour."""
    tables = Tables(spark, data_dir)
    return staging.stage_generation(tables.market, tables.catalog)


def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home day-ahead prices, deduplicated to one row per area and hour."""
    return staging.stage_prices(Tables(spark, data_dir).market)


def stg_neighbour_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-ahead prices of neighbouring zones, deduplicated to one row per area, zone and hour."""
    tables = Tables(spark, data_dir)
    return staging.stage_neighbour_prices(tables.market, tables.catalog)


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weather row per site, variable and hour, preferring non-null values and archive data."""
    return staging.stage_weather(Tables(spark, data_dir).weather).drop("ingested_at")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with seasons, German national holidays and working days."""
    return marts.build_calendar(Tables(spark, data_dir).market)


def fct_energy_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly generation by source, with each source's share of the hourly total."""
    tables = Tables(spark, data_dir)
    return marts.build_energy_generation(
        staging.get_current_market(tables.market, aligned=True), tables.catalog
    )


def fct_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly day-ahead prices with rolling 24-hour and 7-day means."""
    return marts.with_rolling_price_stats(
        staging.get_home_prices(Tables(spark, data_dir).market)
    )


def fct_price_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly price spread between each neighbouring zone and the home zone."""
    tables = Tables(spark, data_dir)
    return marts.price_spreads(
        staging.get_current_market(tables.market, aligned=True), tables.catalog
    )


def fct_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather values pivoted to one wide row per area and hour."""
    tables = Tables(spark, data_dir)
    return marts.build_weather_features(
        staging.get_current_weather(tables.weather, tables.sites)
    )


def fct_ml_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast targets with calendar, lagged market and weather features, free of target leakage."""
    tables = Tables(spark, data_dir)
    current = staging.get_current_market(
        marts.select_feature_signals(tables.market, tables.catalog), aligned=True
    )
    return marts.build_ml_features(
        marts.build_hourly_market(current, tables.catalog),
        fct_weather_features(spark, data_dir),
    )


def neighbour_spread_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each neighbouring zone's price spread lagged by 24 hours, for every row of the feature table."""
    tables = Tables(spark, data_dir)
    return marts.build_spread_lags(
        staging.get_current_market(tables.market, aligned=True), tables.catalog
    )


def incremental_price_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    last_merge: datetime = clock.LAST_MERGE,
    layout: PartitionLayout = DAILY,
) -> DataFrame:
    """Build the price mart as of `last_merge`, refresh it with later loads and flag the affected rows."""
    tables = Tables(spark, data_dir)
    mart = PriceMart(spark, new_work_path(spark, "price-mart"), layout)
    mart.build(tables.market.where(f"ingested_at < {literal(last_merge)}"))
    mart.refresh(tables.market.where(f"ingested_at >= {literal(last_merge)}"))
    return mart.table.read().selectExpr(
        "area_id",
        "ts",
        "price",
        "avg_24h",
        "avg_7d",
        f"revised_at >= {literal(last_merge)} AS affected",
    )
