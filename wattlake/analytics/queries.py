"""Analytics queries over the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattlake import clock
from wattlake.analytics import (
    demand,
    generation,
    history,
    load_shapes,
    prices,
    trading,
    weather,
)
from wattlake.functions.time import within_days
from wattlake.session import new_run_path
from wattlake.sources.tables import Tables


def daily_summary(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Return the daily generation mix, renewable share and mean price, optionally for a single day."""
    tables = Tables(spark, data_dir)
    observations = tables.market.where(within_days(day, day)) if day else tables.market
    return generation.daily_mix(observations, tables.catalog)


def local_day_summary(
    spark: SparkSession, data_dir: str, *, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Return generation, renewable share and price by local day, accounting for DST transitions."""
    tables = Tables(spark, data_dir)
    return generation.local_daily_overview(tables.market, tables.catalog, zone)


def energy_mix_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly energy mix, with sources ranked by output."""
    tables = Tables(spark, data_dir)
    return generation.monthly_mix(tables.market, tables.catalog)


def renewable_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly renewable share and its year-over-year change."""
    tables = Tables(spark, data_dir)
    return generation.yearly_renewable_share(tables.market, tables.catalog)


def seasonal_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean generation by source and month of year, across all years."""
    tables = Tables(spark, data_dir)
    return generation.mean_by_month_of_year(tables.market, tables.catalog)


def recent_generation(
    spark: SparkSession, data_dir: str, *, as_of: date = clock.LAST_COMPLETE_DAY
) -> DataFrame:
    """Return daily generation by source for the last 30 days."""
    tables = Tables(spark, data_dir)
    return generation.recent_daily_generation(tables.market, tables.catalog, as_of)


def renewable_vs_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's renewable share with a baseline of prior days in the same season."""
    tables = Tables(spark, data_dir)
    return generation.renewable_share_vs_season(tables.market, tables.catalog)


def kpi_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly load, price and renewable share with the same month of the prior year."""
    tables = Tables(spark, data_dir)
    return generation.monthly_kpis(tables.market, tables.catalog)


def generation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a batch of requests for hourly generation by date range and source."""
    tables = Tables(spark, data_dir)
    return history.get_generation_history(
        tables.history_requests, tables.market, tables.catalog
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a batch of requests for day-ahead prices and their rolling means by date range."""
    tables = Tables(spark, data_dir)
    return history.get_price_history(tables.history_requests, tables.market)


def consumption_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand by season, day type and hour, with hours ranked by mean load."""
    return demand.hourly_profile(Tables(spark, data_dir).market)


def surplus_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly renewable surplus or deficit, with a grid stress flag."""
    tables = Tables(spark, data_dir)
    return demand.renewable_balance(tables.market, tables.catalog)


def grid_stress_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration and residual load of each grid stress episode."""
    return demand.stress_episodes(Tables(spark, data_dir).market)


def load_shape_clusters(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Cluster days into four typical load shapes and write the centroids."""
    market = Tables(spark, data_dir).market
    return load_shapes.cluster_days(
        market, new_run_path(spark, root, "load-shape-centres")
    ).days


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact box-plot statistics of the day-ahead price by area and season."""
    return prices.seasonal_box_plot(Tables(spark, data_dir).market)


def approx_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate seasonal price quantiles across all areas, avoiding a full sort."""
    tables = Tables(spark, data_dir)
    return prices.seasonal_quantile_sketch(tables.market, tables.catalog)


def recent_prices(
    spark: SparkSession, data_dir: str, *, as_of: date = clock.LAST_COMPLETE_DAY
) -> DataFrame:
    """Return the daily mean price and 7-day rolling mean for the last 30 days."""
    return prices.recent_daily_prices(Tables(spark, data_dir).market, as_of)


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours whose price is more than three standard deviations above the preceding week's mean."""
    return prices.find_spikes(Tables(spark, data_dir).market)


def price_spike_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price spike rate by season, day type and hour."""
    return prices.spike_patterns(Tables(spark, data_dir).market)


def spike_free_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mean price after iteratively removing spikes."""
    return prices.monthly_mean_without_spikes(Tables(spark, data_dir).market)


def negative_price_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive negative-price hours, with the renewable energy produced in each."""
    tables = Tables(spark, data_dir)
    return prices.negative_episodes(tables.market, tables.catalog)


def price_by_renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-ahead price statistics bucketed by renewable share of generation."""
    tables = Tables(spark, data_dir)
    return prices.prices_by_renewable_share(tables.market, tables.catalog)


def spread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily price spreads between the home zone and each neighbouring zone."""
    tables = Tables(spark, data_dir)
    return trading.daily_spreads(tables.market, tables.catalog)


def export_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each neighbouring zone has the highest price premium, by season and hour of day."""
    tables = Tables(spark, data_dir)
    return trading.best_export_zones(tables.market, tables.catalog)


def best_selling_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-priced hours per day, for timing market sales."""
    return trading.top_price_hours(Tables(spark, data_dir).market)


def capture_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source's capture price with the monthly mean price."""
    tables = Tables(spark, data_dir)
    return trading.monthly_capture_prices(tables.market, tables.catalog)


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each site's weather with its area's wind output, solar output and demand."""
    tables = Tables(spark, data_dir)
    return weather.correlations(tables.market, tables.weather, tables.sites)
