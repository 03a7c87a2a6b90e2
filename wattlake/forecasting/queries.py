"""Forecasting queries over a data folder. Models are saved to the registry at `root` (a new one by default)."""

from collections.abc import Collection
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattlake import clock
from wattlake.forecasting import baselines, inference
from wattlake.forecasting.registry import latest_runs
from wattlake.functions.sql import literal
from wattlake.functions.time import day_start, timestamp_in_days, utc_day, within_days
from wattlake.jobs.outlook import run_daily_forecast
from wattlake.session import materialize, run_concurrently, new_work_path
from wattlake.sources.partitioned import collect_distinct_days
from wattlake.sources.tables import Tables
from wattlake.warehouse import marts, staging
from wattlake.warehouse import queries as warehouse


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the naive daily price baselines that every price model must beat."""
    return baselines.score_naive_prices(Tables(spark, data_dir).market)


def published_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the source's published generation forecasts against actual output."""
    tables = Tables(spark, data_dir)
    return baselines.score_published_forecasts(tables.market, tables.catalog)


def weather_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the weather forecasts used for inference against the archive weather used for training."""
    return baselines.score_weather_forecasts(Tables(spark, data_dir).weather)


def model_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest version, evaluation metrics and training time from the training log."""
    return latest_runs(Tables(spark, data_dir).model_runs)


def _weather_features(tables: Tables, predicate: str) -> DataFrame:
    return marts.build_weather_features(
        staging.get_current_weather(tables.weather.where(predicate), tables.sites)
    )


def _weather_features_for_day(tables: Tables, day: date) -> DataFrame:
    return _weather_features(tables, within_days(day, day))
