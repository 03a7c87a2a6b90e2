"""Resolve ingestion run parameters to date ranges and find the days missing from the lake."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from wattlake.clock import as_utc
from wattlake.functions.sql import exprs
from wattlake.functions.time import day_end, day_start, explode_date_range, utc_day

AREA_DAY_KEY = ["area_id", "day"]

_HAS_ONLY_ONE_DATE = "(start_date IS NULL) != (end_date IS NULL)"


def get_default_run_days(now: datetime) -> list[date]:
    """Return the default days for a run without dates: yesterday and today in UTC."""
    today = as_utc(now).date()
    return [today - timedelta(1), today]


def rejected_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that specify only one of `start_date` and `end_date`."""
    return runs.where(_HAS_ONLY_ONE_DATE).selectExpr(
        "*", "'Give both dates or neither.' AS reason"
    )


def resolve_run_ranges(runs: DataFrame) -> DataFrame:
    """Resolve each run's `mode` and range of whole days, dropping rejected runs and empty ranges."""
    today = utc_day("requested_at")
    return (
        runs.where(f"NOT ({_HAS_ONLY_ONE_DATE})")
        .selectExpr(
            "run_id",
            "area_id",
            "requested_at",
            "IF(start_date IS NULL, 'daily', 'backfill') AS mode",
            f"{day_start(f'coalesce(start_date, date_sub({today}, 1))')} AS range_start",
            f"{day_end(f'coalesce(end_date, {today})')} AS range_end",
        )
        .where("range_start <= range_end")
    )


def with_day_bounds(days: DataFrame) -> DataFrame:
    """Add the `range_start` and `range_end` timestamps of each `day`."""
    return days.selectExpr(
        "*", f"{day_start()} AS range_start", f"{day_end()} AS range_end"
    )


def explode_run_days(runs: DataFrame) -> DataFrame:
    """Return one row per run and covered day, with that day's bounds."""
    days_expr = explode_date_range(utc_day("range_start"), utc_day("range_end"))
    return (
        resolve_run_ranges(runs)
        .selectExpr("run_id", f"{days_expr} AS day", "area_id", "mode")
        .selectExpr("*", f"{day_start()} AS day_start", f"{day_end()} AS day_end")
    )


def get_backfill_days(runs: DataFrame) -> DataFrame:
    """Return the distinct (area, day) pairs requested by backfill runs."""
    return (
        explode_run_days(runs)
        .where("mode = 'backfill'")
        .select(*AREA_DAY_KEY)
        .distinct()
    )


def get_stored_market_days(market: DataFrame) -> DataFrame:
    """Return the distinct (area, day) pairs that have market data."""
    return market.selectExpr("area_id", f"{utc_day()} AS day").distinct()


def get_stored_weather_days(weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the distinct (area, day) pairs that have weather data for at least one of the area's sites."""
    site_days = weather.selectExpr("site_id", f"{utc_day()} AS day").distinct()
    return site_days.join(sites, "site_id").select(*AREA_DAY_KEY).distinct()


def find_missing_days(
    runs: DataFrame, market: DataFrame, weather: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return the requested days missing from each dataset, with the number of runs that request them."""
    requested_days = (
        explode_run_days(runs)
        .groupBy(*AREA_DAY_KEY)
        .agg(*exprs("count(*) AS run_count"))
        .selectExpr("*", "explode(array('market', 'weather')) AS dataset")
    )
    market_days = get_stored_market_days(market).selectExpr("*", "'market' AS dataset")
    weather_days = get_stored_weather_days(weather, sites).selectExpr(
        "*", "'weather' AS dataset"
    )
    return requested_days.join(
        market_days.unionByName(weather_days),
        ["area_id", "dataset", "day"],
        "left_anti",
    )
