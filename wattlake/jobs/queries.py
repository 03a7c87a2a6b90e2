"""Run the ingestion jobs against a data directory, replaying its response logs instead of calling the web sources.

Jobs write to the lake at `root` (a new one by default), which is layered over the directory's observations.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattlake import clock
from wattlake.catalog import SOLAR
from wattlake.functions.sql import literal
from wattlake.functions.time import utc_day
from wattlake.jobs import exports
from wattlake.jobs.backfill import backfill, backfill_runs
from wattlake.jobs.refetch import refetch, backfill_weather_archive
from wattlake.plans.market import expand_ranges_by_signal, plan_chunks
from wattlake.plans.runs import get_backfill_days, resolve_run_ranges
from wattlake.session import materialize, new_run_path, run_concurrently, new_work_path
from wattlake.sources.lake import Lake, latest_market_rows
from wattlake.sources.tables import Tables


def weather_archive_topup(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    now: datetime = clock.DAILY_RUN
) -> DataFrame:
    """Backfill archive weather for days that still use forecasts, and return their old and new hourly values."""
    tables = Tables(spark, data_dir)
    return backfill_weather_archive(tables.lake(root), tables.source, tables.sites, now)


def time_order(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Export all market observations, globally sorted by time."""
    return exports.export_in_time_order(
        Tables(spark, data_dir).market, new_run_path(spark, root, "export")
    )


def observation_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union generation, consumption, price and weather observations into one long-format table."""
    tables = Tables(spark, data_dir)
    return exports.union_observations(tables.market, tables.weather, tables.sites)
