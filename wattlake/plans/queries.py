"""Ingestion plans for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wattlake.plans.market import (
    expand_ranges_by_signal,
    build_index_requests,
    plan_chunks,
)
from wattlake.plans.runs import (
    find_missing_days,
    rejected_runs,
    explode_run_days,
    resolve_run_ranges,
)
from wattlake.sources.tables import Tables


def run_day_spine(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Return each run's mode and the days it must ingest. Runs with only one date are reported as rejected."""
    tables = Tables(spark, data_dir)
    tables.reports(root).file_failures("rejected_runs", rejected_runs(tables.runs))
    return explode_run_days(tables.runs)


def pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested days that are missing from each dataset in the lake."""
    tables = Tables(spark, data_dir)
    return find_missing_days(tables.runs, tables.market, tables.weather, tables.sites)


def market_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index request for every area and catalog signal."""
    tables = Tables(spark, data_dir)
    return build_index_requests(tables.areas, tables.catalog)


def chunk_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly chunks that overlap each run's range, including the one that starts before it."""
    tables = Tables(spark, data_dir)
    requests = expand_ranges_by_signal(resolve_run_ranges(tables.runs), tables.catalog)
    plan = plan_chunks(requests, tables.source.indexes(requests))
    return plan.where("chunk_ms IS NOT NULL").selectExpr(
        "run_id",
        "signal",
        "chunk_ms",
        "chunk_ms < unix_millis(range_start) AS starts_early",
    )
