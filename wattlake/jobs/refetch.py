"""Refetch days that are already stored, to ingest late revisions and backfill archive weather.

Both jobs swap in whole partitions from a staged copy, so they can recover from an interruption. Data that was not
refetched is left unchanged.
"""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from wattlake.clock import as_utc
from wattlake.functions.sql import exprs, literal
from wattlake.functions.time import day_start, utc_day
from wattlake.jobs.feeds import Feed
from wattlake.jobs.scans import scan_weather_days
from wattlake.operators.joins import filter_by_keys, force_shuffle_join, split_by_keys
from wattlake.plans.runs import AREA_DAY_KEY
from wattlake.plans.weather import ARCHIVE_LAG_HOURS
from wattlake.session import materialize
from wattlake.sources.lake import Lake
from wattlake.sources.partitioned import collect_distinct_days
from wattlake.sources.responses import Source
from wattlake.warehouse.staging import (
    WEATHER_SERIES_KEY,
    find_days_using_forecasts,
    stage_weather,
)

SITE_KEY = ["site_id"]

_SUMMARY_AGGREGATES = (
    "count(*) AS row_count",
    "count_if(value IS NULL) AS null_values",
    "sum(abs(value)) AS value_sum",
)


def refetch(lake: Lake, feed: Feed, requested: DataFrame) -> DataFrame:
    """Fetch and upsert the requested areas and days. A fetched row replaces all stored rows with the same key.

    Returns one row per requested area and day, with the counts `fetched_rows` and `replaced_rows` and the table's
    statistics after the write: `row_count`, `null_values` and `value_sum` (the sum of absolute values).
    """
    table = lake.table(feed.dataset)
    table.finish_rewrites()
    requested = materialize(requested.select(*AREA_DAY_KEY).distinct())
    scan = feed.fetch(requested)
    lake.reports.file_failures(f"dropped_{feed.dataset}_series", scan.failures)
    fetched = materialize(scan.rows)
    days = collect_distinct_days(fetched, "day")
    affected, unaffected = table.read_to_change(
        days, materialize(table.series_days(fetched, [table.owner]))
    )
    outdated, unmatched = split_by_keys(affected, fetched.select(*feed.key))
    replaced_counts = materialize(
        _aggregate_by_area_day(feed.locate(outdated), "count(*) AS replaced_rows")
    )
    if days:
        table.rewrite(
            unmatched.unionByName(unaffected).unionByName(
                fetched.select(*table.columns)
            )
        )

    table_stats = filter_by_keys(
        _aggregate_by_area_day(
            feed.locate(table.read(collect_distinct_days(requested, "day"))),
            *_SUMMARY_AGGREGATES,
        ),
        requested,
    )
    metric_dfs = [
        _aggregate_by_area_day(fetched, "count(*) AS fetched_rows"),
        replaced_counts,
        table_stats,
    ]
    metrics = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        metric_dfs,
        requested,
    )
    metric_cols = metrics.drop(*AREA_DAY_KEY).columns
    totals = _aggregate_by_area_day(
        metrics, *(f"coalesce(sum({name}), 0) AS {name}" for name in metric_cols)
    )
    report = totals.selectExpr(
        "area_id", f"{literal(feed.dataset)} AS dataset", "day", *metric_cols
    )
    return lake.reports.file("refetched_days", report)


def backfill_weather_archive(
    lake: Lake, source: Source, sites: DataFrame, now: datetime
) -> DataFrame:
    """Backfill archive rows for `sites` on days that still use forecasts but are now covered by the archive.

    Returns the preferred row for each hour of those days, with its `previous_value` and `previous_endpoint`.
    Existing rows are never deleted, and responses with no changes are not written again.
    """
    table = lake.weather
    table.finish_rewrites()
    cutoff = as_utc(now) - timedelta(hours=ARCHIVE_LAG_HOURS)
    in_archive_range = f"ts < {literal(cutoff + timedelta(1))} AND {day_start(utc_day())} < {literal(cutoff)}"
    days = collect_distinct_days(
        table.read().where(f"endpoint = 'forecast' AND {in_archive_range}")
    )
    pending = materialize(
        find_days_using_forecasts(table.read(days)).join(
            sites.select("site_id", "area_id"), "site_id"
        )
    )
    pending_keys = pending.selectExpr("site_id", "day AS _day")
    existing = materialize(table.read_to_change(days, pending_keys)[0])
    scan = scan_weather_days(source, pending.selectExpr("*", "'archive' AS endpoint"))
    lake.reports.file_failures("missing_archive_days", scan.failures)

    fetched = materialize(scan.rows.select(*table.columns))
    archived = existing.where("endpoint = 'archive'")
    # Only days that already have archive rows need change detection; on other days, every fetched row is new.
    refetched, inserts = table.split(fetched, table.series_days(archived, SITE_KEY))
    old, new = (
        stage_weather(df).drop("ingested_at")
        for df in (archived, archived.unionByName(refetched))
    )
    changed_keys = materialize(
        table.series_days(
            inserts.unionByName(new.subtract(old), allowMissingColumns=True), SITE_KEY
        )
    )
    if changed_days := collect_distinct_days(changed_keys, "_day"):
        revised = table.split(refetched, changed_keys)[0].exceptAll(archived)
        table.rewrite(
            reduce(
                DataFrame.unionByName,
                [*table.read_to_change(changed_days, changed_keys), inserts, revised],
            )
        )

    join_keys = [*WEATHER_SERIES_KEY, "ts"]
    current = stage_weather(table.read_to_change(days, pending_keys)[0]).drop(
        "ingested_at"
    )
    previous = stage_weather(existing).selectExpr(
        *join_keys, "value AS previous_value", "endpoint AS previous_endpoint"
    )
    return lake.reports.file(
        "archive_top_up", current.join(force_shuffle_join(previous), join_keys, "left")
    )


def _aggregate_by_area_day(df: DataFrame, *agg_exprs: str) -> DataFrame:
    return df.groupBy(*AREA_DAY_KEY).agg(*exprs(*agg_exprs))
