"""Tests for backfills, daily incremental loads and repairs on a file-based data lake."""

from datetime import date
from pathlib import Path

import pytest

from tests.rows import (
    FETCHED_AT,
    HOUR,
    SIGNALS,
    chunk_response,
    data_files,
    make_dataframe,
    index_response,
    market,
    market_rows,
    collect_sorted,
    weather_body,
    weather_response,
    weather_rows,
    write_tables,
)
from wattlake.jobs.refetch import backfill_weather_archive
from wattlake.quality.audits import reconcile
from wattlake.sources.lake import Lake
from wattlake.sources.tables import Tables

APRIL = {day: date(2025, 4, day) for day in range(1, 11)}
STORED_ROWS = market_rows(1, "SOLAR", "2025-04-05", [None]) + market_rows(
    2, "SOLAR", "2025-04-06", [7.0]
)


def source_tables(
    spark, folder: Path, fetched_at=FETCHED_AT, more: float = 0
) -> Tables:
    """Build source tables with solar data for 5 to 8 April. Gas and the second site are unavailable from 7 April."""
    chunk_starts = ["2025-04-05", "2025-04-07"]
    folder = write_tables(
        folder,
        signal_catalog=SIGNALS,
        market_areas=[(1, "one", "G", "Z")],
        weather_sites=[
            (11, 1, "wind_a", "", 0.0, 0.0),
            (12, 1, "wind_b", "", 0.0, 0.0),
        ],
        ingest_runs=[
            (1, 1, APRIL[5], APRIL[9], FETCHED_AT),
            (2, 1, APRIL[6], APRIL[7], FETCHED_AT),
            (3, 1, None, APRIL[1], FETCHED_AT),
        ],
        index_responses=[
            index_response(1, 1, chunk_starts),
            index_response(1, 2, chunk_starts),
        ],
        chunk_responses=[
            chunk_response(
                1, 1, chunk_starts[0], [1.0 + more] * 48, fetched=fetched_at
            ),
            chunk_response(
                1, 1, chunk_starts[1], [None] + [1.0 + more] * 47, fetched=fetched_at
            ),
            chunk_response(
                1, 2, chunk_starts[0], [2.0 + more] * 48, fetched=fetched_at
            ),
            chunk_response(1, 2, chunk_starts[1], None, status=500, fetched=fetched_at),
        ],
        weather_responses=[
            weather_response(
                11, "forecast", "2025-04-05", 4, 1 + more, fetched=fetched_at
            ),
            weather_response(
                12, "forecast", "2025-04-05", 2, 2 + more, fetched=fetched_at
            ),
            weather_response(
                11,
                "archive",
                "2025-04-01",
                1,
                weather_body("2025-04-01", 1, None),
                fetched=fetched_at,
            ),
            weather_response(11, "archive", "2025-04-02", 3, 5, fetched=fetched_at),
        ],
    )
    return Tables(spark, folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return source_tables(spark, tmp_path_factory.mktemp("source"))


@pytest.fixture(scope="module")
def later_tables(spark, tmp_path_factory):
    """Return the same source fetched an hour later, with all values revised except the weather archive."""
    return source_tables(
        spark, tmp_path_factory.mktemp("later"), FETCHED_AT + HOUR, more=10
    )


@pytest.fixture
def lake(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.market.replace(market(spark, STORED_ROWS))
    return lake


def test_archive_backfill_supersedes_old_forecasts_and_is_idempotent(
    spark, lake, tables, later_tables
):
    site_days = [(11, 1), (11, 3), (11, 4), (12, 3), (99, 3)]
    forecasts = [
        weather_rows(site_id, "cloud_cover", f"2025-04-0{day}", [9.0], "forecast")[0]
        for site_id, day in site_days
    ]
    lake.weather.append(make_dataframe(spark, lake.weather.schema, forecasts))
    result_df = backfill_weather_archive(lake, tables.source, tables.sites, FETCHED_AT)
    assert collect_sorted(
        result_df.groupBy("site_id", "endpoint", "value", "previous_value").count()
    ) == [
        (11, "archive", None, None, 23),
        (11, "archive", 5.0, None, 23),
        (11, "archive", 5.0, 9.0, 1),
        (11, "forecast", 9.0, 9.0, 1),
        (12, "forecast", 9.0, 9.0, 1),
    ]
    assert (
        collect_sorted(lake.weather.read().where("endpoint = 'forecast'")) == forecasts
    )
    assert collect_sorted(
        spark.read.parquet(lake.reports.path("missing_archive_days")), "site_id", "day"
    ) == [(12, APRIL[3])]
    files_before_rerun = data_files(lake.weather.path)
    backfill_weather_archive(lake, later_tables.source, tables.sites, FETCHED_AT)
    assert data_files(lake.weather.path) == files_before_rerun
