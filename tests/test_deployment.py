"""End-to-end tests for a fresh deployment, using fake HTTP sources."""

import json
import re
from datetime import UTC, date, datetime, timedelta

import pandas as pd
import pytest

from tests.rows import at, make_dataframe, hours, collect_sorted
from wattlake import germany, schemas
from wattlake.cli import main
from wattlake.deployment import Deployment
from wattlake.jobs.harvest import harvest
from wattlake.sources.http import Fetcher
from wattlake.sources.lake import Lake

SUNDAY = at("2024-01-21T06:00")
MONDAY = at("2024-01-22T06:00")


def make_fake_fetcher() -> Fetcher:
    """Create a fetcher that serves five weeks of market values of 10 from 2024-01-01, and a constant temperature of 5."""

    def transport(url: str, timeout: float) -> tuple[int, str]:
        year_start_ms = int(datetime(2024, 1, 1, tzinfo=UTC).timestamp() * 1000)
        if "/index_" in url:
            return 200, json.dumps(
                {
                    "timestamps": [
                        year_start_ms + week * 604_800_000 for week in range(5)
                    ]
                }
            )
        if chunk_match := re.search(r"_(\d+)\.json", url):
            return 200, json.dumps(
                {
                    "series": [
                        [int(chunk_match[1]) + hour * 3_600_000, 10]
                        for hour in range(168)
                    ]
                }
            )
        start, end = map(datetime.fromisoformat, re.findall(r"_date=([\d-]+)", url))
        times = [
            f"{start + timedelta(hours=hour):%Y-%m-%dT%H:%M}"
            for hour in range(24 * ((end - start).days + 1))
        ]
        return 200, json.dumps(
            {
                "hourly_units": {},
                "hourly": {"time": times, "temperature_2m": [5] * len(times)},
            }
        )

    return Fetcher(transport, connections=2, sleep=lambda seconds: None)


def test_cli_lists_queries(capsys):
    main(["queries"])
    assert re.search(
        "^daily_summary +The overview", capsys.readouterr().out, re.MULTILINE
    )


def test_reads_time_range_without_writing_to_lake(spark, tmp_path):
    germany.create_data_folder(spark, str(tmp_path))
    deployment = Deployment(spark, str(tmp_path), SUNDAY, fetcher=make_fake_fetcher())
    start = at("2024-01-14T23:00")
    end = at("2024-01-16T07:00")
    assert collect_sorted(
        deployment.read_market(start, end, "POLAND"), "ts", "unit"
    ) == [(ts, "EUR_MWH") for ts in hours("2024-01-14T23:00", 33)]
    assert collect_sorted(
        deployment.read_weather(start, end).groupBy("endpoint").count()
    ) == [
        ("archive", 4 * 72),
        ("forecast", 4 * 24),
    ]
    assert deployment.lake.inventory().isEmpty()


def test_deduplicates_requests_across_overlapping_runs(spark, tmp_path):
    germany.create_data_folder(spark, str(tmp_path))
    source = Deployment(
        spark, str(tmp_path), SUNDAY, fetcher=make_fake_fetcher()
    ).source
    runs = [
        (run_id, 1, date(2024, 1, 7), date(2024, 1, 8), SUNDAY) for run_id in (1, 2)
    ]
    assert collect_sorted(
        harvest(source, make_dataframe(spark, schemas.INGEST_RUNS, runs)),
        "feed",
        "attempts",
        "ok",
    ) == [
        ("chunk", 56, 56),
        ("index", 28, 28),
        ("weather", 4, 4),
    ]


def test_legacy_german_lake_migration_adds_ids_and_load_timestamp(spark, tmp_path):
    noon = at("2024-01-15T12:00")
    legacy_rows = {
        "market": {
            "timestamp": noon,
            "value": 80,
            "signal": "DE_LU",
            "unit": "EUR_MWH",
        },
        "weather": {
            "timestamp": noon,
            "region": "solar_region_bawue",
            "signal_type": "x",
            "value": 0.5,
            "unit": "%",
        },
    }
    for dataset, row in legacy_rows.items():
        partition_dir = tmp_path / dataset / "year=2024/month=01"
        partition_dir.mkdir(parents=True)
        pd.DataFrame([row]).to_parquet(
            partition_dir / f"{dataset}_2024_01_15.parquet", index=False
        )

    lake = Lake(spark, str(tmp_path / "new"))
    germany.migrate_single_area_lake(
        lake, str(tmp_path / "market"), str(tmp_path / "weather"), MONDAY
    )
    assert collect_sorted(lake.market.read()) == [
        (1, "HOME_PRICE", noon, 80.0, "EUR_MWH", MONDAY)
    ]
    assert collect_sorted(lake.weather.read()) == [
        (4, "x", noon, "forecast", 0.5, "%", MONDAY)
    ]
