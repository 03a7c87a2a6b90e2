"""Tests for partitioned tables, the lake, and file readers and writers."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.rows import (
    DAY,
    LOADED_AT,
    SIGNALS,
    arrow_table,
    at,
    data_files,
    partition_dirs,
    market,
    market_rows,
    collect_sorted,
    weather_rows,
)
from wattlake import schemas
from wattlake.catalog import Catalog, Signal
from wattlake.cli import all_queries
from wattlake.jobs.exports import export_in_time_order
from wattlake.quality.profiles import profile_weather_by_month
from wattlake.quality.responses import quarantine
from wattlake.session import materialize, run_concurrently, work_scope
from wattlake.sources.lake import Lake, latest_market_rows
from wattlake.sources.legacy import RowCountMismatchError, migrate, read_legacy
from wattlake.sources.partitioned import PartitionedTable
from wattlake.sources.payload_files import scan_chunk_files
from wattlake.sources.reports import ReportStore
from wattlake.sources.tables import Tables

LEAP_DAY = date(2024, 2, 29)
THREE_DAYS = market_rows(1, "SOLAR", "2024-02-28", [1.0] * 72)


@pytest.fixture
def table(spark, tmp_path):
    table = Lake(spark, str(tmp_path)).market
    table.replace(market(spark, THREE_DAYS))
    return table


def test_replace_overwrites_only_affected_partitions(spark, table):
    files_before = data_files(table.path)
    assert partition_dirs(files_before) == {
        "year=2024/month=02/day=28",
        "year=2024/month=02/day=29",
        "year=2024/month=03/day=01",
    }
    table.replace(market(spark, []))
    assert data_files(table.path) == files_before

    table.replace(market(spark, market_rows(1, "SOLAR", "2024-02-29", [None])))
    assert partition_dirs(files_before ^ data_files(table.path)) == {
        "year=2024/month=02/day=29"
    }
    assert collect_sorted(table.read([LEAP_DAY]), "value") == [(None,)]
    assert table.read().count() == 49


def test_restate_clears_other_partitions_and_preserves_unrelated_files(spark, table):
    notes_path = Path(table.path, "_notes.txt")
    notes_path.write_text("not the table's")
    table.restate(market(spark, THREE_DAYS[:2]))
    assert collect_sorted(table.read()) == THREE_DAYS[:2]
    assert notes_path.exists()


def test_write_error_fails_job(spark, tmp_path):
    (tmp_path / "raw").write_text("a file where a folder should be")
    with pytest.raises(Py4JJavaError):
        Lake(spark, str(tmp_path)).market.replace(market(spark, THREE_DAYS))


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, table):
    files_before = data_files(table.path)
    newer_rows = market_rows(1, "SOLAR", "2024-02-29", [None, 5.0], LOADED_AT + DAY)
    older_rows = market_rows(1, "SOLAR", "2024-02-29T02:00", [9.0], LOADED_AT - DAY)
    for _ in range(2):
        table.upsert(market(spark, newer_rows, older_rows), latest_market_rows)
        assert (
            collect_sorted(table.read())
            == THREE_DAYS[:24] + newer_rows + THREE_DAYS[26:]
        )
    assert partition_dirs(files_before ^ data_files(table.path)) == {
        "year=2024/month=02/day=29"
    }
    assert not list(Path(table.path, "_rewrites").iterdir())


def test_upsert_recovers_from_interrupted_partition_swap(spark, table, monkeypatch):
    revision = market_rows(1, "SOLAR", "2024-02-29", [5.0], LOADED_AT + DAY)

    def truncate_partition_and_fail(self, df):
        df.limit(0).write.parquet(
            f"{self.path}/year=2024/month=02/day=29", mode="overwrite"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_swap_in", truncate_partition_and_fail)
        table.upsert(market(spark, revision), latest_market_rows)
    assert table.read([LEAP_DAY]).isEmpty()

    other_area = market_rows(2, "SOLAR", "2024-02-29", [2.0])
    table.append(market(spark, other_area))
    table.upsert(market(spark, revision), latest_market_rows)
    assert (
        collect_sorted(table.read())
        == THREE_DAYS[:24] + revision + THREE_DAYS[25:] + other_area
    )


def test_append_ignores_uncommitted_files_from_killed_job(spark, table):
    uncommitted_dir = Path(
        table.path,
        "_temporary/0/task_202401010000_0001_m_000000/year=2024/month=03/day=05",
    )
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(
        arrow_table(table.schema, market_rows(1, "SOLAR", "2024-03-05", [7.0])),
        uncommitted_dir / "part-0.parquet",
    )
    table.append(market(spark, market_rows(1, "SOLAR", "2024-03-05", [7.0])))
    assert table.read([date(2024, 3, 5)]).count() == 1


def test_read_falls_back_to_history_for_unwritten_area_days(spark, tmp_path):
    table = Lake(spark, str(tmp_path), market(spark, THREE_DAYS)).market
    other_area = market_rows(2, "SOLAR", "2024-02-28", [2.0])
    revision = market_rows(1, "SOLAR", "2024-02-29", [None], LOADED_AT + DAY)
    table.append(market(spark, other_area))
    table.upsert(market(spark, revision), latest_market_rows)
    assert table.written().count() == 25
    assert (
        collect_sorted(table.read())
        == THREE_DAYS[:24] + revision + THREE_DAYS[25:] + other_area
    )


def test_inventory_reports_key_and_stats_per_day(spark, table, tmp_path):
    inventory_df = Lake(spark, str(tmp_path)).inventory().where("day = '2024-03-01'")
    key = "raw/market/year=2024/month=03/market_2024_03_01.parquet"
    assert collect_sorted(inventory_df) == [
        (
            "market",
            date(2024, 3, 1),
            key,
            24,
            0,
            at("2024-03-01"),
            at("2024-03-01T23:00"),
        )
    ]


def test_legacy_migration_preserves_rows_with_mixed_types(spark, tmp_path):
    legacy_dir = tmp_path / "old lake/year=2024/month=01"
    legacy_dir.mkdir(parents=True)
    integer_rows = weather_rows(1, "cloud_cover", "2024-01-01", [3, None, -4, 3] * 6)
    double_rows = (
        weather_rows(1, "cloud_cover", "2024-01-02", [0.5, None], unit=None) * 2
    )
    schema = schemas.WEATHER_OBSERVATIONS
    integer_table = arrow_table(
        schema.replace("value DOUBLE", "value BIGINT"), integer_rows
    )
    pq.write_table(
        integer_table,
        legacy_dir / "a.parquet",
        row_group_size=5,
        use_deprecated_int96_timestamps=True,
    )
    double_table = arrow_table(schema, double_rows)
    pq.write_table(
        double_table.set_column(
            2, "ts", double_table["ts"].cast(pa.timestamp("ns", "UTC"))
        ),
        legacy_dir / "b.parquet",
    )

    root = str(tmp_path / "old lake")
    table = Lake(spark, str(tmp_path / "new")).weather
    expected = sorted(integer_rows + double_rows, key=lambda row: row[2])
    assert collect_sorted(migrate(root, table)) == expected
    assert (
        collect_sorted(read_legacy(spark, root, schema, share_bytes=1000)) == expected
    )
    assert collect_sorted(profile_weather_by_month(table.read())) == [
        (2024, 1, "cloud_cover", 28, 8, -4, 3, 13)
    ]
    with pytest.raises(RowCountMismatchError):
        migrate(root, table, adapt=lambda df: df.distinct())


def test_chunk_file_scan_parses_keys_from_paths(spark, tmp_path):
    # Synthetic payloads; the second is intentionally truncated.
    bodies = {
        "hour_1": '{"series":\n[[0, 1], [3600000, null]]}',
        "hour_2": '{"series": [[0',
        "quarter-hour_1": "{}",
    }
    chunk_dir = tmp_path / "files/7/3/DE-LU"
    chunk_dir.mkdir(parents=True)
    (chunk_dir / "index_hour.json").write_text('{"timestamps": [1, 2]}')
    for name, body in bodies.items():
        (chunk_dir / f"3_DE-LU_{name}.json").write_text(body)

    reports = ReportStore(str(tmp_path))
    catalog = Catalog(tuple(Signal(*signal) for signal in SIGNALS))
    assert collect_sorted(
        scan_chunk_files(spark, str(tmp_path / "files"), catalog, reports)
    ) == [
        (7, "HOME_PRICE", "hour", 2, 1, 2, 1, at("1970-01-01"), at("1970-01-01T01:00")),
        (7, "HOME_PRICE", "quarter-hour", 1, 0, 0, 0, None, None),
    ]
    ((path,),) = collect_sorted(
        spark.read.parquet(reports.path("corrupt_files")), "path"
    )
    assert path.endswith("/3_DE-LU_hour_2.json")


def test_exported_files_are_ordered_by_row_number(spark, sample_data, tmp_path):
    observations_df = Tables(spark, sample_data / "sf0.01").market
    export_in_time_order(observations_df, str(tmp_path / "export"))
    part_files = sorted((tmp_path / "export").glob("*.parquet"))
    row_numbers = [
        row_no
        for part_file in part_files
        for row_no in pq.read_table(part_file)["row_no"].to_pylist()
    ]
    assert len(part_files) > 1
    assert row_numbers == list(range(1, observations_df.count() + 1))


def test_each_response_is_either_accepted_or_quarantined(spark, odd_data, tmp_path):
    source = Tables(spark, odd_data).source
    accepted_df, quarantined_df = quarantine(source, str(tmp_path / "responses"))
    combined_df = accepted_df.unionByName(quarantined_df.drop("reason"))
    for feed in ("index", "chunk", "weather"):
        expected = collect_sorted(source.log(feed).distinct(), "response_id", "body")
        assert (
            collect_sorted(combined_df.where(f"feed = '{feed}'"), "response_id", "body")
            == expected
        )


def test_work_scope_cleans_up_only_its_own_directories(spark):
    def materialize_file() -> Path:
        return Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))

    existing_path = materialize_file()
    with work_scope(spark), ThreadPoolExecutor() as pool:
        scoped_paths = [materialize_file(), *run_concurrently(spark, materialize_file)]
        unrelated_path = pool.submit(materialize_file).result()
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert existing_path.exists() and unrelated_path.exists()


@pytest.mark.parametrize(
    "name", ["bulk_fetch", "response_quarantine", "time_order", "load_shape_clusters"]
)
def test_job_can_rerun_with_same_root(spark, odd_data, tmp_path, name):
    first_df, second_df = (
        all_queries()[name](spark, odd_data, root=str(tmp_path)) for _ in range(2)
    )
    assert first_df.count() == second_df.count() > 0
    assert len(list(tmp_path.glob("run=*"))) == 2


def test_restate_clears_many_partitions_in_single_write(spark, tmp_path):
    table = Lake(spark, str(tmp_path)).market
    table.replace(market(spark, market_rows(1, "SOLAR", "2024-01-01", [1.0] * 24 * 40)))
    spark.sparkContext.setJobGroup(tmp_path.name, "restate")
    table.restate(market(spark, []))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(tmp_path.name)) < 12
    assert table.read().isEmpty()
