"""Tests for the optimizations that bound memory use and shuffle size on large tables, using synthetic data."""

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import DataFrame

from tests.rows import (
    DAY,
    FETCHED_AT,
    SIGNALS,
    at,
    chunk_response,
    make_dataframe,
    index_response,
    market,
    market_rows,
    collect_sorted,
    weather_response,
    weather_rows,
    write_tables,
)
from wattlake import session
from wattlake.jobs import queries as jobs
from wattlake.operators import joins, versions
from wattlake.plans.market import expand_ranges_by_signal, plan_chunks
from wattlake.plans.runs import resolve_run_ranges
from wattlake.quality import responses
from wattlake.sources import trees
from wattlake.sources.payload_files import read_chunk_files
from wattlake.sources.tables import Tables
from wattlake.warehouse import staging
from wattlake.warehouse import queries as warehouse

MONDAY = at("2024-01-08").date()
HALF_DAY = market_rows(1, "SOLAR", "2024-01-08", [1.0] * 12)
OTHER_SIGNAL = market_rows(1, "NATURAL_GAS", "2024-01-08", [2.0])
OTHER_AREA = market_rows(2, "SOLAR", "2024-01-08", [3.0] * 24)


@pytest.fixture
def plan(capsys):
    def get_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def one_run(spark, tmp_path) -> Tables:
    """Return tables for an ingest run that requests one day of a series with three chunks."""
    weeks = ["2024-01-01", "2024-01-08", "2024-01-15"]
    data_dir = write_tables(
        tmp_path / "data",
        signal_catalog=SIGNALS[:1],
        market_observations=HALF_DAY + OTHER_SIGNAL + OTHER_AREA,
        ingest_runs=[(1, 1, MONDAY, MONDAY, FETCHED_AT)],
        index_responses=[index_response(1, 1, weeks)],
        chunk_responses=[chunk_response(1, 1, week, [5.0] * 168) for week in weeks],
    )
    return Tables(spark, data_dir)


def test_plan_chunks_prefilters_indexed_chunks_without_broadcast(one_run, plan):
    planned_df = plan_chunks(
        expand_ranges_by_signal(resolve_run_ranges(one_run.runs), one_run.catalog),
        one_run.index_responses,
    )
    plan_text = plan(planned_df)
    assert "Broadcast" not in plan_text and re.search(
        "Filter.*tile_from.*span_to", plan_text
    )
    assert [row.chunk_ms for row in planned_df.collect()] == [
        at("2024-01-08").timestamp() * 1000
    ]


@pytest.fixture
def stored_steps(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames that jobs materialize."""
    captured_dfs = []
    original_write = session.write_table
    monkeypatch.setattr(
        session,
        "write_table",
        lambda df, path: captured_dfs.append(df) or original_write(df, path),
    )
    return captured_dfs


@pytest.mark.parametrize(
    ("limit", "join"), [(8, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_day_keys_are_compacted_before_applying_broadcast_limit(
    spark, monkeypatch, plan, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    day_keys = [
        (key, at("1970-01-01").date() + offset * DAY)
        for key in (1, 2)
        for offset in range(-70, 70)
    ]
    selected_keys = day_keys[:140:3]
    null_keys = [(None, MONDAY), (1, None)]
    df, keys_df = (
        make_dataframe(spark, "k INT, day DATE", rows + null_keys)
        for rows in (day_keys, selected_keys * 2)
    )
    matched_df, unmatched_df = joins.split_by_day_keys(df, keys_df, "day")
    assert join in plan(matched_df)
    assert collect_sorted(matched_df) == selected_keys
    assert collect_sorted(unmatched_df) == null_keys + [
        row for row in day_keys if row not in selected_keys
    ]


def test_flag_known_keys_aggregates_by_day_instead_of_timestamp(spark, plan):
    incoming_rows = market_rows(1, "SOLAR", "2024-01-08T11:00", [None, 1.0])
    half_hour_rows = market_rows(1, "SOLAR", "2024-01-08T10:30", [1.0])
    incoming_df = market(spark, incoming_rows, incoming_rows, half_hour_rows)
    existing_df = market(spark, HALF_DAY, OTHER_AREA)
    keys_df = versions.flag_known_keys(incoming_df, existing_df, ["area_id", "signal"])
    assert not re.search(r"keys?=\[[^]]*\bts#", plan(keys_df))
    assert collect_sorted(keys_df, "area_id", "ts", "known") == [
        (1, at("2024-01-08T10:30"), False),
        (1, at("2024-01-08T11:00"), True),
        (1, at("2024-01-08T12:00"), False),
    ]


def test_deduplication_with_labels_sorts_only_once(spark, plan):
    latest_df = versions.winning_rows(
        market(spark, HALF_DAY), ["area_id", "signal"], "ingested_at", ["unit"]
    )
    assert plan(latest_df).count("Sort [") == 1


def test_tuning_defaults_bound_shuffle_partition_size(spark):
    tuned_spark = session.apply_tuning_defaults(spark.newSession())
    tuned_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.parallelismFirst", "false"
    )
    df = tuned_spark.range(0, 2_000_000, numPartitions=8).selectExpr(
        "id % 64 AS day", "xxhash64(id) AS value"
    )
    partition_ids = (
        df.hint("rebalance", "day")
        .selectExpr("value", "spark_partition_id() AS task")
        .toPandas()
        .task
    )
    assert partition_ids.value_counts().max() < 1_000_000


def test_days_using_forecasts_match_staging_for_all_version_combinations(
    spark, one_run
):
    variants = list(product(["archive", "forecast"], [None, 1.0]))
    rows = [
        row
        for site, (bit_index, (endpoint, value)) in product(
            range(1, 16), enumerate(variants)
        )
        if site >> bit_index & 1
        for row in weather_rows(
            site, "cloud_cover", "2024-01-08T23:00", [value], endpoint
        )
    ]
    observations_df = make_dataframe(spark, one_run.lake().weather.schema, rows)
    expected = collect_sorted(
        staging.stage_weather(observations_df).where("endpoint = 'forecast'"), "site_id"
    )
    assert collect_sorted(staging.find_days_using_forecasts(observations_df)) == [
        (site, MONDAY) for (site,) in expected
    ]
    assert len(expected) == 5


def test_archive_topup_does_not_rewrite_fully_archived_sites(spark, tmp_path):
    forecast_rows = weather_rows(1, "cloud_cover", "2024-01-08", [1.0] * 24, "forecast")
    archive_rows = weather_rows(2, "cloud_cover", "2024-01-08", [2.0] * 24)
    data_dir = write_tables(
        tmp_path / "data",
        weather_sites=[(site, site, "wind_a", "Site", 50.0, 10.0) for site in (1, 2)],
        weather_observations=forecast_rows + archive_rows,
        weather_responses=[weather_response(1, "archive", "2024-01-08", 1, 3.0)],
    )
    result_df = jobs.weather_archive_topup(spark, data_dir, root=str(tmp_path / "lake"))
    assert (
        collect_sorted(result_df, "site_id", "value", "previous_value")
        == [(1, 3.0, 1.0)] * 24
    )
    table = Tables(spark, data_dir).lake(str(tmp_path / "lake")).weather
    assert collect_sorted(table.written(), "site_id") == [(1,)] * 48
    assert collect_sorted(table.read().where("site_id = 2")) == archive_rows


def test_version_comparison_partitions_scale_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(versions, "VERSIONS_PER_TASK", 240)
    df = market(spark, market_rows(1, "SOLAR", "2024-01-01", [1.0] * 4800))
    first_last_df = versions.first_and_last_versions(
        df, ["area_id", "signal"], "ingested_at"
    )
    partition_sizes = Counter(collect_sorted(first_last_df, "spark_partition_id()"))
    assert partition_sizes.total() == 4800 and max(partition_sizes.values()) <= 600


def test_response_validation_partitions_scale_with_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(responses, "RESPONSES_PER_TASK", 40)
    data_dir = write_tables(
        tmp_path,
        chunk_responses=[chunk_response(1, 1, "2024-01-08", [1.0]) for _ in range(400)]
        * 2,
    )
    partition_sizes = Counter(
        collect_sorted(
            responses.validate_responses(Tables(spark, data_dir).source),
            "spark_partition_id()",
        )
    )
    assert partition_sizes.total() == 400 and max(partition_sizes.values()) <= 40


def test_distributed_chunk_file_listing_matches_driver_listing(
    spark, tmp_path, monkeypatch
):
    # Synthetic payloads; the second is intentionally invalid UTF-8.
    bodies = {
        "7/3/DE/3_DE_hour_1.json": b"{}",
        "deep/er/7/3/DE/3_DE_a b+c%_2.json": b"\xff\n",
        "7/3/DE/3_DE_hour_3.json": b"",
        "_temporary/7/3/DE/3_DE_hour_4.json": b"{}",
        "notes.json": b"{}",
    }
    root = tmp_path / "chunk files"
    for name, body in bodies.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(body)
    columns = (
        "chunk_ms",
        "resolution",
        "hex(body)",
        "area_id",
        "filter_id",
        "fetched_at",
    )
    chunks_df = read_chunk_files(spark, str(root))
    assert not [path for path in chunks_df.inputFiles() if path.endswith(".json")]
    rows = collect_sorted(chunks_df, *columns)
    assert [row[:3] for row in rows] == [(1, "hour", "7B7D"), (2, "a b+c%", "FF0A")]
    monkeypatch.setattr(trees, "_is_arrow_folder", lambda uri: False)
    assert collect_sorted(read_chunk_files(spark, str(root)), *columns) == rows


def test_overwritten_days_are_excluded_without_shuffling_history(spark, one_run, plan):
    no_auto_broadcast_spark = spark.newSession()
    no_auto_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = Tables(no_auto_broadcast_spark, one_run.folder).lake().market
    table.append(market(no_auto_broadcast_spark, OTHER_SIGNAL))
    assert re.findall(r"\w+Join", plan(table.read())) == ["BroadcastHashJoin"]
    assert collect_sorted(table.read()) == OTHER_SIGNAL + OTHER_AREA
