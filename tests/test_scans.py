"""Edge case tests for decoding and scanning."""

from datetime import date

import pytest

from tests.rows import (
    FETCHED_AT,
    SIGNALS,
    at,
    chunk_response,
    make_dataframe,
    index_response,
    ms,
    collect_sorted,
    write_tables,
)
from wattlake import schemas
from wattlake.plans import queries as plans
from wattlake.plans.market import plan_chunks
from wattlake.sources import queries as sources

JANUARY = {day: date(2024, 1, day) for day in range(1, 32)}


def test_malformed_value_does_not_affect_other_points(spark, tmp_path):
    body = '{"series": [[0, 100.5], [0, null], [0, "x"], [null, 1], [0, "7"], [0, "NaN"], [0], [1e30, 2]]}'
    data_dir = write_tables(
        tmp_path,
        signal_catalog=SIGNALS,
        chunk_responses=[chunk_response(1, 1, "1970-01-01", body)],
    )
    decoded_rows = collect_sorted(
        sources.series_decode(spark, data_dir), "pos", "value"
    )
    assert decoded_rows == [
        (0, 100.5),
        (1, None),
        (2, None),
        (4, 7.0),
        (5, None),
        (6, None),
    ]


def test_plan_chunks_selects_chunks_overlapping_range(spark):
    chunks_by_range = {
        (25, 35): [20, 30],
        (20, 20): [20],
        (5, 15): [10],
        (1, 5): [],
        (40, 50): [30],
    }
    ranges_df = make_dataframe(
        spark, "first BIGINT, last BIGINT", list(chunks_by_range)
    ).selectExpr(
        *("*", "1L AS area_id", "1L AS filter_id", "'hour' AS resolution"),
        *(
            "timestamp_millis(first) AS range_start",
            "timestamp_millis(last) AS range_end",
        ),
    )
    index_df = make_dataframe(
        spark,
        schemas.INDEX_RESPONSES,
        [index_response(1, 1, '{"timestamps": [30, 10, 20, 10]}')],
    )
    planned_chunks = collect_sorted(
        plan_chunks(ranges_df, index_df).where("chunk_ms IS NOT NULL"),
        "first",
        "last",
        "chunk_ms",
    )
    assert planned_chunks == sorted(
        (*bounds, chunk)
        for bounds, chunks in chunks_by_range.items()
        for chunk in chunks
    )


def test_runs_with_only_one_date_bound_are_rejected_and_reported(spark, tmp_path):
    runs = [
        (1, 1, JANUARY[1], None, FETCHED_AT),
        (2, 1, None, None, FETCHED_AT),
        (3, 1, JANUARY[2], JANUARY[1], FETCHED_AT),
    ]
    spine_df = plans.run_day_spine(
        spark, write_tables(tmp_path / "data", ingest_runs=runs), root=str(tmp_path)
    )
    assert collect_sorted(spine_df, "run_id", "day") == [
        (2, date(2025, 4, 7)),
        (2, date(2025, 4, 8)),
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "reports/rejected_runs")), "run_id"
    ) == [(1,)]


def test_failed_index_does_not_fall_back_to_older_response(spark, tmp_path):
    indexes = [index_response(1, filter_id, ["2024-01-01"]) for filter_id in (1, 2)]
    indexes.append(index_response(1, 1, "{}", status=503))
    data_dir = write_tables(
        tmp_path / "data", signal_catalog=SIGNALS, index_responses=indexes
    )
    chunks_df = sources.chunk_index_scan(spark, data_dir, root=str(tmp_path))
    assert collect_sorted(chunks_df, "signal", "chunk_ms") == [
        ("NATURAL_GAS", ms("2024-01-01"))
    ]
    failed_df = spark.read.parquet(str(tmp_path / "reports/failed_indexes"))
    assert collect_sorted(failed_df, "signal", "problem") == [("SOLAR", "http_error")]
