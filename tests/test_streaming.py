"""Tests that streaming results match batch results regardless of arrival order, batching, restarts and replays."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.rows import (
    DAY,
    FETCHED_AT,
    LOADED_AT,
    SIGNALS,
    arrow_table,
    chunk_response,
    market_rows,
    collect_sorted,
    write_tables,
)
from wattlake import schemas
from wattlake.sources.partitioned import PartitionedTable
from wattlake.streaming import queries

STREAMING_QUERIES = [
    queries.stream_market_refresh,
    queries.stream_weather_refresh,
    queries.stream_daily_summary,
    queries.stream_price_spreads,
    queries.stream_grid_stress,
]


def append_parquet_file(data_dir: Path, table_name: str, table) -> None:
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def test_alert_is_inserted_updated_and_deleted_despite_partial_batch_failure(
    spark, tmp_path, monkeypatch
):
    def append_observation(signal: str, value: float | None, delay_days: int) -> None:
        rows = market_rows(
            1, signal, "2024-01-01", [value], LOADED_AT + delay_days * DAY
        )
        append_parquet_file(
            tmp_path,
            "market_observations",
            arrow_table(schemas.MARKET_OBSERVATIONS, rows),
        )

    def run_alert_stream() -> list[tuple]:
        return collect_sorted(
            queries.stream_grid_stress(
                spark, str(tmp_path), root=str(tmp_path / "view")
            ),
            "residual_share",
        )

    def fail_on_result_rewrite(
        table: PartitionedTable, *args, original_rewrite=PartitionedTable.rewrite
    ) -> None:
        if table.path.endswith("/result"):
            raise InterruptedError
        original_rewrite(table, *args)

    append_observation("RESIDUAL_LOAD", 90.0, 0)
    assert run_alert_stream() == []
    append_observation("TOTAL_CONSUMPTION", 100.0, 0)
    assert run_alert_stream() == [(0.9,)]

    append_observation("RESIDUAL_LOAD", 95.0, 1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, "rewrite", fail_on_result_rewrite)
        run_alert_stream()
    assert run_alert_stream() == [(0.95,)]

    append_observation("TOTAL_CONSUMPTION", None, 1)
    assert run_alert_stream() == []


def test_streaming_upsert_of_one_series_preserves_other_history_rows(spark, tmp_path):
    gas_rows = [
        row
        for delay_days in (0, 1)
        for row in market_rows(
            1, "NATURAL_GAS", "2024-01-01", [3.0], LOADED_AT + delay_days * DAY
        )
    ]
    other_area = market_rows(2, "SOLAR", "2024-01-01", [4.0])
    data_dir = write_tables(
        tmp_path,
        signal_catalog=SIGNALS,
        market_observations=gas_rows
        + market_rows(1, "SOLAR", "2024-01-01", [1.0])
        + other_area,
        chunk_responses=[chunk_response(1, 1, "2024-01-01", [2.0])],
    )
    streamed_rows = market_rows(1, "SOLAR", "2024-01-01", [2.0], FETCHED_AT)
    assert (
        collect_sorted(queries.stream_market_refresh(spark, data_dir, root=data_dir))
        == gas_rows + streamed_rows + other_area
    )
