"""Tests that an incremental refresh of the persisted warehouse and price mart matches a full rebuild."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    DAY,
    LOADED_AT,
    data_files,
    partition_dirs,
    market,
    market_rows,
)
from wattlake.schemas import MARKET_OBSERVATIONS, WEATHER_SITES
from wattlake.sources.partitioned import MONTHLY
from wattlake.warehouse.price_mart import PriceMart


def test_price_mart_refresh_rewrites_only_affected_partitions(spark, tmp_path):
    history = market_rows(
        1, "HOME_PRICE", "2024-01-01", [float(hour) for hour in range(24 * 20)]
    )
    revision = market_rows(1, "HOME_PRICE", "2024-01-10", [None], LOADED_AT + DAY)
    mart = PriceMart(spark, str(tmp_path / "mart"))
    rebuilt_mart = PriceMart(spark, str(tmp_path / "rebuilt"), MONTHLY)
    mart.build(market(spark, history))
    rebuilt_mart.build(market(spark, history, revision))
    files_before = data_files(mart.table.path)
    for _ in range(2):
        mart.refresh(market(spark, revision))
        assert_same_rows(mart.table.read(), rebuilt_mart.table.read())
    assert partition_dirs(files_before ^ data_files(mart.table.path)) == {
        f"utc_day=2024-01-{day}" for day in range(10, 17)
    }

    files_before = data_files(mart.table.path)
    mart.refresh(market(spark, market_rows(2, "HOME_PRICE", "2024-01-03", [1.0])))
    assert partition_dirs(files_before ^ data_files(mart.table.path)) == {
        "utc_day=2024-01-03"
    }
