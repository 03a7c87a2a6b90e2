"""Tests for shuffle counts and partitioning in warehouse queries, using synthetic data."""

import pytest
from tests.rows import FETCHED_AT, SIGNALS, market, market_rows, collect_sorted
from wattlake.operators import versions
from wattlake.warehouse import queries as warehouse
from wattlake.warehouse import staging

EXPECTED_SHUFFLES = {
    "stg_generation": 1,
    "stg_prices": 1,
    "stg_neighbour_prices": 1,
    "stg_weather": 1,
    "fct_energy_generation": 1,
    "fct_price_spreads": 1,
    "fct_ml_features": 3,
}


@pytest.mark.parametrize("tasks", [1, 5])
@pytest.mark.parametrize("choose", [versions.current_values, versions.winning_rows])
def test_deduplication_is_independent_of_partitioning(spark, choose, tasks):
    df = market(
        spark,
        market_rows(1, "SOLAR", "1969-12-31T20:00", [1.0, None, -3.0] * 10) * 2,
        market_rows(1, "SOLAR", "1969-12-31T20:00", [0.5] * 12),
        market_rows(1, "SOLAR", "1970-01-01", [None, -7.0], FETCHED_AT),
        market_rows(1, "SOLAR", "1970-01-01T00:30", [4.0]),
        market_rows(None, None, "2024-01-08", [5.0, 6.0]),
        [(1, "SOLAR", None, 9.0, "MW", FETCHED_AT)],
    ).repartition(tasks)
    baseline_df, by_day_df = (
        choose(df, ["area_id", "signal"], "ingested_at", by_day=by_day)
        for by_day in (False, True)
    )
    assert (
        collect_sorted(by_day_df) == collect_sorted(baseline_df)
        and baseline_df.count() == 33
    )


def test_repartition_splits_only_large_days_and_colocates_area_rows(spark, monkeypatch):
    monkeypatch.setattr(versions, "ROWS_PER_PART", 100)
    large_day_batches = [
        market_rows(area, entry[1], "2024-01-08", [1.0] * 24)
        for area in range(40)
        for entry in SIGNALS[:2]
    ]
    small_day_batches = [
        market_rows(area, "SOLAR", "2024-01-09", [2.0]) for area in range(40)
    ]
    rows = collect_sorted(
        staging.repartition_by_area_day(
            market(spark, *large_day_batches, *small_day_batches)
        ),
        "value",
        "area_id",
        "spark_partition_id()",
    )
    large_day_partitions, small_day_partitions = (
        {partition_id for value, _, partition_id in rows if value == day_value}
        for day_value in (1.0, 2.0)
    )
    assert (len(rows), len(set(rows))) == (40 * 49, 80)
    assert len(large_day_partitions) > 3 and len(small_day_partitions) == 1
