"""Tests with hand-calculated expected results, covering ties, nulls and boundary conditions."""

import math
from datetime import date

import pytest

from tests.rows import (
    DAY,
    LOADED_AT,
    SIGNALS,
    at,
    market_rows,
    collect_sorted,
    weather_rows,
    write_tables,
)
from wattlake.analytics import queries as analytics
from wattlake.forecasting import queries as forecasting
from wattlake.quality import queries as quality
from wattlake.warehouse import queries as warehouse

CATALOG = [
    *SIGNALS,
    (5, "WIND_ONSHORE", "generation", "MW", True),
    (6, "WIND_OFFSHORE", "generation", "MW", True),
    (7, "TOTAL_CONSUMPTION", "consumption", "MW", False),
    (8, "RESIDUAL_LOAD", "consumption", "MW", False),
    (9, "NEIGHBOUR_E", "neighbour_price", "EUR_MWH", False),
    (10, "FORECAST_SOLAR", "forecast", "MW", False),
]
SITES = [(11, 1, "wind_a", "", 0.0, 0.0), (12, 1, "solar_a", "", 0.0, 0.0)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on batches of market rows and any additional tables."""

    def run_query(query, *batches: list, **tables: list):
        rows = [row for batch in batches for row in batch]
        tables = {
            "signal_catalog": CATALOG,
            "weather_sites": SITES,
            "market_observations": rows,
        } | tables
        return query(spark, write_tables(tmp_path, **tables))

    return run_query


def series(start: str, area: int = 1, **values_by_signal: list) -> list:
    return [
        row
        for signal, values in values_by_signal.items()
        for row in market_rows(area, signal, start, values)
    ]


def approx_rows(*rows: tuple) -> list[tuple]:
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


def test_daily_summary_deduplicates_by_latest_load_then_max_value(run):
    initial_rows = series(
        "2024-01-01T22:00",
        SOLAR=[10, 99, 5],
        NATURAL_GAS=[30, 40, -5],
        HOME_PRICE=[-10, 20, None],
    )
    tied_rows = series("2024-01-01T22:00", SOLAR=[30])
    null_revision = market_rows(1, "SOLAR", "2024-01-01T23:00", [None], LOADED_AT + DAY)
    other_rows = series("2024-01-03", NATURAL_GAS=[7], SOLAR=[None], UNLISTED=[1000])
    assert collect_sorted(
        run(
            analytics.daily_summary,
            initial_rows,
            initial_rows,
            tied_rows,
            null_revision,
            other_rows,
        )
    ) == approx_rows(
        (1, date(2024, 1, 1), "NATURAL_GAS", 70.0, 0.7, 100.0, 0.3, 5.0),
        (1, date(2024, 1, 1), "SOLAR", 30.0, 0.3, 100.0, 0.3, 5.0),
        (1, date(2024, 1, 2), "NATURAL_GAS", -5.0, None, 0.0, None, None),
        (1, date(2024, 1, 2), "SOLAR", 5.0, None, 0.0, None, None),
        (1, date(2024, 1, 3), "NATURAL_GAS", 7.0, 1.0, 7.0, 0.0, None),
    )


def test_zero_balance_is_deficit_and_missing_source_yields_null(run):
    demand = {
        "TOTAL_CONSUMPTION": [100, 100, 100, None],
        "RESIDUAL_LOAD": [80, 81, None, 90],
    }
    rows = series(
        "2024-01-01", SOLAR=[60, 61, 500, 1], WIND_ONSHORE=[40, 40, None, 1], **demand
    )
    balance_df = run(
        analytics.surplus_deficit, rows, series("2024-01-01", 2, TOTAL_CONSUMPTION=[5])
    )
    assert collect_sorted(
        balance_df, "area_id", "ts", "renewable_mw", "balance_mw", "state", "stressed"
    ) == [
        (1, at("2024-01-01T00:00"), 100, 0, "deficit", False),
        (1, at("2024-01-01T01:00"), 101, 1, "surplus", True),
        (1, at("2024-01-01T02:00"), None, None, None, None),
        (1, at("2024-01-01T03:00"), 2, None, None, None),
        (2, at("2024-01-01T00:00"), None, None, None, None),
    ]


def test_spike_requires_24_prices_in_preceding_168_hours(run):
    flat_prices = [10] * 24
    prices_by_area = {
        1: [*flat_prices, 10.5],
        2: [None, *flat_prices[1:], 500],
        3: [*flat_prices, 10, -500],
        4: [*flat_prices, *[None] * 144, 11],
        5: [*flat_prices, *[None] * 145, 11],
        6: [*[9, 11] * 12, 10, 13.01],
        7: [*[9, 11] * 12, 10, 12.99],
    }
    batches = (
        series("2024-01-01", area, HOME_PRICE=prices)
        for area, prices in prices_by_area.items()
    )
    assert collect_sorted(run(analytics.price_spikes, *batches)) == approx_rows(
        (1, at("2024-01-02"), 10.5, 24, 10.0, 0.0),
        (4, at("2024-01-08"), 11.0, 24, 10.0, 0.0),
        (6, at("2024-01-02T01:00"), 13.01, 25, 10.0, 1.0),
    )


def test_spike_patterns_count_only_hours_with_baseline(run):
    patterns_df = run(
        analytics.price_spike_patterns,
        series("2024-01-08", HOME_PRICE=[10] * 48 + [16]),
    )
    assert collect_sorted(patterns_df.where("hour < 2")) == [
        (1, "winter", True, 0, 2, 1, 0.5, 6.0),
        (1, "winter", True, 1, 1, 0, 0.0, None),
    ]


def test_spikes_are_removed_iteratively_until_too_few_prices_remain(run):
    prices_by_month = {
        "2024-01-01": [10] * 30,
        "2024-02-01": [10] * 22,
        "2024-03-01": [10] * 21,
    }
    batches = (
        series(month, HOME_PRICE=[*prices, 33, 1000])
        for month, prices in prices_by_month.items()
    )
    assert collect_sorted(
        run(analytics.spike_free_price_level, *batches)
    ) == approx_rows(
        (1, date(2024, 1, 1), 2, 2, 30, 10.0, 10.0),
        (1, date(2024, 2, 1), 1, 1, 23, 11.0, 33.0),
        (1, date(2024, 3, 1), 0, 0, 23, 1243 / 23, 1000.0),
    )


def test_best_export_zone_requires_positive_spread_and_ties_select_first_zone(run):
    prices_by_day = {
        "2023-12-01": (10, 15, 15),
        "2024-01-01": (-10, -9, -20),
        "2024-02-29": (10, None, 12),
        "2024-02-01": (10, 10, 9),
        "2024-02-02": (None, 50, 50),
        "2024-03-01": (0, 1, 4),
    }
    batches = (
        series(day, HOME_PRICE=[home], NEIGHBOUR_E=[east], NEIGHBOUR_N=[north])
        for day, (home, east, north) in prices_by_day.items()
    )
    assert collect_sorted(run(analytics.export_timing, *batches)) == approx_rows(
        (1, "spring", 0, "NEIGHBOUR_N", 1, 4.0, 1.0),
        (1, "winter", 0, "NEIGHBOUR_E", 2, 3.0, 2 / 3),
        (1, "winter", 0, "NEIGHBOUR_N", 1, 2.0, 1 / 3),
    )


def test_naive_forecast_errors_skip_zero_actuals_and_days_after_a_gap(run):
    actuals = {1: [5, 15, None], 2: [20], 3: [0], 4: [0], 7: [4], 8: [8]}
    batches = (
        series(f"2024-01-0{day}", HOME_PRICE=prices) for day, prices in actuals.items()
    )
    assert collect_sorted(run(forecasting.forecast_metrics, *batches)) == approx_rows(
        (1, "previous_day", 4, 34 / 4, math.sqrt(516 / 4), 50.0, 0.25),
        (1, "previous_week", 1, 2.0, 2.0, 25.0, 1.0),
    )


def test_features_lag_by_one_day_without_same_day_leakage(run):
    batches = [
        series("2023-12-24T23:00", HOME_PRICE=[1000, 40]),
        series(
            "2023-12-31",
            HOME_PRICE=[10, None],
            NEIGHBOUR_N=[13, 5],
            NEIGHBOUR_E=[9, 5],
            TOTAL_CONSUMPTION=[70],
        ),
        series("2023-12-31", WIND_ONSHORE=[1, 1], WIND_OFFSHORE=[2]),
        series(
            "2024-01-01", HOME_PRICE=[500], FORECAST_SOLAR=[1, 1, 1], UNLISTED=[1] * 4
        ),
    ]
    weather = [
        row
        for site in (11, 12)
        for row in weather_rows(site, "temperature_2m", "2024-01-01", [site, None])
    ]
    date_filter = "ts >= TIMESTAMP '2024-01-01 00:00:00Z'"
    features_df = run(
        warehouse.fct_ml_features, *batches, weather_observations=weather
    ).where(date_filter)
    lag_columns = ("price_lag", "wind_lag", "consumption_lag", "spread_lag", "price_7d")
    assert collect_sorted(
        features_df,
        "hour",
        "weekday",
        "is_holiday",
        "price",
        *lag_columns,
        "temperature",
    ) == [
        (0, 1, True, 500, 10, 3, 70, 1, 25, 11.5),
        (1, 1, True, None, None, None, None, None, 25, None),
        (2, 1, True, None, None, None, None, None, 25, None),
    ]
    spread_lags_df = run(warehouse.neighbour_spread_lags, *batches).where(date_filter)
    assert collect_sorted(
        spread_lags_df, "spread_lag_n", "spread_lag_e", "spread_lag_s"
    ) == [*[(None,) * 3] * 2, (3, -1, None)]


def test_stress_episode_ends_at_unstressed_or_null_hour(run):
    demand = {
        "TOTAL_CONSUMPTION": [100] * 6,
        "RESIDUAL_LOAD": [81, 95, 80, 90, None, 90],
    }
    episodes_df = run(
        analytics.grid_stress_episodes,
        series("2024-01-01T23:00", HOME_PRICE=[10, None, 99, 30], **demand),
    )
    assert collect_sorted(episodes_df) == [
        (1, at("2024-01-01T23:00"), at("2024-01-02T00:00"), 2, 176, 95, 10),
        (1, at("2024-01-02T02:00"), at("2024-01-02T02:00"), 1, 90, 90, 30),
        (1, at("2024-01-02T04:00"), at("2024-01-02T04:00"), 1, 90, 90, None),
    ]


def test_implausible_values_excludes_boundary_and_corrected_values(run):
    market = series(
        "2024-01-01", SOLAR=[0, -1, -2], RESIDUAL_LOAD=[-5], HOME_PRICE=[-5]
    )
    correction = market_rows(1, "SOLAR", "2024-01-01T02:00", [2], LOADED_AT + DAY)
    weather = [
        row
        for site in (11, 99)
        for row in weather_rows(site, "cloud_cover", "2024-01-01", [100, 101, 0, None])
    ]
    assert collect_sorted(
        run(
            quality.implausible_values, market, correction, weather_observations=weather
        )
    ) == [
        ("market", 1, None, "SOLAR", at("2024-01-01T01:00"), -1, 0),
        ("weather", 1, 11, "cloud_cover", at("2024-01-01T01:00"), 101, 100),
    ]
