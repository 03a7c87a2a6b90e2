"""Tests that training neither recomputes results nor shuffles unused values, using synthetic data."""

from dataclasses import replace
from datetime import date

import pytest

from tests.rows import SIGNALS, market, market_rows, collect_sorted, write_tables
from wattlake.catalog import Catalog, Signal
from wattlake.session import materialize
from wattlake.warehouse import marts
from wattlake.warehouse.queries import fct_ml_features

CATALOG = [*SIGNALS[:3], (9, "LIGNITE", "generation", "MW", False)]
ROWS = [
    *market_rows(1, "HOME_PRICE", "2024-01-08", [10.0, 30.0]),
    *market_rows(1, "NATURAL_GAS", "2024-01-08T02:00", [1.0]),
    *market_rows(1, "LIGNITE", "2024-01-08T02:00", [2.0, None]),
    *market_rows(1, "UNLISTED", "2024-01-08T04:00", [3.0]),
]


@pytest.fixture(scope="module")
def features(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("data"),
        signal_catalog=CATALOG,
        market_observations=ROWS,
    )
    return materialize(fct_ml_features(spark, data_dir))


def test_non_feature_signals_collapse_to_one_series_and_preserve_timestamps(
    spark, features
):
    signals_df = marts.select_feature_signals(
        market(spark, ROWS), Catalog(tuple(Signal(*entry) for entry in CATALOG))
    )
    assert set(collect_sorted(signals_df, "signal", "value")) == {
        ("HOME_PRICE", 10.0),
        ("HOME_PRICE", 30.0),
        ("LIGNITE", None),
    }
    assert collect_sorted(features, "hour", "price") == [
        (0, 10.0),
        (1, 30.0),
        (2, None),
        (3, None),
    ]
