"""Tests that compare operators with brute-force implementations on random data."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest

from tests.rows import DAY, HOUR, at, make_dataframe, collect_sorted
from wattlake.operators import joins
from wattlake.operators.intervals import join_day_ranges, join_tiles
from wattlake.operators.ordering import add_global_row_number
from wattlake.operators.stretches import find_consecutive_runs, find_inner_gaps
from wattlake.operators.versions import (
    current_values,
    first_and_last_versions,
    winning_rows,
)
from wattlake.operators.windows import past_days, past_hours, with_trailing_aggregates

EPOCH = at("1970-01-01")


def nulls_first(values) -> list:
    return [(value is not None, value) for value in values]


@pytest.fixture(scope="module")
def versions(spark):
    """Return a DataFrame of conflicting versions at irregular pre- and post-epoch timestamps, and the versions by key."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice("ab"),
            EPOCH
            + rng.randrange(-150, 150)
            * timedelta(minutes=15, microseconds=rng.choice([0, 1])),
            rng.randrange(3),
            rng.choice([None, -1e308, -1.0, 0.0, 2.5]),
            rng.choice([None, "MW", "mw"]),
        )
        for _ in range(4000)
    ]
    versions_by_key = defaultdict(list)
    for row in rows:
        versions_by_key[row[:2]].append(row[2:])
    return (
        make_dataframe(
            spark, "s STRING, ts TIMESTAMP, load INT, value DOUBLE, unit STRING", rows
        ),
        versions_by_key,
    )


def test_winning_rows_and_current_values(versions):
    df, versions_by_key = versions
    expected = sorted(
        (*key, *max(candidates, key=nulls_first))
        for key, candidates in versions_by_key.items()
    )
    assert (
        collect_sorted(
            winning_rows(df, ["s"], "load", ["unit"]),
            "s",
            "ts",
            "load",
            "value",
            "unit",
        )
        == expected
    )
    current_rows = collect_sorted(
        current_values(df, ["s"], "load", align_by=["s"]), "s", "ts", "day", "value"
    )
    assert current_rows == [
        (series, ts, ts.date(), value) for series, ts, _, value, _ in expected
    ]


def test_deduplication_without_labels_avoids_sort(versions, capsys):
    df, versions_by_key = versions
    latest_df = winning_rows(df, ["s"], "load")
    expected = sorted(
        (*key, *max(candidates, key=nulls_first)[:2])
        for key, candidates in versions_by_key.items()
    )
    assert collect_sorted(latest_df, "s", "ts", "load", "value") == expected
    latest_df.explain()
    assert "Sort" not in capsys.readouterr().out


def test_first_and_last_versions(versions):
    df, versions_by_key = versions

    def select_version(candidates: list, agg_func) -> tuple:
        load = agg_func(load for load, _, _ in candidates)
        return max(
            (version[:2] for version in candidates if version[0] == load),
            key=nulls_first,
        )

    first_last_df = first_and_last_versions(df, ["s"], "load")
    assert collect_sorted(
        first_last_df, "s", "ts", "first_rank", "first_value", "last_rank", "last_value"
    ) == sorted(
        (*key, *select_version(candidates, min), *select_version(candidates, max))
        for key, candidates in versions_by_key.items()
    )


def test_trailing_windows_span_blocks_and_use_time_based_bounds(spark):
    rng = random.Random(2)
    rows = [
        (series, hour, rng.randrange(100))
        for series in "ab"
        for hour in rng.sample(range(-900, 900), 600)
    ]

    def window_sum(series: str, in_window) -> int | None:
        values = [
            value
            for row_series, hour, value in rows
            if row_series == series and in_window(hour)
        ]
        return sum(values) if values else None

    hourly_df = make_dataframe(
        spark,
        "s STRING, ts TIMESTAMP, v INT",
        [(s, EPOCH + hour * HOUR, v) for s, hour, v in rows],
    )
    aggregates = {
        "near": past_hours("sum(v)", 5),
        "lag": past_hours("sum(v)", 24, 24),
        "days": past_days("sum(v)", 2, 1),
    }
    assert collect_sorted(with_trailing_aggregates(hourly_df, ["s"], **aggregates)) == [
        (
            series,
            EPOCH + hour * HOUR,
            value,
            window_sum(series, lambda other_hour: 0 <= hour - other_hour <= 5),
            window_sum(series, lambda other_hour: hour - other_hour == 24),
            window_sum(
                series, lambda other_hour: 1 <= hour // 24 - other_hour // 24 <= 2
            ),
        )
        for series, hour, value in sorted(rows)
    ]


@pytest.mark.parametrize("block_length", [1, 7])
def test_consecutive_runs_are_merged_across_blocks(spark, block_length):
    rng = random.Random(3)
    rows = [
        (s, pos)
        for s, density in enumerate([0.3, 0.9, 1])
        for pos in range(-99, 99)
        if rng.random() < density
    ]
    runs = groupby(enumerate(rows), lambda entry: (entry[1][0], entry[1][1] - entry[0]))
    run_positions = [
        (series, [pos for _, (_, pos) in run]) for (series, _), run in runs
    ]
    runs_df = find_consecutive_runs(
        make_dataframe(spark, "s INT, p INT", rows),
        ["s"],
        "p",
        block_length,
        total=("sum", "p"),
    )
    assert collect_sorted(runs_df) == [
        (series, positions[0], positions[-1], sum(positions))
        for series, positions in run_positions
    ]


def test_gaps_are_merged_across_blocks(spark):
    rng = random.Random(4)
    rows, expected = [], []
    for series, (density, fill_rate) in enumerate(
        [(0.9, 0.9), (0.5, 0.5), (0.9, 0.005), (0.01, 0.9), (1, 1), (1, 0)]
    ):
        filled_by_pos = {
            pos: rng.random() < fill_rate
            for pos in range(-700, 700)
            if rng.random() < density
        }
        rows += [(series, *entry) for entry in filled_by_pos.items()]
        expected += [
            (
                series,
                left + 1,
                right - 1,
                sum(pos in filled_by_pos for pos in range(left + 1, right)),
            )
            for left, right in pairwise(
                pos for pos, is_filled in filled_by_pos.items() if is_filled
            )
            if right > left + 1
        ]
    assert (
        collect_sorted(
            find_inner_gaps(
                make_dataframe(spark, "s INT, p INT, f BOOLEAN", rows), ["s"], "p", "f"
            )
        )
        == expected
    )


def test_join_tiles_returns_each_overlap_once(spark):
    rng = random.Random(5)
    boundaries = [
        None,
        -(2**63),
        -5000,
        *sorted(rng.sample(range(-200, 200), 40)),
        2**63 - 1,
        None,
    ]
    tiles = [(key, *tile) for key in (1, 2) for tile in pairwise(boundaries)]
    ranges = [
        (1, range_id, rng.randrange(-260, 260), rng.randrange(-260, 260))
        for range_id in range(300)
    ]
    joined_df = join_tiles(
        make_dataframe(
            spark, "k INT, n INT, range_from BIGINT, range_to BIGINT", ranges
        ),
        make_dataframe(spark, "k INT, tile_from BIGINT, tile_until BIGINT", tiles),
        ["k"],
        bucket_width=16,
    )
    assert collect_sorted(joined_df, "n", "tile_from") == [
        (range_id, tile_from)
        for _, range_id, range_from, range_to in ranges
        for tile_from, tile_until in pairwise(boundaries[1:-1])
        if range_from <= range_to and tile_from <= range_to and tile_until > range_from
    ]


def test_join_day_ranges_handles_unbounded_reversed_and_large_ranges(spark):
    days = [date(2024, 1, 1) + offset * DAY for offset in range(0, 90, 4)]
    bounds = [None, date(1600, 1, 1), days[3], days[3] + DAY, days[-1], date.max]
    ranges = [(1, start, end) for start in bounds for end in bounds]
    df = make_dataframe(
        spark, "k INT, day DATE", [(key, day) for key in (1, 2) for day in days]
    )
    joined_df = join_day_ranges(
        df,
        make_dataframe(spark, "k INT, start_date DATE, end_date DATE", ranges),
        ["k"],
        df,
    )
    expected = [
        (1, day, start, end)
        for _, start, end in ranges
        for day in days
        if (start or day) <= day <= (end or day)
    ]
    assert collect_sorted(joined_df) == sorted(expected, key=nulls_first)


def test_global_row_number_is_consecutive_and_splits_skewed_keys_across_partitions(
    spark,
):
    ids_df = spark.range(0, 300_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        "IF(id % 10 = 0, id - 1000, 5) AS k", "md5(string(id)) AS pad"
    )
    numbered_pdf = (
        add_global_row_number(skewed_df, ["k"])
        .selectExpr("row_no", "k", "spark_partition_id() AS task")
        .toPandas()
    )
    assert numbered_pdf.row_no.tolist() == list(range(1, 300_001))
    assert numbered_pdf.k.is_monotonic_increasing
    assert numbered_pdf.task.value_counts().max() < 100_000


def test_key_filter_always_applies_and_broadcast_respects_row_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    df = spark.range(10)
    few_keys_df = spark.range(30).selectExpr("id % 3 AS id")
    many_keys_df = spark.range(4)
    assert joins.filter_by_keys(df, few_keys_df, count=30).count() == 3
    assert joins.filter_by_keys(df, many_keys_df).count() == 4
    assert joins.broadcast_if_small(many_keys_df) is many_keys_df
