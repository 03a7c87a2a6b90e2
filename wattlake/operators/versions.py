"""Deduplicate observations by selecting one version across repeated loads.

A load contains whole days of a series, so the rows are first pivoted to one row per series, day and
load, with a column for each hour. Pivoting before the shuffle cuts the shuffled row count by a factor of
about 24 and collapses all duplicates of a key to a single row per task. A second aggregation selects
each hour's version across loads, and only then are the days exploded back into hourly rows.

Values must be finite or null. Timestamps need not fall on the hour.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattlake.functions.sql import exprs, literal
from wattlake.functions.time import HOURS_PER_DAY, SECONDS_PER_HOUR, utc_day
from wattlake.operators.cells import pivot_in_tasks
from wattlake.session import estimate_num_partitions

HOURS = range(HOURS_PER_DAY)

# Packed rows that match on these columns cover the same 24 timestamps.
DAY_KEY = ["day", "day_anchor"]

# In a packed row, a null cell means "no row". Null values use this sentinel, which sorts below every valid value.
NULL_SENTINEL = "double('-Infinity')"

# The first and last versions of 24 hours take over 1 KB, so this many input rows aggregate to about 100 MB.
VERSIONS_PER_TASK = 1_000_000

# With `by_day`, a large day is split into buckets of about this many rows, identified by `DAY_BUCKET_COLUMN`.
ROWS_PER_PART = 250_000
DAY_BUCKET_COLUMN = "day_part"
_BUCKETS_PER_TASK = 4

_HOUR_MICROS = f"{SECONDS_PER_HOUR * 1_000_000}L"
_DAY_EXPR = f"{utc_day('timestamp_micros(day_anchor)')} AS day"


def split_timestamp(df: DataFrame) -> DataFrame:
    """Split `ts` losslessly into `hour_slot` (hour of day) and `day_anchor` (epoch micros minus those hours)."""
    slot_expr = f"int(pmod(unix_micros(ts), {HOURS_PER_DAY} * {_HOUR_MICROS}) DIV {_HOUR_MICROS})"
    return df.selectExpr("*", f"{slot_expr} AS hour_slot").selectExpr(
        "*", f"unix_micros(ts) - hour_slot * {_HOUR_MICROS} AS day_anchor"
    )


def pack_latest_by_day(
    rows: DataFrame,
    series: Sequence[str],
    rank: str | None = None,
    name: str = "value",
    align_by: Sequence[str] = (),
    by_day: bool = False,
) -> DataFrame:
    """Pack the highest-ranked `value` per series and `ts` into daily arrays, breaking ties by greatest value.

    `rank` names a non-null numeric or timestamp column. The result has the series columns, the `DAY_KEY`
    columns and a 24-element array `name`. This form has 24 times fewer rows to shuffle, so join and
    repartition before calling `explode_days`.

    With `align_by`, the result is partitioned by those columns and `day`, so deduplication shares one shuffle
    with downstream aggregations and windows on those columns. With `by_day`, a single shuffle partitions by
    `day` and `DAY_BUCKET_COLUMN` instead, so the result can be written by day without another. The bucket column
    is returned only if `align_by` is also set; downstream aggregations must then group by it too.
    """
    load = [rank] if rank else []
    if by_day:
        loads = _pivot_hours_partitioned_by_day(rows, series, load, align_by or series)
        series = [*series, DAY_BUCKET_COLUMN]
    elif align_by:
        loads = _pivot_hours(rows, series, load).repartition(*align_by, "day")
    else:
        loads = _pivot_hours(rows, series, load)
    if rank is None:
        hour_columns = ", ".join(f"h{hour}" for hour in HOURS)
        days = loads.selectExpr(
            "day_anchor", *series, f"array({hour_columns}) AS {name}", "day"
        )
    else:
        latest_exprs = [
            f"max_by(h{hour}, {rank}) FILTER (WHERE h{hour} IS NOT NULL)"
            for hour in HOURS
        ]
        days = _merge_loads(loads, series, latest_exprs, name)
    return days if align_by else days.drop(DAY_BUCKET_COLUMN)


def explode_days(days: DataFrame, name: str = "value", *extra_arrays: str) -> DataFrame:
    """Explode the array `name` from `pack_latest_by_day` into one row per observation, with its `ts`.

    That array and any `extra_arrays` are replaced by their element for that hour.
    """
    extra_exprs = (
        f"nullif({column}[hour_slot], {NULL_SENTINEL}) AS {column}"
        for column in extra_arrays
    )
    return _explode_hourly_arrays(
        days,
        [name, *extra_arrays],
        f"nullif(winner, {NULL_SENTINEL}) AS {name}",
        *extra_exprs,
    )


def current_values(
    rows: DataFrame,
    series: Sequence[str],
    rank: str | None = None,
    align_by: Sequence[str] = (),
    by_day: bool = False,
) -> DataFrame:
    """Return the exploded result of `pack_latest_by_day`: the series columns, `day`, `ts` and `value`."""
    days = pack_latest_by_day(rows, series, rank, align_by=align_by, by_day=by_day)
    return explode_days(days.sortWithinPartitions("day", *series) if by_day else days)


def winning_rows(
    rows: DataFrame,
    series: Sequence[str],
    rank: str,
    labels: Sequence[str] = (),
    by_day: bool = False,
) -> DataFrame:
    """Return the top row per series and `ts`, ordered by `rank`, `value` and `labels` descending, nulls last.

    Slower than `current_values`, but also returns the selected row's `rank` and labels.
    """

    def top_row_expr(hour: int) -> str:
        row_filter = f"FILTER (WHERE h{hour} IS NOT NULL)"
        if labels:
            return f"max(struct({rank}, h{hour} AS value, {', '.join(labels)})) {row_filter}"
        # Numeric columns allow hash aggregation, whereas max over a struct forces sort aggregation.
        fields = f"max({rank}) {row_filter} AS {rank}, max_by(h{hour}, {rank}) {row_filter} AS value"
        return f"IF(max({rank}) {row_filter} IS NULL, NULL, struct({fields}))"

    # The aggregation buffers for 24 hours are several times larger than a pivoted row, so shuffle before aggregating.
    if by_day:
        loads = _pivot_hours_partitioned_by_day(rows, series, [rank, *labels], series)
        series = [*series, DAY_BUCKET_COLUMN]
    else:
        loads = _pivot_hours(rows, series, [rank, *labels]).repartition(*series, "day")
    days = _merge_loads(loads, series, [top_row_expr(hour) for hour in HOURS]).drop(
        DAY_BUCKET_COLUMN
    )
    value_expr = f"nullif(winner.value, {NULL_SENTINEL}) AS value"
    return _explode_hourly_arrays(
        days, ["winners"], value_expr, *(f"winner.{name}" for name in (rank, *labels))
    )


def first_and_last_versions(
    rows: DataFrame, series: Sequence[str], rank: str
) -> DataFrame:
    """Return the minimum and maximum `rank` per series and `ts`, with the greatest value at each.

    The output columns are `first_rank`, `first_value`, `last_rank` and `last_value`.
    """

    def first_last_expr(hour: int) -> str:
        row_filter = f"FILTER (WHERE h{hour} IS NOT NULL)"
        fields = ", ".join(
            f"{agg}({rank}) {row_filter} AS {prefix}_rank, {agg}_by(h{hour}, {rank}) {row_filter} AS {prefix}_value"
            for prefix, agg in (("first", "min"), ("last", "max"))
        )
        return f"IF(min({rank}) {row_filter} IS NULL, NULL, struct({fields}))"

    loads = _pivot_hours(rows, series, [rank]).repartition(
        estimate_num_partitions(rows, VERSIONS_PER_TASK), *series, "day"
    )
    days = _merge_loads(loads, series, [first_last_expr(hour) for hour in HOURS])
    return _explode_hourly_arrays(
        days,
        ["winners"],
        *(f"winner.{prefix}_rank" for prefix in ("first", "last")),
        *(
            f"nullif(winner.{prefix}_value, {NULL_SENTINEL}) AS {prefix}_value"
            for prefix in ("first", "last")
        ),
    )


def flag_known_keys(
    rows: DataFrame, existing: DataFrame, series: Sequence[str]
) -> DataFrame:
    """Return the distinct series and `ts` keys of `rows`, with a `known` flag for those found in `existing`.

    Each day's hours are aggregated into bitmasks, so a task holds one entry per series and day, not per key.
    """
    all_keys = rows.selectExpr(*series, "ts", "TRUE AS incoming").unionByName(
        existing.selectExpr(*series, "ts", "FALSE AS incoming")
    )
    bit = "shiftleft(1, hour_slot)"
    flags = ", ".join(
        f"IF(getbit(arrived, {hour}) = 1, getbit(stored, {hour}) = 1, NULL)"
        for hour in HOURS
    )
    days = (
        split_timestamp(all_keys)
        .groupBy("day_anchor", *series)
        .agg(
            *exprs(
                f"bit_or(IF(incoming, {bit}, 0)) AS arrived",
                f"bit_or(IF(incoming, 0, {bit})) AS stored",
            )
        )
        .selectExpr("day_anchor", *series, f"array({flags}) AS flags")
    )
    return _explode_hourly_arrays(days, ["flags"], "winner AS known")


def _pivot_hours(
    rows: DataFrame, series: Sequence[str], load: Sequence[str]
) -> DataFrame:
    """Pivot to one row per series, day and load, with each hour's maximum value in columns `h0` to `h23`."""
    hour_exprs = (
        f"max(cell) FILTER (WHERE hour_slot = {hour}) AS h{hour}" for hour in HOURS
    )
    return (
        split_timestamp(
            rows.selectExpr(
                *series, *load, "ts", f"coalesce(value, {NULL_SENTINEL}) AS cell"
            )
        )
        .groupBy("day_anchor", *series, *load)
        .agg(*exprs(*hour_exprs, _DAY_EXPR))
    )


def _pivot_hours_partitioned_by_day(
    rows: DataFrame,
    series: Sequence[str],
    load: Sequence[str],
    bucket_by: Sequence[str],
) -> DataFrame:
    """Pivot like `_pivot_hours`, partitioning by `day` and `DAY_BUCKET_COLUMN` (a hash of `bucket_by`) in one shuffle.

    Row counts per day are collected first, a result bounded by the number of calendar days. Range partitioning
    would need a sampling pass, which would pivot every row twice.
    """
    row_counts = dict(
        rows.where("ts IS NOT NULL")
        .groupBy(*exprs(f"unix_date({utc_day()})"))
        .count()
        .collect()
    )
    bucket_counts = {
        day: math.ceil(size / ROWS_PER_PART)
        for day, size in row_counts.items()
        if size > ROWS_PER_PART
    }
    map_entries = ", ".join(
        f"{literal(day)}, {literal(count)}" for day, count in bucket_counts.items()
    )
    num_buckets_expr = (
        f"coalesce(try_element_at(map({map_entries}), unix_date(day)), 1)"
        if bucket_counts
        else "1"
    )
    num_tasks = math.ceil(
        sum(row_counts.values()) / (ROWS_PER_PART * _BUCKETS_PER_TASK)
    )
    keys = ["day_anchor", *series, *load]
    hour_columns = [f"h{hour}" for hour in HOURS]
    return (
        pivot_in_tasks(
            split_timestamp(rows),
            keys,
            "hour_slot",
            f"coalesce(value, {NULL_SENTINEL})",
            hour_columns,
        )
        .selectExpr("*", _DAY_EXPR)
        .selectExpr(
            "*",
            f"pmod(xxhash64({', '.join(bucket_by)}), {num_buckets_expr}) AS {DAY_BUCKET_COLUMN}",
        )
        .repartition(
            max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism),
            "day",
            DAY_BUCKET_COLUMN,
        )
        .groupBy(*keys, "day", DAY_BUCKET_COLUMN)
        .agg(*exprs(*(f"max({column}) AS {column}" for column in hour_columns)))
    )


def _merge_loads(
    loads: DataFrame,
    series: Sequence[str],
    agg_exprs: Sequence[str],
    name: str = "winners",
) -> DataFrame:
    """Aggregate loads to one row per series and day, with the 24 hourly `agg_exprs` as an array."""
    return loads.groupBy("day_anchor", *series, "day").agg(
        *exprs(f"array({', '.join(agg_exprs)}) AS {name}")
    )


def _explode_hourly_arrays(
    days: DataFrame, arrays: Sequence[str], *output_exprs: str
) -> DataFrame:
    """Explode the first of `arrays` and evaluate `output_exprs` for each non-null element, aliased as `winner`."""
    other_columns = [
        column for column in days.columns if column not in ("day_anchor", *arrays)
    ]
    return (
        days.selectExpr("*", f"posexplode_outer({arrays[0]}) AS (hour_slot, winner)")
        .where("winner IS NOT NULL")
        .selectExpr(
            *other_columns,
            f"timestamp_micros(day_anchor + hour_slot * {_HOUR_MICROS}) AS ts",
            *output_exprs,
        )
    )
