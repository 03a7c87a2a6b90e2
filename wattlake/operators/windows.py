"""Trailing time-window aggregates, computed in fixed-size blocks."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattlake.functions.time import HOURS_PER_DAY, epoch_hour

# Block length as a multiple of the lookback, so about one row in twelve is replicated.
_BLOCK_FACTOR = 12


class TrailingAggregate(NamedTuple):
    """An aggregate over the window from `farthest` to `nearest` steps back, inclusive."""

    aggregate: str
    farthest: int
    nearest: int
    step_hours: int

    @property
    def reach_hours(self) -> int:
        """The maximum lookback, in hours, from a row to any row in its window frame."""
        return (self.farthest + 1) * self.step_hours - 1


def past_hours(aggregate: str, farthest: int, nearest: int = 0) -> TrailingAggregate:
    """Define an aggregate over the window from `farthest` to `nearest` hours before the current row."""
    return TrailingAggregate(aggregate, farthest, nearest, 1)


def past_days(aggregate: str, farthest: int, nearest: int = 0) -> TrailingAggregate:
    """Define an aggregate over whole UTC days, from `farthest` to `nearest` days before the current row."""
    return TrailingAggregate(aggregate, farthest, nearest, HOURS_PER_DAY)


def with_trailing_aggregates(
    df: DataFrame, series: Sequence[str], ts: str = "ts", **columns: TrailingAggregate
) -> DataFrame:
    """Add trailing aggregates per series. Window frames are time ranges, so missing rows never widen them.

    Each series is split into blocks. Rows near the end of a block are replicated into the next as its
    lookback and dropped after aggregation, so all frames share one shuffle and no task processes more than
    one block of a series at a time.
    """
    lookback_hours = max(spec.reach_hours for spec in columns.values())
    block_hours = _BLOCK_FACTOR * (lookback_hours + 1)
    blocks_expr = f"sequence(floor(_hour / {block_hours}), floor((_hour + {lookback_hours}) / {block_hours}))"
    step_sizes = sorted({spec.step_hours for spec in columns.values()})
    window_exprs = (
        f"{spec.aggregate} OVER (PARTITION BY {', '.join(series)}, _block ORDER BY _step{spec.step_hours}"
        f" RANGE BETWEEN {spec.farthest} PRECEDING AND {spec.nearest} PRECEDING) AS {name}"
        for name, spec in columns.items()
    )
    return (
        df.selectExpr("*", f"{epoch_hour(ts)} AS _hour")
        .selectExpr(
            "*",
            f"posexplode({blocks_expr}) AS (_copy, _block)",
            *(f"floor(_hour / {hours}) AS _step{hours}" for hours in step_sizes),
        )
        .selectExpr("*", *window_exprs)
        .where("_copy = 0")
        .select(*df.columns, *columns)
    )
