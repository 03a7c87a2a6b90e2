"""UTC date and hour helpers. They use epoch arithmetic, so results do not depend on the session time zone."""

from collections.abc import Collection, Iterable
from datetime import date, timedelta
from itertools import groupby

from wattlake.functions.sql import literal, one_of

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168

_MIN_RANGE_DAYS = 28


def epoch_hour(ts: str = "ts") -> str:
    """Return the number of whole hours since the Unix epoch."""
    return f"floor(unix_seconds({ts}) / {SECONDS_PER_HOUR})"


def from_epoch_hour(hour: str) -> str:
    """Convert an `epoch_hour` value to the timestamp at the start of that hour."""
    return f"timestamp_seconds(({hour}) * {SECONDS_PER_HOUR})"


def hour_of_day(ts: str = "ts") -> str:
    """Return the UTC hour, from 0 to 23."""
    return f"int(pmod({epoch_hour(ts)}, {HOURS_PER_DAY}))"


def utc_day(ts: str = "ts") -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({ts}) / {SECONDS_PER_DAY})))"


def day_start(day: str = "day") -> str:
    """Return the timestamp at 00:00:00 UTC on a date."""
    return f"timestamp_seconds(unix_date({day}) * {SECONDS_PER_DAY}L)"


def day_end(day: str = "day") -> str:
    """Return the timestamp at 23:59:59 UTC on a date."""
    return f"timestamp_seconds((unix_date({day}) + 1) * {SECONDS_PER_DAY}L - 1)"


def plus_hours(ts: str, hours: int) -> str:
    """Add hours to a timestamp. Avoids interval arithmetic, which counts days in the session time zone."""
    return f"timestamp_micros(unix_micros({ts}) + {literal(hours * SECONDS_PER_HOUR * 1_000_000)})"


def local_day(tz: str, ts: str = "ts") -> str:
    """Return the local date of a timestamp in time zone `tz`."""
    return utc_day(f"from_utc_timestamp({ts}, {literal(tz)})")


def local_day_hours(tz: str, day: str) -> str:
    """Return the length of a local day in hours (23 or 25 on DST transitions)."""
    start, end = (
        epoch_hour(f"to_utc_timestamp({day_start(bound)}, {literal(tz)})")
        for bound in (day, f"date_add({day}, 1)")
    )
    return f"int({end} - {start})"


def explode_date_range(start: str, end: str) -> str:
    """Generate one row per date from `start` to `end` inclusive, or no rows if the bounds are reversed or null."""
    return f"explode(IF({start} <= {end}, sequence({start}, {end}), NULL))"


def within_days(start: date, end: date, ts: str = "ts") -> str:
    """Check whether a timestamp is in an inclusive UTC date range. Supports Parquet predicate pushdown."""
    return f"{ts} >= {day_start(literal(start))} AND {ts} < {day_start(f'date_add({literal(end)}, 1)')}"


def date_in_days(day: str, days: Collection[date]) -> str:
    """Check whether a date is in `days`. Long runs of consecutive dates become ranges to keep the SQL short."""
    indexed_days = enumerate(sorted(set(days)))
    consecutive_runs = [
        [value for _, value in run]
        for _, run in groupby(indexed_days, lambda item: item[1].toordinal() - item[0])
    ]
    range_predicates = [
        f"{day} >= {literal(run[0])} AND {day} <= {literal(run[-1])}"
        for run in consecutive_runs
        if len(run) >= _MIN_RANGE_DAYS
    ]
    remaining_days = [
        value for run in consecutive_runs if len(run) < _MIN_RANGE_DAYS for value in run
    ]
    return f"({' OR '.join([*range_predicates, one_of(day, remaining_days)])})"


def timestamp_in_days(days: Collection[date], ts: str = "ts") -> str:
    """Check whether a timestamp falls on one of the given UTC dates."""
    return (
        f"{within_days(min(days), max(days), ts)} AND {date_in_days(utc_day(ts), days)}"
        if days
        else "FALSE"
    )


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end` inclusive."""
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def expand_days(days: Iterable[date], before: int = 0, after: int = 0) -> set[date]:
    """Expand each date to the inclusive window from `before` days earlier to `after` days later."""
    return {
        day + timedelta(offset) for day in days for offset in range(-before, after + 1)
    }
