"""Fixed reference dates and timestamps for the predefined queries.

Jobs take their dates as arguments instead of reading the system clock, so every run is reproducible.
This module defines the defaults for those arguments.
"""

from datetime import UTC, date, datetime, timedelta

DAILY_RUN = datetime(2025, 4, 8, 6, tzinfo=UTC)
WEEKLY_TRAINING = datetime(2025, 4, 7, 7, tzinfo=UTC)
FRESHNESS_CHECK = datetime(2025, 4, 8, tzinfo=UTC)
LAST_COMPLETE_DAY = date(2025, 4, 6)
NEXT_TRADING_DAY = date(2025, 4, 7)

# Watermark for incremental jobs: rows ingested at or after this time have not been processed yet.
LAST_MERGE = datetime(2025, 4, 1, tzinfo=UTC)

# The German delivery day 2025-04-07, from local midnight to local midnight.
DELIVERY_START = datetime(2025, 4, 6, 22, tzinfo=UTC)
DELIVERY_END = datetime(2025, 4, 7, 22, tzinfo=UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC already."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def last_training_time(as_of: datetime) -> datetime:
    """Return the latest weekly training time (Monday 07:00 UTC) at or before `as_of`."""
    return as_utc(as_of) - (as_utc(as_of) - WEEKLY_TRAINING) % timedelta(weeks=1)
