"""The ingestion entry point."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from wattlake.functions.sql import literal
from wattlake.functions.time import explode_date_range
from wattlake.jobs.backfill import backfill
from wattlake.jobs.feeds import Feed
from wattlake.jobs.refetch import refetch
from wattlake.jobs.revisions import daily_increment
from wattlake.session import run_concurrently
from wattlake.sources.lake import Lake


def ingest(
    lake: Lake,
    feeds: Sequence[Feed],
    areas: DataFrame,
    now: datetime,
    start_date: date | None = None,
    end_date: date | None = None,
    overwrite: bool = False,
) -> None:
    """Backfill `areas` from `start_date` through `end_date`, or refresh yesterday and today if no dates are given.

    A backfill commits in yearly batches and records each day's status in the lake's journal. Existing days
    are skipped unless `overwrite` is set, in which case they are refetched and their stale rows replaced.
    """
    if (start_date is None) != (end_date is None):
        raise ValueError("Give both start_date and end_date, or neither.")
    if start_date is None:
        job = partial(daily_increment, areas=areas, now=now)
    else:
        days_expr = (
            f"{explode_date_range(literal(start_date), literal(end_date))} AS day"
        )
        requested = areas.select("area_id").distinct().selectExpr("*", days_expr)
        year_starts = [
            date(year + 1, 1, 1) for year in range(start_date.year, end_date.year)
        ]
        job = partial(
            refetch if overwrite else partial(backfill, commit_points=year_starts),
            requested=requested,
        )
    run_concurrently(lake.spark, *(partial(job, lake, feed) for feed in feeds))
