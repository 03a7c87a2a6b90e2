"""Backfill days missing from the lake. Completed days are never modified, and interrupted jobs can be restarted."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame

from wattlake.functions.sql import exprs, literal, literal_frame
from wattlake.jobs.feeds import Feed
from wattlake.jobs.scans import Scan
from wattlake.operators.joins import force_shuffle_join
from wattlake.plans.runs import AREA_DAY_KEY, get_backfill_days, rejected_runs
from wattlake.session import materialize, run_concurrently, write_table
from wattlake.sources import files
from wattlake.sources.lake import Lake
from wattlake.sources.partitioned import collect_distinct_days

log = logging.getLogger(__name__)


class BackfillJournal:
    """Write-ahead log of backfill results for one dataset, partitioned by attempt.

    Each entry is persisted before its data is written and marked as finished afterwards, so a restarted
    job can identify potentially incomplete days from storage alone.
    """

    _FINISHED = "_FINISHED"

    def __init__(self, lake: Lake, dataset: str):
        self.spark = lake.spark
        self.path = f"{lake.root}/journal/{dataset}"

    def next_attempt(self) -> int:
        """Return the next attempt number, starting at 1."""
        attempt_folders = files.glob(self.spark, f"{self.path}/attempt=*")
        return 1 + max(
            (int(folder.rpartition("=")[2]) for folder in attempt_folders), default=0
        )

    @contextmanager
    def entry(
        self, attempt: int, batch_id: int, summary: DataFrame
    ) -> Iterator[DataFrame]:
        """Record a pending write and mark it as finished if the `with` block succeeds."""
        folder = self._folder(attempt, batch_id)
        yield write_table(summary, folder)
        files.write_marker(self.spark, folder, self._FINISHED)

    def finished_days(self) -> DataFrame:
        """Return each fully written area and day, with the `attempt` that committed it."""
        return (
            self._days(self._entries(self._FINISHED))
            .where("row_count > 0")
            .drop("row_count")
        )

    def unfinished_days(self) -> DataFrame:
        """Return the areas and days with uncommitted writes that no later attempt has resolved."""
        committed = self._entries(self._FINISHED)
        uncommitted = (
            self._days(self._entries("_SUCCESS") - committed)
            .where("row_count > 0")
            .alias("begun")
        )
        is_superseded = "begun.area_id = later.area_id AND begun.day = later.day AND begun.attempt < later.attempt"
        return (
            uncommitted.join(
                self._days(committed).alias("later"), exprs(is_superseded), "left_anti"
            )
            .select(*AREA_DAY_KEY)
            .distinct()
        )

    def _folder(self, attempt: int | str, batch_id: int | str) -> str:
        return f"{self.path}/attempt={attempt}/part={batch_id}"

    def _entries(self, marker: str) -> set[str]:
        return files.list_marked_folders(self.spark, self._folder("*", "*"), marker)

    def _days(self, entry_paths: set[str]) -> DataFrame:
        schema = "area_id BIGINT, day DATE, row_count BIGINT, attempt INT"
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = (
            reader.parquet(*entry_paths)
            if entry_paths
            else literal_frame(self.spark, schema)
        )
        return df.select(*AREA_DAY_KEY, "row_count", "attempt")


def backfill(
    lake: Lake, feed: Feed, requested: DataFrame, commit_points: Sequence[date] = ()
) -> DataFrame:
    """Fetch and append the requested areas and days that are missing from one dataset.

    Returns each requested day's `row_count` and `status`: skipped, failed, partial or written. Days are
    fetched and committed in batches starting at `commit_points`, so an interruption loses at most one batch.
    An interrupted batch is rolled back and refetched, since the source data may have changed.
    """
    table = lake.table(feed.dataset)
    table.finish_rewrites()
    journal = BackfillJournal(lake, feed.dataset)
    attempt = journal.next_attempt()
    _roll_back_unfinished(
        lake,
        feed,
        journal.unfinished_days().join(
            force_shuffle_join(requested), AREA_DAY_KEY, "left_semi"
        ),
    )
    stored_days = feed.stored_days(
        table.read(collect_distinct_days(requested, "day"))
    ).selectExpr("*", "TRUE AS stored")
    days = materialize(requested.join(stored_days, AREA_DAY_KEY, "left"))

    starts = [date.min, *sorted(commit_points)]
    ends = [*(start - timedelta(1) for start in starts[1:]), date.max]
    summaries = []
    for batch_id, (start, end) in enumerate(zip(starts, ends)):
        batch_filter = f"day >= {literal(start)} AND day <= {literal(end)}"
        journal_entry = partial(journal.entry, attempt, batch_id)
        summaries.append(
            _backfill_batch(lake, feed, days.where(batch_filter), journal_entry)
        )
        log.info(
            "Backfill of %s, attempt %d: part %d of %d is done",
            feed.dataset,
            attempt,
            batch_id + 1,
            len(starts),
        )
    return reduce(DataFrame.unionByName, summaries)


def backfill_runs(
    lake: Lake,
    feeds: Sequence[Feed],
    runs: DataFrame,
    commit_points: Sequence[date] = (),
) -> DataFrame:
    """Backfill every dataset for a table of runs. Runs with only one date are rejected and reported.

    Datasets are processed concurrently, and a failure in one does not prevent the others from finishing.
    """
    requested = get_backfill_days(runs)
    *summaries, _ = run_concurrently(
        lake.spark,
        *(partial(backfill, lake, feed, requested, commit_points) for feed in feeds),
        lambda: lake.reports.file_failures("rejected_runs", rejected_runs(runs)),
    )
    return reduce(DataFrame.unionByName, summaries)


def _roll_back_unfinished(lake: Lake, feed: Feed, unfinished: DataFrame) -> None:
    """Delete an interrupted attempt's rows for the given areas and days, preserving other areas' rows."""
    table = lake.table(feed.dataset)
    uncommitted = feed.locate(
        table.written(collect_distinct_days(unfinished, "day"))
    ).join(unfinished, AREA_DAY_KEY, "left_semi")
    if days := collect_distinct_days(uncommitted, "day"):
        table.rewrite(
            feed.locate(table.written(days)).join(
                unfinished, AREA_DAY_KEY, "left_anti"
            ),
            days,
        )


def _backfill_batch(
    lake: Lake, feed: Feed, days: DataFrame, journal_entry: Callable
) -> DataFrame:
    """Fetch and append one batch."""
    table = lake.table(feed.dataset)
    scan = feed.fetch(days.where("stored IS NULL").select(*AREA_DAY_KEY))

    def append_batch() -> DataFrame:
        with journal_entry(_summarize_days(feed, days, scan)) as summary:
            table.append(scan.rows)
        return summary

    report_failures = partial(
        lake.reports.file_failures, f"dropped_{feed.dataset}_series", scan.failures
    )
    summary, _ = run_concurrently(lake.spark, append_batch, report_failures)
    return summary


def _summarize_days(feed: Feed, days: DataFrame, scan: Scan) -> DataFrame:
    """Compute status and row count per area and day. Expected series default to zero rows to detect missing ones."""
    series_day_key = [*AREA_DAY_KEY, feed.series]
    series_counts = (
        scan.counts.select(*series_day_key, "rows")
        .unionByName(feed.expected(scan).selectExpr(*series_day_key, "0 AS rows"))
        .groupBy(*series_day_key)
        .agg(*exprs("sum(rows) AS rows"))
    )
    status = """CASE WHEN bool_or(stored) THEN 'skipped'
                     WHEN coalesce(sum(rows), 0) = 0 THEN 'failed'
                     WHEN min(rows) = 0 THEN 'partial'
                     ELSE 'written' END"""
    return (
        series_counts.unionByName(days, allowMissingColumns=True)
        .groupBy(*AREA_DAY_KEY)
        .agg(*exprs(f"{status} AS status", "coalesce(sum(rows), 0) AS row_count"))
        .selectExpr(
            "area_id",
            f"{literal(feed.dataset)} AS dataset",
            "day",
            "status",
            "row_count",
        )
    )
