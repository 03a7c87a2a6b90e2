"""Time-partitioned Parquet tables with partition-level updates.

Each table supports a single writer at a time. Only sets of days are collected to the driver, so
their size is bounded by the date range rather than the row count.

Data is only deleted through Spark's dynamic partition overwrite, which needs at least one row. An
emptied partition therefore holds a single all-null placeholder row, which is filtered out on read.
"""

import random
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wattlake.functions.sql import exprs, literal, literal_frame
from wattlake.functions.time import (
    date_in_days,
    timestamp_in_days,
    utc_day,
    expand_days,
)
from wattlake.operators.joins import split_by_day_keys
from wattlake.schemas import column_names
from wattlake.session import temporary_copy, write_table
from wattlake.sources import files

MergeFn = Callable[[DataFrame], DataFrame]

# Read up to this many partitions by explicit path to avoid listing the whole table.
_MAX_NAMED_PARTITIONS = 32


@dataclass(frozen=True)
class PartitionLayout:
    """Maps days to partition directories."""

    columns: Mapping[str, str]
    """SQL template for each partition column, with `{day}` as the date placeholder."""
    column_types: str
    first_day: str
    """SQL expression that derives a partition's start date from its partition columns."""
    folder: str
    """Partition directory template, formatted with the partition's start date."""
    partition_of: Callable[[date], date]
    """Maps a day to the start date of its partition."""
    most_days: int

    @property
    def pattern(self) -> str:
        """A glob pattern that matches every partition directory."""
        return "/".join(f"{name}=*" for name in self.columns)

    def partitions(self, days: Collection[date]) -> set[date]:
        """Return the start dates of the partitions that contain `days`."""
        return {self.partition_of(day) for day in days}

    def whole_partitions(self, days: Collection[date]) -> set[date]:
        """Expand `days` to include every day in their partitions."""
        partitions = self.partitions(days)
        candidate_days = expand_days(partitions, after=self.most_days - 1)
        return {day for day in candidate_days if self.partition_of(day) in partitions}


YEAR_MONTH_DAY = PartitionLayout(
    columns={
        "year": "year({day})",
        "month": "lpad(string(month({day})), 2, '0')",
        "day": "lpad(string(dayofmonth({day})), 2, '0')",
    },
    column_types="year INT, month INT, day INT",
    first_day="make_date(year, month, day)",
    folder="year={0.year}/month={0.month:02}/day={0.day:02}",
    partition_of=lambda day: day,
    most_days=1,
)


def _make_single_level_layout(
    name: str, sql: str, partition_of: Callable[[date], date], max_days: int
) -> PartitionLayout:
    return PartitionLayout(
        {name: sql}, f"{name} DATE", name, name + "={0}", partition_of, max_days
    )


DAILY = _make_single_level_layout("utc_day", "{day}", lambda day: day, 1)
MONTHLY = _make_single_level_layout(
    "utc_month", "trunc({day}, 'month')", lambda day: day.replace(day=1), 31
)
YEARLY = _make_single_level_layout(
    "utc_year", "trunc({day}, 'year')", lambda day: day.replace(month=1, day=1), 366
)


def detect_layout(
    spark: SparkSession, path: str, default: PartitionLayout
) -> PartitionLayout:
    """Return the existing monthly or daily layout of the table at `path`, or `default` if neither is found."""
    for layout in (MONTHLY, DAILY):
        if files.find_first_match(spark, f"{path}/{layout.pattern}"):
            return layout
    return default


def collect_distinct_days(df: DataFrame, day_expr: str = utc_day()) -> set[date]:
    """Collect the distinct days in `df` to the driver."""
    return {row[0] for row in df.selectExpr(day_expr).distinct().collect()}


@dataclass(frozen=True)
class PartitionedTable:
    """A table with an explicit schema, whose rows are assigned to partitions by the UTC date of `ts`."""

    spark: SparkSession
    path: str
    schema: str
    layout: PartitionLayout = YEAR_MONTH_DAY
    ts: str = "ts"
    rebalance: bool = True
    """Whether to shuffle before writing. Unnecessary if each day's rows are already in only a few tasks."""

    @property
    def columns(self) -> list[str]:
        """The column names, excluding partition columns."""
        return column_names(self.schema)

    def exists(self) -> bool:
        """Return whether the table has ever been written to."""
        return files.exists(self.spark, self.path)

    def is_blank(self) -> bool:
        """Return whether there is no existing data to read or merge with."""
        return not self.exists()

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given `days` using partition pruning."""
        paths = self._folders(days)
        if not paths:
            return literal_frame(self.spark, self.schema)
        reader = self.spark.read.schema(f"{self.schema}, {self.layout.column_types}")
        df = reader.option("basePath", self.path).parquet(*paths)
        if days is not None:
            df = df.where(self._holds(days)).where(timestamp_in_days(days, self.ts))
        return df.select(*self.columns).where(
            f"{self.ts} IS NOT NULL OR {self.columns[0]} IS NOT NULL"
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, leaving existing files unchanged."""
        self.finish_rewrites()
        # A unique attempt ID keeps the commit from picking up task output left behind by a killed job.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        self._writer(self._dated(df)).option(
            "mapreduce.job.application.attempt.id", attempt_id
        ).save(mode="append")

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`. An empty DataFrame overwrites nothing."""
        self.finish_rewrites()
        self._swap_in(df)

    def restate(self, df: DataFrame, days: Collection[date] | None = None) -> None:
        """Overwrite the whole table, or the partitions containing `days`, with `df`.

        Unlike `replace`, this truncates the partitions that have no rows in `df`.
        """
        self.finish_rewrites()
        self._restate(df, days)

    def upsert(
        self,
        batch: DataFrame,
        merge: MergeFn,
        days: Collection[date] | None = None,
        series: Sequence[str] = (),
    ) -> None:
        """Upsert a batch into the affected partitions. `days`, if given, must include every day in the batch.

        `merge` must reduce existing and new rows to one per key, regardless of order or duplicates. If `series` key
        columns are given, it receives only the series and days present in the batch; all other rows are unchanged.
        """
        if self.is_blank():
            self.replace(merge(batch))
        elif days is None:
            with temporary_copy(batch) as staged_batch:
                self.upsert(
                    staged_batch,
                    merge,
                    collect_distinct_days(staged_batch, utc_day(self.ts)),
                    series,
                )
        elif days:
            self.finish_rewrites()
            batch = batch.select(*self.columns)
            days = self.layout.whole_partitions(days)
            if series:
                affected, unaffected = self.read_to_change(
                    days, self.series_days(batch, series)
                )
            else:
                affected = self.read(days)
                unaffected = literal_frame(self.spark, self.schema)
            self.rewrite(
                merge(affected.unionByName(batch))
                .select(*self.columns)
                .unionByName(unaffected)
            )

    def series_days(self, df: DataFrame, series: Sequence[str]) -> DataFrame:
        """Return the distinct (series, day) keys in `df`, for use with `split`."""
        return self._dated(df).select(*series, "_day").distinct()

    def split(
        self, df: DataFrame, series_days: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` into the rows that match a key in `series_days` and the rows that do not."""
        matched, unmatched = split_by_day_keys(self._dated(df), series_days, "_day")
        return matched.drop("_day"), unmatched.drop("_day")

    def read_to_change(
        self, days: Collection[date], series_days: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Read `days` and return the rows matching `series_days` and the rest, which a `rewrite` must preserve."""
        return self.split(self.read(days), series_days)

    def rewrite(self, df: DataFrame, days: Collection[date] = ()) -> None:
        """Overwrite partitions with rows derived from them. Partitions for `days` that get no rows are truncated.

        Partition overwrite is not atomic, so the rows are staged first. If the job fails during the
        overwrite, `finish_rewrites` completes it from the staged copy without data loss.
        """
        if not self.exists():
            self.replace(df)
            return
        with files.staging_folder(self.spark, f"{self.path}/_rewrites") as staging_dir:
            self._restate(write_table(df.select(*self.columns), staging_dir), days)

    def finish_rewrites(self) -> None:
        """Complete any `rewrite` interrupted in an earlier job. Call this before a read-modify-write."""
        staged, applied = (
            files.list_marked_folders(self.spark, f"{self.path}/_rewrites/*", marker)
            for marker in ("_SUCCESS", "_APPLIED")
        )
        for staging_dir in staged - applied:
            self._swap_in(self.spark.read.schema(self.schema).parquet(staging_dir))
            files.write_marker(self.spark, staging_dir, "_APPLIED")

    def fingerprints(self, days: Collection[date] | None = None) -> dict[date, int]:
        """Map partition start dates to a hash of file names, optionally only for `days`. Any write changes the hash."""
        paths = self._folders(days)
        if not paths:
            return {}
        reader = self.spark.read.format("binaryFile").options(
            pathGlobFilter="*.parquet", basePath=self.path
        )
        listing = reader.load(paths)
        if not set(self.layout.columns) <= set(listing.columns):
            return {}
        partitions = listing.where(
            "TRUE" if days is None else self._holds(days)
        ).groupBy(*exprs(self.layout.first_day))
        return dict(
            partitions.agg(
                *exprs("bit_xor(xxhash64(substring_index(path, '/', -1)))")
            ).collect()
        )

    def _restate(self, df: DataFrame, days: Collection[date] | None) -> None:
        """Overwrite partitions with `df`, then truncate the stale ones (unchanged files) in a second write."""
        old_hashes = self.fingerprints(days)
        self._swap_in(df)
        if stale := old_hashes and old_hashes.items() & self.fingerprints(days).items():
            placeholder = literal_frame(
                self.spark, self.schema, [[None] * len(self.columns)]
            )
            stale_days_expr = (
                f"explode(array({', '.join(literal(day) for day, _ in stale)})) AS _day"
            )
            self._overwrite(placeholder.selectExpr("*", stale_days_expr))

    def _swap_in(self, df: DataFrame) -> None:
        self._overwrite(self._dated(df))

    def _overwrite(self, df_with_day: DataFrame) -> None:
        self._writer(df_with_day).option("partitionOverwriteMode", "dynamic").save(
            mode="overwrite"
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.columns, f"{utc_day(self.ts)} AS _day")

    def _holds(self, days: Collection[date]) -> str:
        return date_in_days(self.layout.first_day, self.layout.partitions(days))

    def _folders(self, days: Collection[date] | None) -> list[str]:
        """Return the existing paths to read for `days`: partition directories if there are few, else the table root."""
        partitions = None if days is None else sorted(self.layout.partitions(days))
        by_path = partitions is not None and len(partitions) <= _MAX_NAMED_PARTITIONS
        paths = (
            [f"{self.path}/{self.layout.folder.format(day)}" for day in partitions]
            if by_path
            else [self.path]
        )
        return [path for path in paths if files.exists(self.spark, path)]

    def _writer(self, df_with_day: DataFrame) -> DataFrameWriter:
        """Build a partitioned writer. Rebalancing writes one file per small partition and splits large ones.

        Files are sorted by the columns up to `ts`, which keeps each series contiguous.
        """
        partition_cols = list(self.layout.columns)
        partition_exprs = (
            f"{sql.format(day='_day')} AS {name}"
            for name, sql in self.layout.columns.items()
        )
        sort_cols = (
            self.columns[: self.columns.index("ts") + 1]
            if "ts" in self.columns
            else self.columns[:1]
        )
        df = df_with_day.selectExpr(*self.columns, *partition_exprs)
        return (
            (df.hint("rebalance", *partition_cols) if self.rebalance else df)
            .sortWithinPartitions(*partition_cols, *sort_cols)
            .write.partitionBy(*partition_cols)
            .format("parquet")
            .option("path", self.path)
        )
