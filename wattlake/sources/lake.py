"""The raw lake: market and weather observations partitioned by dataset, year, month and day, plus job reports."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattlake import schemas
from wattlake.functions.sql import exprs
from wattlake.functions.time import timestamp_in_days, utc_day
from wattlake.operators.versions import winning_rows
from wattlake.sources import files
from wattlake.sources.partitioned import PartitionedTable
from wattlake.sources.reports import ReportStore

DATASETS = ("market", "weather")


def latest_market_rows(rows: DataFrame) -> DataFrame:
    """Return the latest ingested row per area, signal and hour, even if its value is null."""
    return winning_rows(rows, ["area_id", "signal"], "ingested_at", ["unit"])


def get_latest_weather_rows(rows: DataFrame) -> DataFrame:
    """Return the latest ingested row per site, variable, endpoint and hour, even if its value is null."""
    return winning_rows(
        rows, ["site_id", "signal_type", "endpoint"], "ingested_at", ["unit"]
    )


@dataclass(frozen=True, kw_only=True)
class RawTable(PartitionedTable):
    """A raw dataset, optionally overlaid on `history`, a read-only table of earlier loads.

    History is never modified or copied in bulk. Reads fall back to it for each `owner` (an area or
    site ID) and day that has no rows in the lake's own files.
    """

    owner: str
    history: DataFrame | None = None
    history_paths: Sequence[str] = ()
    """The files or directories that are read in full to produce `history`, if known."""

    def history_fingerprint(self) -> int | None:
        """Hash the history files' paths, sizes and mtimes. Return None if change detection requires reading rows."""
        if self.history is None:
            return 0
        paths = [path for path in self.history_paths if files.exists(self.spark, path)]
        if not paths:
            return None
        listing = self.spark.read.load(
            paths, format="binaryFile", recursiveFileLookup=True
        )
        return listing.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]

    def is_blank(self) -> bool:
        """Return whether the table has neither files nor history."""
        return self.history is None and not self.exists()

    def written(self, days: Collection[date] | None = None) -> DataFrame:
        """Read only the lake's own files, excluding history."""
        return super().read(days)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the lake's own files, plus the history rows that they do not supersede."""
        if self.history is None:
            return self.written(days)
        history = self.history.select(*self.columns)
        if days is not None:
            history = history.where(timestamp_in_days(days))
        if not self.exists():
            return history
        lake_rows = self.written(days)
        overlap_filter = timestamp_in_days(
            self._written_days() if days is None else days
        )
        _, fallback_rows = self.split(
            history.where(overlap_filter), self.series_days(lake_rows, [self.owner])
        )
        return lake_rows.unionByName(fallback_rows).unionByName(
            history.where(f"NOT ({overlap_filter})")
        )

    def read_to_change(
        self, days: Collection[date], series_days: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows for a rewrite, including history only for affected owners and days. The rest stays in history."""
        if self.history is None or self.owner not in series_days.columns:
            return super().read_to_change(days, series_days)
        lake_rows = self.written(days)
        missing_keys = series_days.select(self.owner, "_day").subtract(
            self.series_days(lake_rows, [self.owner])
        )
        fallback_rows, _ = self.split(
            self.history.where(timestamp_in_days(days)), missing_keys
        )
        return self.split(lake_rows.unionByName(fallback_rows), series_days)

    def _written_days(self) -> list[date]:
        paths = files.glob(self.spark, f"{self.path}/{self.layout.pattern}")
        return [
            date(*(int(segment.partition("=")[2]) for segment in path.split("/")[-3:]))
            for path in paths
        ]


def open_raw_table(
    spark: SparkSession,
    root: str,
    dataset: str,
    history: DataFrame | None = None,
    history_paths: Sequence[str] = (),
) -> RawTable:
    """Open the `market` or `weather` dataset of the lake at `root`."""
    owner_column = {"market": "area_id", "weather": "site_id"}[dataset]
    schema = schemas.SCHEMAS_BY_TABLE[f"{dataset}_observations"]
    path = f"{root}/raw/dataset={dataset}"
    return RawTable(
        spark,
        path,
        schema,
        owner=owner_column,
        history=history,
        history_paths=history_paths,
    )


class Lake:
    """Both raw datasets under one root, which may be any URI that Spark can write to."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        market_history: DataFrame | None = None,
        weather_history: DataFrame | None = None,
        history_paths: Mapping[str, Sequence[str]] | None = None,
    ):
        paths = history_paths or {}
        self.spark = spark
        self.root = root
        self.reports = ReportStore(root)
        self.market = open_raw_table(
            spark, root, "market", market_history, paths.get("market", ())
        )
        self.weather = open_raw_table(
            spark, root, "weather", weather_history, paths.get("weather", ())
        )

    def table(self, dataset: str) -> RawTable:
        """Return the table for the `market` or `weather` dataset."""
        return {"market": self.market, "weather": self.weather}[dataset]

    def inventory(self) -> DataFrame:
        """Return the logical object key, row count, null count and time range for each dataset and stored day."""
        market, weather = (
            self.table(dataset)
            .read()
            .selectExpr(f"'{dataset}' AS dataset", f"{utc_day()} AS day", "ts", "value")
            for dataset in DATASETS
        )
        key_format = (
            "'raw/%1$s/year=%2$04d/month=%3$02d/%1$s_%2$04d_%3$02d_%4$02d.parquet'"
        )
        return (
            market.unionByName(weather)
            .groupBy("dataset", "day")
            .agg(
                *exprs(
                    f"format_string({key_format}, dataset, year(day), month(day), dayofmonth(day)) AS object_key",
                    "count(*) AS row_count",
                    "count_if(value IS NULL) AS null_values",
                    "min(ts) AS first_ts",
                    "max(ts) AS last_ts",
                )
            )
        )
