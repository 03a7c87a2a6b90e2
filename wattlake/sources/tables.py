"""Readers for the input tables in a data folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wattlake import schemas
from wattlake.catalog import Catalog
from wattlake.session import apply_tuning_defaults, new_work_path
from wattlake.sources import files
from wattlake.sources.lake import DATASETS, Lake, RawTable, open_raw_table
from wattlake.sources.reports import ReportStore
from wattlake.sources.responses import RecordedSource


def _table_property(name: str) -> property:
    return property(lambda tables: tables.read(name), doc=f"The table `{name}`.")


class Tables:
    """A data folder that stores each input table as `<name>.parquet`, either a single file or a folder.

    The folder may also be a lake root. In that case, the observations written by jobs are layered on
    top of the two input observation tables, which are then optional.
    """

    areas = _table_property("market_areas")
    sites = _table_property("weather_sites")
    index_responses = _table_property("index_responses")
    chunk_responses = _table_property("chunk_responses")
    weather_responses = _table_property("weather_responses")
    runs = _table_property("ingest_runs")
    history_requests = _table_property("history_requests")
    model_runs = _table_property("model_runs")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_tuning_defaults(spark)
        self.folder = str(folder).rstrip("/")
        if not files.exists(spark, self.folder):
            raise FileNotFoundError(f"There is no data folder {self.folder}.")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        schema = schemas.SCHEMAS_BY_TABLE[name]
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .selectExpr(*schemas.column_names(schema))
        )

    def stream(self, name: str, bytes_per_batch: int = 256 * 2**30) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[name])
        # With the default maxFileAge, Spark would skip new files whose modification time is over a week old.
        reader = reader.options(
            maxBytesPerTrigger=bytes_per_batch,
            recursiveFileLookup=True,
            maxFileAge="36500d",
        )
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    @cached_property
    def market(self) -> DataFrame:
        """The raw market observations."""
        return self._observations("market")

    @cached_property
    def weather(self) -> DataFrame:
        """The raw weather observations."""
        return self._observations("weather")

    @cached_property
    def catalog(self) -> Catalog:
        """The signal catalog."""
        return Catalog.from_table(self.read("signal_catalog"))

    @property
    def source(self) -> RecordedSource:
        """A source backed by the three response logs instead of the live APIs."""
        return RecordedSource(lambda feed: self.read(f"{feed}_responses"))

    def reports(self, root: str | None = None) -> ReportStore:
        """Return a report store for a job without a lake. `root` defaults to a new folder."""
        return ReportStore(root or new_work_path(self.spark, "job"))

    def lake(self, root: str | None = None) -> Lake:
        """Return a writable lake layered on top of this folder's observations. `root` defaults to a new folder."""
        datasets = {name: self._dataset(name) for name in DATASETS}
        paths = {name: [self.path(f"{name}_observations")] for name in DATASETS}
        if root is not None and root.rstrip("/") == self.folder:
            return Lake(
                self.spark,
                self.folder,
                *(table.history for table in datasets.values()),
                paths,
            )
        history = (
            None if table.is_blank() else table.read() for table in datasets.values()
        )
        paths = {name: [*paths[name], table.path] for name, table in datasets.items()}
        return Lake(
            self.spark, root or new_work_path(self.spark, "lake"), *history, paths
        )

    def _observations(self, dataset: str) -> DataFrame:
        table = self._dataset(dataset)
        if table.is_blank():
            raise FileNotFoundError(
                f"There are no {dataset} observations in {self.folder}."
            )
        return table.read()

    def _dataset(self, dataset: str) -> RawTable:
        name = f"{dataset}_observations"
        history = self.read(name) if files.exists(self.spark, self.path(name)) else None
        return open_raw_table(self.spark, self.folder, dataset, history)
