"""Job reports, stored as tables because they can be too large to log."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wattlake.session import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportStore:
    """Stores each run's reports under `<root>/reports/<name>/run=<id>`."""

    root: str

    def path(self, name: str) -> str:
        """Return the path of the Parquet table that contains the named report for all runs."""
        return f"{self.root}/reports/{name}"

    def file(self, name: str, df: DataFrame) -> DataFrame:
        """Write this run's report with a `reported_at` timestamp, and return the stored rows without it."""
        timestamped = df.selectExpr("*", "current_timestamp() AS reported_at")
        return write_table(
            timestamped, f"{self.path(name)}/run={uuid.uuid4().hex}"
        ).drop("reported_at")

    def file_failures(self, name: str, failures: DataFrame) -> DataFrame:
        """Write a failure report and log a warning if it is not empty."""
        report = self.file(name, failures)
        if count := report.count():
            log.warning(
                "%s: %d, listed in %s", name.replace("_", " "), count, self.path(name)
            )
        return report
