"""Read tables from a corpus folder."""

from pyspark.sql import DataFrame, SparkSession

# Text lengths span six orders of magnitude, so limit Python worker batches by bytes rather than rows.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MB, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table from `<folder>/<name>.parquet`."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")
