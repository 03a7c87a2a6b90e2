"""Read and migrate lakes in the legacy `year=YYYY/month=MM` layout, written without an explicit schema.

Days with only whole numbers stored `value` as an integer, and all others as a double. Spark's Parquet
reader cannot read both as one column, so tasks read the files with Arrow and cast each batch.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattlake.sources.partitioned import PartitionedTable

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target input split size. Larger files are divided among multiple tasks.
_SPLIT_BYTES = 32 * 2**20


class RowCountMismatchError(Exception):
    """Raised when the migrated table's row count differs from the legacy lake's."""


def read_legacy(
    spark: SparkSession, root: str, schema: str, share_bytes: int = _SPLIT_BYTES
) -> DataFrame:
    """Read all Parquet files under `root`, casting their numeric and time types to match `schema`."""
    listing = spark.read.load(
        root, format="binaryFile", recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    splits = listing.selectExpr(
        "_metadata.file_path AS uri", f"length DIV {share_bytes} + 1 AS shares"
    ).selectExpr("*", "explode(sequence(0, shares - 1)) AS share")
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    read_fn = partial(_read_splits, schema=to_arrow_schema(StructType.fromDDL(schema)))
    return splits.repartition(num_partitions, "uri", "share").mapInArrow(
        read_fn, schema
    )


def migrate(
    legacy_root: str,
    table: PartitionedTable,
    legacy_schema: str | None = None,
    adapt: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Migrate a legacy lake into `table`, verify that the row counts match, and return the migrated rows.

    If the legacy files have different columns, declare them in `legacy_schema` and map them with `adapt`.
    """
    spark = table.spark
    table.replace(adapt(read_legacy(spark, legacy_root, legacy_schema or table.schema)))
    legacy = spark.read.schema("value DOUBLE").parquet(
        legacy_root, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    migrated = table.read()
    legacy_count = legacy.count()
    migrated_count = migrated.count()
    if legacy_count != migrated_count:
        raise RowCountMismatchError(
            f"{legacy_root} has {legacy_count} rows, but {table.path} has {migrated_count}."
        )
    return migrated


def _read_splits(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        fs, path = pyarrow.fs.FileSystem.from_uri(
            split["uri"].replace("s3a://", "s3://", 1)
        )
        with pq.ParquetFile(
            path, filesystem=fs, coerce_int96_timestamp_unit="us"
        ) as file:
            for row_group in range(
                split["share"], file.num_row_groups, split["shares"]
            ):
                for record_batch in file.iter_batches(
                    row_groups=[row_group], columns=schema.names, use_threads=False
                ):
                    yield record_batch.select(schema.names).cast(schema, safe=False)
