"""Session settings, shared work directories and helpers for jobs that run multiple Spark actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wattlake.sources.files import staging_folder

T = TypeVar("T")

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Jobs repeat the same few stages, so cache their generated classes to avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

TUNING_SETTINGS = {
    # File sizes underestimate these tables by about 50x. Limit static broadcast joins to tiny files,
    # and let AQE broadcast larger tables based on measured shuffle sizes.
    "spark.sql.autoBroadcastJoinThreshold": "512k",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Partitions are also sized by compressed bytes. A row takes about 2 bytes on disk and 12 in a shuffle, but
    # over 100 in a sort, so Spark's defaults would let a single task grow to gigabytes.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Parquet can only skip row groups by time if timestamps are 64-bit integers.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # An object with duplicate keys is still valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_work_scope: ContextVar[str | None] = ContextVar("work_scope", default=None)


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("wattlake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_tuning_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's tuning settings without overriding values already set on the session."""
    for name, value in TUNING_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), which all executors must be able to access.

    It is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wattlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """Return a unique work directory path under the checkpoint directory."""
    parent = (
        _work_scope.get()
        or f"{get_checkpoint_dir(spark)}/wattlake-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{label}-{uuid.uuid4().hex}"


def new_run_path(spark: SparkSession, root: str | None, label: str) -> str:
    """Return a unique output path for a run: a new partition under `root` if given, otherwise a work directory."""
    return (
        f"{root.rstrip('/')}/run={uuid.uuid4().hex}"
        if root
        else new_work_path(spark, label)
    )


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the work directories created inside the block on success. Consume lazy results before exiting.

    Jobs on other threads are not affected, unless the block started them with `run_concurrently`.
    """
    with staging_folder(spark, get_checkpoint_dir(spark)) as scope_dir:
        token = _work_scope.set(scope_dir)
        try:
            yield
        finally:
            _work_scope.reset(token)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet table and read it back. Fails if the table already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet under the checkpoint directory.

    The copy survives executor loss, allows column pruning downstream, and gives the planner an
    actual size for choosing join strategies.
    """
    return write_table(rows, new_work_path(rows.sparkSession, "step"))


@contextmanager
def temporary_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy when the block succeeds, so long-running streams do not leak files."""
    with staging_folder(
        rows.sparkSession, get_checkpoint_dir(rows.sparkSession)
    ) as staging_dir:
        yield write_table(rows, staging_dir)


def estimate_num_partitions(rows: DataFrame, rows_per_task: int) -> int:
    """Return a partition count targeting `rows_per_task`, at least the default parallelism. Triggers a count."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / rows_per_task),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently. All of them finish before the first error is raised."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
