"""File system helpers built on the Hadoop FileSystem API, so they support any URI that Spark can write to."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. An unreachable file system raises an error instead of returning False."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def find_first_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the first path that matches the glob pattern, or None if there is no match."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return next(
        (status.getPath().toString() for status in fs.globStatus(hadoop_path) or []),
        None,
    )


def list_marked_folders(spark: SparkSession, pattern: str, marker: str) -> set[str]:
    """Return the directories that match the glob pattern and contain the marker file."""
    return {path.rpartition("/")[0] for path in glob(spark, f"{pattern}/{marker}")}


def write_marker(spark: SparkSession, directory: str, marker: str) -> None:
    """Create a marker file in the directory. The file is empty, so it cannot be partially written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{marker}")
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under `parent`. It is deleted on success and left in place on error."""
    path = f"{parent}/{uuid.uuid4().hex}"
    yield path
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
