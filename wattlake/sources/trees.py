"""Read directory trees that contain a large number of small text files.

Spark's file readers collect the full file listing on the driver before reading. This module distributes the
listing across tasks, one directory level at a time, and reads the files in the tasks that list them.
"""

from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from wattlake.functions.sql import literal_frame
from wattlake.session import materialize, estimate_num_partitions
from wattlake.sources import files

_MAX_REPARTITION_LEVELS = 2
_FOLDERS_PER_TASK = 2_000
_FILES_PER_BATCH = 256

_FILE_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_ms": pa.int64(), "content": pa.binary()}
)


def read_text_files(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Return the `path` (a URI), `modified_at` and full `text` of each file under `root` ending in `suffix`.

    Empty files and names that start with a dot or an underscore are skipped. Falls back to Spark's reader if
    Arrow cannot open the filesystem.
    """
    matches = files.glob(spark, root)
    uri = quote(matches[0], safe="/:@") if len(matches) == 1 else None
    if uri and _is_arrow_folder(uri):
        return _read_on_executors(spark, uri, suffix)
    text_df = spark.read.schema("value STRING").text(
        root, wholetext=True, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
    )
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS modified_at",
        "value AS text",
    )


def _is_arrow_folder(uri: str) -> bool:
    try:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        return filesystem.get_file_info(base_path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _read_on_executors(spark: SparkSession, uri: str, suffix: str) -> DataFrame:
    filesystem, base_path = fs.FileSystem.from_uri(uri)

    def list_entries(batches, recursive: bool):
        for batch in batches:
            for entry in filesystem.get_file_info(batch["entry"].to_pylist()):
                selector = fs.FileSelector(entry.path, recursive=recursive)
                for file_info in (
                    [entry] if entry.is_file else filesystem.get_file_info(selector)
                ):
                    parts = file_info.path.removeprefix(base_path).split("/")
                    if not any(
                        part.startswith(".") or part.startswith("_") and "=" not in part
                        for part in parts
                    ):
                        yield file_info

    def list_next_level(batches):
        for entry_batch in batched(
            list_entries(batches, recursive=False), _FILES_PER_BATCH
        ):
            yield pa.record_batch({"entry": [entry.path for entry in entry_batch]})

    def read_file(file: fs.FileInfo) -> dict:
        with filesystem.open_input_stream(file.path, compression=None) as stream:
            path = uri + quote(file.path.removeprefix(base_path), safe="/=+")
            return {
                "path": path,
                "modified_ms": file.mtime_ns // 1_000_000,
                "content": stream.read(file.size),
            }

    def read_partition(batches):
        matches = (
            file
            for file in list_entries(batches, recursive=True)
            if file.size and file.path.endswith(suffix)
        )
        for file_batch in batched(matches, _FILES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(
                [read_file(file) for file in file_batch], _FILE_SCHEMA
            )

    entries = literal_frame(spark, "entry STRING", [(base_path,)])
    for _ in range(_MAX_REPARTITION_LEVELS):
        entries = materialize(entries.mapInArrow(list_next_level, "entry STRING"))
        entries = entries.repartition(
            estimate_num_partitions(entries, _FOLDERS_PER_TASK), "entry"
        )
    return entries.mapInArrow(
        read_partition, "path STRING, modified_ms BIGINT, content BINARY"
    ).selectExpr(
        "path",
        "timestamp_millis(modified_ms) AS modified_at",
        "string(content) AS text",
    )
