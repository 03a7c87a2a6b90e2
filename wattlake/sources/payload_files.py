"""Read market chunks from JSON files that mirror the API's directory layout for each area:

<root>/<area_id>/<filter_id>/<region>/<filter_id>_<region>_<resolution>_<chunk_ms>.json
"""

from pyspark.sql import DataFrame, SparkSession

from wattlake.catalog import Catalog
from wattlake.functions.sql import exprs
from wattlake.session import materialize
from wattlake.sources.market import explode_pairs, parse_chunks
from wattlake.sources.reports import ReportStore
from wattlake.sources.trees import read_text_files

_CHUNK_PATH_PATTERN = r"r'/(-?\d+)/(-?\d+)/([^/]+)/\2_\3_([^/]*)_(-?\d+)\.json$'"
_SERIES_KEY = ("area_id", "signal", "resolution")


def read_chunk_files(spark: SparkSession, root: str) -> DataFrame:
    """Read chunk files as a response log with a `path` column, using the file modification time as `fetched_at`."""

    def extract_group(index: int) -> str:
        return f"regexp_extract(path, {_CHUNK_PATH_PATTERN}, {index})"

    return (
        read_text_files(spark, root, ".json")
        .where(f"path RLIKE {_CHUNK_PATH_PATTERN}")
        .selectExpr(
            "xxhash64(path) AS response_id",
            f"bigint({extract_group(1)}) AS area_id",
            f"bigint({extract_group(2)}) AS filter_id",
            f"url_decode(replace({extract_group(4)}, '+', '%2B')) AS resolution",
            f"bigint({extract_group(5)}) AS chunk_ms",
            *("modified_at AS fetched_at", "200 AS status", "text AS body", "path"),
        )
    )


def scan_chunk_files(
    spark: SparkSession, root: str, catalog: Catalog, reports: ReportStore
) -> DataFrame:
    """Summarize the files of each catalog series, and report those that are not JSON objects as corrupt."""
    parsed = parse_chunks(catalog.tag(read_chunk_files(spark, root)))
    parsed = materialize(parsed.select(*_SERIES_KEY, "path", "problem", "pairs"))
    reports.file_failures(
        "corrupt_files", parsed.where("problem IS NOT NULL").drop("pairs")
    )
    return (
        parsed.selectExpr(*_SERIES_KEY, "problem IS NOT NULL AS corrupt")
        .unionByName(explode_pairs(parsed, *_SERIES_KEY), allowMissingColumns=True)
        .groupBy(*_SERIES_KEY)
        .agg(
            *exprs(
                "count(corrupt) AS files",
                "count_if(corrupt) AS corrupt_files",
                "count(ts) AS row_count",
                "count(ts) - count(value) AS null_values",
                "min(ts) AS first_ts",
                "max(ts) AS last_ts",
            )
        )
    )
