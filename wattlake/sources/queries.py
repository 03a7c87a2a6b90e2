"""Queries that decode the response logs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wattlake.session import materialize, new_run_path, write_table
from wattlake.sources.market import decode_chunks, list_chunks, parse_indexes
from wattlake.sources.responses import (
    CHUNK_REQUEST_KEY,
    INDEX_REQUEST_KEY,
    deduplicate_responses,
    get_latest_responses,
)
from wattlake.sources.retries import replay_fetch
from wattlake.sources.tables import Tables


def chunk_index_scan(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """List the available chunks for every series and resolution, and report failed indexes."""
    tables = Tables(spark, data_dir)
    parsed = parse_indexes(
        tables.catalog.tag(
            get_latest_responses(tables.index_responses, INDEX_REQUEST_KEY)
        )
    )
    indexes = materialize(parsed.drop("body"))
    failed_indexes = indexes.where("problem IS NOT NULL").drop("chunk_starts")
    tables.reports(root).file_failures("failed_indexes", failed_indexes)
    return list_chunks(indexes, tables.catalog)


def bulk_fetch(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Replay every logged chunk request under the retry policy, and write its final response body or failure."""
    results = replay_fetch(Tables(spark, data_dir).chunk_responses, CHUNK_REQUEST_KEY)
    return write_table(results, new_run_path(spark, root, "landed-chunks")).drop(
        "fetched_at", "body"
    )


def series_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode market chunk payloads into typed observations, tagged with signal and unit."""
    tables = Tables(spark, data_dir)
    return decode_chunks(
        deduplicate_responses(tables.chunk_responses.where("status = 200")),
        tables.catalog,
    ).select(
        "response_id", "pos", "area_id", "resolution", "ts", "value", "signal", "unit"
    )
