"""Incrementally update observation tables from response streams."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattlake.catalog import Catalog
from wattlake.sources.lake import latest_market_rows
from wattlake.sources.market import decode_chunks
from wattlake.sources.partitioned import PartitionedTable
from wattlake.sources.weather import decode_weather
from wattlake.warehouse.staging import MARKET_SERIES_KEY, stage_weather

STAGED_WEATHER_SCHEMA = (
    "site_id BIGINT, signal_type STRING, ts TIMESTAMP, value DOUBLE, unit STRING, endpoint STRING, "
    "fetched_at TIMESTAMP"
)


def follow(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch, resuming from `checkpoint`.

    With a trigger `interval` such as "5 minutes" the query keeps running; otherwise it processes the
    available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: process_batch(batch_df)
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def refresh_market(
    responses: DataFrame,
    catalog: Catalog,
    table: PartitionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of chunk responses into the market lake. Invalid responses never delete existing data.

    Stored rows for series and days absent from a batch are left unchanged, including their earlier loads.
    """
    df = decode_chunks(responses.where("resolution = 'hour'"), catalog).select(
        *table.columns
    )
    return follow(
        df,
        partial(table.upsert, merge=latest_market_rows, series=MARKET_SERIES_KEY),
        checkpoint,
        interval,
    )


def refresh_weather(
    responses: DataFrame,
    table: PartitionedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of weather responses into a `STAGED_WEATHER_SCHEMA` table; archive values replace forecasts."""
    df = (
        decode_weather(responses)
        .withColumnRenamed("ingested_at", "fetched_at")
        .select(*table.columns)
    )
    deduplicate = partial(stage_weather, loaded_at="fetched_at")
    return follow(
        df,
        partial(table.upsert, merge=deduplicate, series=["site_id"]),
        checkpoint,
        interval,
    )
