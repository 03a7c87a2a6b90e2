"""Streaming queries over a data folder. Each processes all available input and returns its output table.

When rerun with the same `root`, a query resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from wattlake.session import new_work_path
from wattlake.sources import files
from wattlake.sources.lake import Lake
from wattlake.sources.partitioned import DAILY, PartitionedTable, detect_layout
from wattlake.sources.tables import Tables
from wattlake.streaming.refresh import (
    STAGED_WEATHER_SCHEMA,
    refresh_market,
    refresh_weather,
)
from wattlake.streaming.views import (
    LiveView,
    View,
    spread_view,
    stress_view,
    summary_view,
)


def stream_market_refresh(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Upsert new chunk payloads into a market lake, accepting arbitrarily late revisions.

    The lake is layered on top of any observation tables in `root` itself; a new lake starts empty.
    """
    tables = Tables(spark, data_dir)
    root = root or new_work_path(spark, "lake")
    lake = (
        Tables(spark, root).lake(root)
        if files.exists(spark, root)
        else Lake(spark, root)
    )
    checkpoint = f"{lake.root}/checkpoints/market"
    refresh_market(
        tables.stream("chunk_responses"), tables.catalog, lake.market, checkpoint
    ).awaitTermination()
    return lake.market.read()


def stream_weather_refresh(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Upsert new payloads into the staged weather table, replacing forecasts as archive values arrive."""
    tables = Tables(spark, data_dir)
    root = root or new_work_path(spark, "staged-weather")
    path = f"{root}/result"
    table = PartitionedTable(
        spark, path, STAGED_WEATHER_SCHEMA, detect_layout(spark, path, DAILY)
    )
    refresh_weather(
        tables.stream("weather_responses"), table, f"{root}/checkpoint"
    ).awaitTermination()
    return table.read()


def stream_daily_summary(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Update the daily summary of generation, renewable share and price from new and revised observations."""
    tables = Tables(spark, data_dir)
    return _refresh_and_read_view(tables, summary_view(tables.catalog), root)


def stream_price_spreads(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Update price spreads, matching home and neighbour prices regardless of arrival order."""
    tables = Tables(spark, data_dir)
    return _refresh_and_read_view(tables, spread_view(tables.catalog), root)


def stream_grid_stress(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Raise grid-stress alerts and retract those invalidated by revisions."""
    return _refresh_and_read_view(Tables(spark, data_dir), stress_view(), root)


def _refresh_and_read_view(tables: Tables, view: View, root: str | None) -> DataFrame:
    live_view = LiveView(
        tables.spark, root or new_work_path(tables.spark, "live-view"), view
    )
    live_view.follow(tables.stream("market_observations")).awaitTermination()
    return live_view.result.read()
