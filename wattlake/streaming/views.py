"""Materialized views maintained incrementally from a stream of new and revised market observations."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattlake.analytics.demand import LOAD_SIGNALS, stress_alerts
from wattlake.analytics.generation import daily_overview
from wattlake.catalog import HOME_PRICE, Catalog
from wattlake.functions.sql import one_of
from wattlake.functions.time import day_start, utc_day
from wattlake.operators.versions import winning_rows
from wattlake.session import temporary_copy
from wattlake.sources.partitioned import (
    DAILY,
    PartitionLayout,
    PartitionedTable,
    collect_distinct_days,
    detect_layout,
)
from wattlake.streaming.refresh import follow
from wattlake.warehouse.marts import price_spreads
from wattlake.warehouse.staging import MARKET_SERIES_KEY

_CURRENT_ROWS_SCHEMA = (
    "area_id BIGINT, signal STRING, ts TIMESTAMP, value DOUBLE, ingested_at TIMESTAMP"
)


@dataclass(frozen=True)
class View:
    """A view definition. Its output for an area and day depends only on that area and day's current `signals` rows."""

    signals: list[str]
    schema: str
    derive: Callable[[DataFrame], DataFrame]
    ts: str = "ts"


def summary_view(catalog: Catalog) -> View:
    """Define the view of daily generation, renewable share and mean price."""
    return View(
        [*catalog.names("generation"), HOME_PRICE],
        "area_id BIGINT, day DATE, total_mwh DOUBLE, renewable_mwh DOUBLE, renewable_share DOUBLE, "
        "avg_price DOUBLE",
        partial(daily_overview, catalog=catalog),
        day_start(),
    )


def spread_view(catalog: Catalog) -> View:
    """Define the view of hourly spreads: each neighbour's price minus the home price."""
    return View(
        [*catalog.names("neighbour_price"), HOME_PRICE],
        "area_id BIGINT, zone STRING, ts TIMESTAMP, neighbour_price DOUBLE, home_price DOUBLE, spread DOUBLE",
        partial(price_spreads, catalog=catalog),
    )


def stress_view() -> View:
    """Define the view of grid-stress alerts that remain valid after revisions."""
    return View(
        LOAD_SIGNALS,
        "area_id BIGINT, ts TIMESTAMP, residual_mw DOUBLE, consumption_mw DOUBLE, residual_share DOUBLE",
        stress_alerts,
    )


class LiveView:
    """A view materialized under `root`, alongside a state table of its current input rows.

    The state table retains unmatched prices across restarts and lets a revision replace the previous
    value. The result is recomputed for the areas and days affected by each batch, which handles inserts,
    updates and deletes. `layout` applies only to a new view; an existing view keeps its partition layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        view: View,
        layout: PartitionLayout = DAILY,
    ):
        layout = detect_layout(spark, f"{root}/current", layout)
        self.view = view
        self.checkpoint = f"{root}/checkpoint"
        self.current = PartitionedTable(
            spark, f"{root}/current", _CURRENT_ROWS_SCHEMA, layout
        )
        self.result = PartitionedTable(
            spark, f"{root}/result", view.schema, layout, view.ts
        )

    def follow(
        self, observations: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start updating the view from a stream of market observations, resuming from its checkpoint."""
        view_input = observations.where(one_of("signal", self.view.signals)).select(
            *self.current.columns
        )
        return follow(view_input, self.apply, self.checkpoint, interval)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert a batch of observations and recompute the affected areas and days, leaving others unchanged."""
        with temporary_copy(
            self.current.series_days(batch_df, ["area_id"])
        ) as affected_keys:
            days = self.current.layout.whole_partitions(
                collect_distinct_days(affected_keys, "_day")
            )
            if not days:
                return
            deduplicate = partial(
                winning_rows, series=MARKET_SERIES_KEY, rank="ingested_at"
            )
            self.current.upsert(batch_df, deduplicate, days, MARKET_SERIES_KEY)
            self.result.finish_rewrites()
            current, _ = self.current.split(self.current.read(days), affected_keys)
            _, unchanged = self.result.split(self.result.read(days), affected_keys)
            recomputed = self.view.derive(
                current.selectExpr("*", f"{utc_day()} AS day")
            )
            self.result.rewrite(
                recomputed.select(*self.result.columns).unionByName(unchanged), days
            )
