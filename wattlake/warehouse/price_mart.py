"""A materialized price mart that merges late-arriving and revised prices without a full rebuild."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattlake.functions.sql import exprs
from wattlake.functions.time import (
    HOURS_PER_WEEK,
    explode_date_range,
    timestamp_in_days,
    plus_hours,
    utc_day,
    expand_days,
)
from wattlake.operators.versions import winning_rows
from wattlake.operators.windows import past_hours
from wattlake.sources.partitioned import (
    DAILY,
    PartitionLayout,
    PartitionedTable,
    collect_distinct_days,
    detect_layout,
)
from wattlake.warehouse.marts import LOOK_BACK_DAYS, with_rolling_price_stats
from wattlake.warehouse.staging import IS_HOME_PRICE

SCHEMA = (
    "area_id BIGINT, ts TIMESTAMP, price DOUBLE, avg_24h DOUBLE, n_24h BIGINT, avg_7d DOUBLE, n_7d BIGINT, "
    "ingested_at TIMESTAMP, revised_at TIMESTAMP"
)


class PriceMart:
    """Hourly prices with their rolling means.

    Each row stores `ingested_at`, the ingestion time of its price, so a refresh needs only the mart and the
    new rows. `revised_at` is the latest ingestion time of any price in the row's rolling windows.
    """

    def __init__(self, spark: SparkSession, path: str, layout: PartitionLayout = DAILY):
        self.table = PartitionedTable(
            spark, path, SCHEMA, detect_layout(spark, path, layout)
        )

    def build(self, observations: DataFrame) -> None:
        """Build the full mart from market observations."""
        self.table.restate(_build_mart_rows(observations.where(IS_HOME_PRICE)))

    def refresh(self, new_observations: DataFrame) -> None:
        """Upsert new market rows, rewriting only the partitions whose prices or rolling means are affected."""
        self.table.finish_rewrites()
        new_prices = new_observations.where(IS_HOME_PRICE).select(
            "area_id", "ts", "value", "ingested_at"
        )
        affected_days = self._reached_days(new_prices)
        if not affected_days:
            return
        days = self.table.layout.whole_partitions(affected_days)
        stored = self.table.read(expand_days(days, before=LOOK_BACK_DAYS))
        prices = stored.selectExpr(
            "area_id", "ts", "price AS value", "ingested_at"
        ).unionByName(new_prices)
        self.table.rewrite(_build_mart_rows(prices).where(timestamp_in_days(days)))

    def _reached_days(self, new_prices: DataFrame) -> set[date]:
        """Return the days with new prices, plus days with stored rows whose per-area rolling windows include them."""
        bounds = (
            new_prices.groupBy(*exprs("area_id", f"{utc_day()} AS day"))
            .agg(*exprs(f"{plus_hours('max(ts)', HOURS_PER_WEEK - 1)} AS until"))
            .selectExpr(
                "area_id",
                f"{explode_date_range('day', utc_day('until'))} AS day",
                "until",
            )
        )
        stored = self.table.read(collect_distinct_days(bounds, "day")).groupBy(
            *exprs("area_id", f"{utc_day()} AS day")
        )
        affected = (
            stored.agg(*exprs("min(ts) AS first_ts"))
            .join(bounds, ["area_id", "day"])
            .where("first_ts <= until")
        )
        return collect_distinct_days(new_prices) | collect_distinct_days(
            affected, "day"
        )


def _build_mart_rows(prices: DataFrame) -> DataFrame:
    current = winning_rows(prices, ["area_id"], "ingested_at").withColumnRenamed(
        "value", "price"
    )
    return with_rolling_price_stats(
        current, revised_at=past_hours("max(ingested_at)", HOURS_PER_WEEK - 1)
    )
