"""Full exports of the lake for consumers outside Spark."""

from pyspark.sql import DataFrame

from wattlake.operators.joins import broadcast_if_small
from wattlake.operators.ordering import add_global_row_number
from wattlake.session import write_table

TIME_SORT_KEYS = ("ts", "area_id", "signal", "ingested_at", "value", "unit")


def export_in_time_order(market: DataFrame, path: str) -> DataFrame:
    """Export all market rows sorted by time, with a global row number. File names follow the sort order."""
    numbered = add_global_row_number(
        market.select("ts", "area_id", "signal", "value", "unit", "ingested_at"),
        TIME_SORT_KEYS,
    )
    return write_table(numbered, path)


def union_observations(
    market: DataFrame, weather: DataFrame, sites: DataFrame
) -> DataFrame:
    """Union market and weather data in long format. All rows are kept; unknown sites get a null `area_id`."""
    common_cols = ("ts", "value", "unit", "ingested_at")
    weather_with_area = weather.join(
        broadcast_if_small(sites.select("site_id", "area_id")), "site_id", "left"
    )
    return market.selectExpr(
        "'market' AS dataset",
        "area_id",
        "bigint(NULL) AS site_id",
        "signal",
        *common_cols
    ).unionByName(
        weather_with_area.selectExpr(
            "'weather' AS dataset",
            "area_id",
            "site_id",
            "signal_type AS signal",
            *common_cols
        )
    )
