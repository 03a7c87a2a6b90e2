"""Serve batches of history requests with a single join instead of one scan per request."""

import string

from pyspark.sql import DataFrame

from wattlake.catalog import Catalog
from wattlake.functions.sql import literal
from wattlake.functions.time import utc_day
from wattlake.operators.intervals import join_day_ranges
from wattlake.operators.joins import filter_by_keys
from wattlake.warehouse.marts import with_rolling_price_stats
from wattlake.warehouse.staging import (
    IS_HOME_PRICE,
    MARKET_SERIES_KEY,
    get_current_market,
    get_home_prices,
)


def get_generation_history(
    requests: DataFrame, observations: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return hourly generation for each request's date range and source (ASCII case-insensitive; null means all)."""

    def to_ascii_upper(column: str) -> str:
        return f"translate({column}, {literal(string.ascii_lowercase)}, {literal(string.ascii_uppercase)})"

    ranges = (
        catalog.expand(requests.where("route = 'generation'"), ("signal",))
        .where(catalog.is_in("generation"))
        .where(
            f"source IS NULL OR {to_ascii_upper('source')} = {to_ascii_upper('signal')}"
        )
        .select("request_id", *MARKET_SERIES_KEY, "start_date", "end_date")
    )
    generation = filter_by_keys(
        observations.where(catalog.is_in("generation")),
        ranges.select(*MARKET_SERIES_KEY),
    )
    return join_day_ranges(
        get_current_market(generation), ranges, MARKET_SERIES_KEY, _with_day(generation)
    ).selectExpr("request_id", "signal AS source", "ts", "value AS generation_mw")


def get_price_history(requests: DataFrame, observations: DataFrame) -> DataFrame:
    """Return hourly prices for each request's date range. Rolling means also include days before the range."""
    ranges = requests.where("route = 'prices'").select(
        "request_id", "area_id", "start_date", "end_date"
    )
    price_versions = filter_by_keys(
        observations.where(IS_HOME_PRICE), ranges.select("area_id")
    )
    prices = _with_day(with_rolling_price_stats(get_home_prices(price_versions)))
    return join_day_ranges(
        prices, ranges, ["area_id"], _with_day(price_versions)
    ).select("request_id", "ts", "price", "avg_24h", "avg_7d")


def _with_day(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{utc_day()} AS day")
