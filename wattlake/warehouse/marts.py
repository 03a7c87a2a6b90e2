"""Transformations that build the date dimension and the fact tables from current rows.

`current` is a DataFrame of `area_id`, `signal`, `day`, `ts` and `value`, ideally partitioned by area and day.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame

from wattlake.catalog import (
    HOME_PRICE,
    SITE_SLOTS,
    SOLAR,
    TOTAL_CONSUMPTION,
    WEATHER_VARIABLES,
    WIND_OFFSHORE,
    WIND_ONSHORE,
    Catalog,
)
from wattlake.functions.calendar import is_holiday, is_working_day, iso_weekday, season
from wattlake.functions.sql import exprs, literal, one_of
from wattlake.functions.time import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    explode_date_range,
    hour_of_day,
    utc_day,
)
from wattlake.operators.versions import DAY_BUCKET_COLUMN, NULL_SENTINEL
from wattlake.operators.windows import (
    TrailingAggregate,
    past_days,
    past_hours,
    with_trailing_aggregates,
)
from wattlake.warehouse.staging import IS_HOME_PRICE, value_of

# Start of the first full year of the current German bidding zone.
HISTORY_START = date(2019, 1, 1)

# Lookback window, in days, for the rolling means and lags in the fact tables.
LOOK_BACK_DAYS = 7

WEATHER_COLUMNS = tuple(
    f"{variable}__{slot}" for variable in WEATHER_VARIABLES for slot in SITE_SLOTS
)

# Weather features that drive generation: wind at the wind sites, radiation and cloud cover at the solar sites.
SITE_FEATURES = (
    "wind_speed_100m__wind_a",
    "wind_speed_100m__wind_b",
    "wind_direction_100m__wind_a",
    "wind_direction_100m__wind_b",
    "shortwave_radiation__solar_a",
    "shortwave_radiation__solar_b",
    "cloud_cover__solar_a",
    "cloud_cover__solar_b",
)

# Maps each 24-hour lag feature to its hourly source column.
LAGS = {
    "price_lag": "price",
    "wind_lag": "wind_mw",
    "solar_lag": "solar_mw",
    "consumption_lag": "consumption_mw",
    "spread_lag": "spread",
}

# Compass directions of an area's possible neighbouring zones, as used in their signal names.
NEIGHBOUR_DIRECTIONS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def build_calendar(observations: DataFrame, start: date = HISTORY_START) -> DataFrame:
    """Build the date dimension, with one row per day from `start` to the end of the latest observed year."""
    last_day = f"make_date(year({utc_day('max(ts)')}), 12, 31)"
    return (
        observations.selectExpr(f"{last_day} AS last_day")
        .selectExpr(f"{explode_date_range(literal(start), 'last_day')} AS day")
        .selectExpr(
            "day",
            "year(day) AS year",
            "month(day) AS month",
            f"{iso_weekday()} AS weekday",
            f"{season()} AS season",
            f"{is_holiday()} AS is_holiday",
            f"{is_working_day()} AS is_working_day",
        )
    )


def _aggregate_by_hour(current: DataFrame, agg_exprs: list[Column]) -> DataFrame:
    """Aggregate by area and hour. The day bucket, if present, is added to the grouping key to avoid a shuffle."""
    bucket_cols = [DAY_BUCKET_COLUMN] if DAY_BUCKET_COLUMN in current.columns else []
    return (
        current.groupBy("area_id", "day", "ts", *bucket_cols)
        .agg(*agg_exprs)
        .drop(*bucket_cols)
    )


def with_hourly_aggregates(
    current: DataFrame, signals: list[str], *agg_exprs: str
) -> DataFrame:
    """Return the rows for `signals`, adding the aliased `agg_exprs` computed over all rows per area and hour.

    Each hour is aggregated into one row and then exploded, which avoids the sort a window function needs.
    """
    value_exprs = ", ".join(
        f"max(cell) FILTER (WHERE signal = {literal(signal)})" for signal in signals
    )
    signal_array = f"CAST(array({', '.join(map(literal, signals))}) AS ARRAY<STRING>)"
    hourly = _aggregate_by_hour(
        current.selectExpr("*", f"coalesce(value, {NULL_SENTINEL}) AS cell"),
        exprs(f"CAST(array({value_exprs}) AS ARRAY<DOUBLE>) AS cells", *agg_exprs),
    )
    return (
        hourly.selectExpr("*", "posexplode_outer(cells) AS (place, cell)")
        .where("cell IS NOT NULL")
        .selectExpr(
            "*",
            f"{signal_array}[place] AS signal",
            f"nullif(cell, {NULL_SENTINEL}) AS value",
        )
        .drop("cells", "place", "cell")
    )


def build_energy_generation(current: DataFrame, catalog: Catalog) -> DataFrame:
    """Return hourly generation by source, with each source's share of the hourly total."""
    generation = current.where(catalog.is_in("generation"))
    return with_hourly_aggregates(
        generation, catalog.names("generation"), "sum(value) AS total_mw"
    ).selectExpr(
        "area_id",
        "ts",
        "signal AS source",
        "value AS generation_mw",
        f"{catalog.is_renewable} AS is_renewable",
        "try_divide(value, total_mw) AS share_of_hour",
    )


def with_rolling_price_stats(
    prices: DataFrame, **extra_aggregates: TrailingAggregate
) -> DataFrame:
    """Add the rolling 24-hour and 7-day mean and count of `price`, including the current hour."""
    lookback_24h = HOURS_PER_DAY - 1
    lookback_7d = HOURS_PER_WEEK - 1
    return with_trailing_aggregates(
        prices.drop("day"),
        ["area_id"],
        avg_24h=past_hours("avg(price)", lookback_24h),
        n_24h=past_hours("count(price)", lookback_24h),
        avg_7d=past_hours("avg(price)", lookback_7d),
        n_7d=past_hours("count(price)", lookback_7d),
        **extra_aggregates,
    )


def price_spreads(current: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each neighbour's price minus the home price. A positive spread means that home power is cheaper."""
    zones = catalog.names("neighbour_price")
    prices = current.where(one_of("signal", [*zones, HOME_PRICE]))
    home_price_exprs = (
        f"{value_of(HOME_PRICE)} AS home_price",
        f"bool_or({IS_HOME_PRICE}) AS paired",
    )
    return (
        with_hourly_aggregates(prices, zones, *home_price_exprs)
        .where("paired")
        .selectExpr(
            "area_id",
            "signal AS zone",
            "ts",
            "value AS neighbour_price",
            "home_price",
            "value - home_price AS spread",
        )
    )


def build_weather_features(weather: DataFrame) -> DataFrame:
    """Pivot current weather values to one row per area and hour, with a column per variable and slot."""
    pivot_exprs = (
        f"max(value) FILTER (WHERE signal_type = '{variable}' AND slot = '{slot}') AS {variable}__{slot}"
        for variable in WEATHER_VARIABLES
        for slot in SITE_SLOTS
    )
    filtered = weather.where(one_of("signal_type", WEATHER_VARIABLES))
    return _aggregate_by_hour(filtered, exprs(*pivot_exprs)).drop("day")


def select_feature_signals(market: DataFrame, catalog: Catalog) -> DataFrame:
    """Reduce market rows to the data `build_hourly_market` needs, before any shuffle.

    Signals not used in any feature only indicate which hours exist, so they collapse into one null-valued series.
    """
    required = {
        HOME_PRICE,
        WIND_ONSHORE,
        WIND_OFFSHORE,
        SOLAR,
        TOTAL_CONSUMPTION,
        *catalog.names("neighbour_price"),
    }
    unused_signals = [name for name in catalog.names() if name not in required]
    is_unused = one_of("signal", unused_signals)
    return market.where(catalog.is_in()).selectExpr(
        *market.drop("signal", "value").columns,
        f"IF({is_unused}, {literal(min(unused_signals, default=None))}, signal) AS signal",
        f"IF({is_unused}, NULL, value) AS value",
    )


def build_hourly_market(current: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the market metrics for model training, with one row per area and hour that has any catalog signal."""
    avg_neighbour_price = (
        f"avg(value) FILTER (WHERE {catalog.is_in('neighbour_price')})"
    )
    agg_exprs = exprs(
        f"{value_of(HOME_PRICE)} AS price",
        f"{value_of(WIND_ONSHORE)} + {value_of(WIND_OFFSHORE)} AS wind_mw",
        f"{value_of(SOLAR)} AS solar_mw",
        f"{value_of(TOTAL_CONSUMPTION)} AS consumption_mw",
        f"{avg_neighbour_price} - {value_of(HOME_PRICE)} AS spread",
    )
    return _aggregate_by_hour(current.where(catalog.is_in()), agg_exprs)


def build_ml_features(
    hourly: DataFrame, weather: DataFrame, by_day: bool = False
) -> DataFrame:
    """Build the feature table: targets plus calendar, lagged market and weather features.

    The inputs come from `build_hourly_market` and `build_weather_features`. Market features use only data
    from before the row's day, which prevents target leakage. With `by_day`, the join is range-partitioned
    by day, so the result can be written without another shuffle.
    """
    lagged = with_trailing_aggregates(
        hourly,
        ["area_id"],
        **{
            lag: past_hours(f"max({metric})", HOURS_PER_DAY, HOURS_PER_DAY)
            for lag, metric in LAGS.items()
        },
        price_7d=past_days("avg(price)", LOOK_BACK_DAYS, 1),
    )
    temperature_cols = [f"temperature_2m__{slot}" for slot in SITE_SLOTS]
    temperature_sum = " + ".join(
        f"coalesce({column}, 0)" for column in temperature_cols
    )
    temperature_count = " + ".join(
        f"int({column} IS NOT NULL)" for column in temperature_cols
    )
    site_weather = weather.selectExpr(
        "area_id",
        "ts",
        *SITE_FEATURES,
        f"try_divide({temperature_sum}, {temperature_count}) AS temperature",
    )
    joined = (
        _join_by_day(lagged, site_weather)
        if by_day
        else lagged.join(site_weather, ["area_id", "ts"], "left")
    )
    return joined.selectExpr(
        "area_id",
        "ts",
        f"{hour_of_day()} AS hour",
        f"{iso_weekday()} AS weekday",
        "month(day) AS month",
        f"{season()} AS season",
        f"{is_holiday()} AS is_holiday",
        *(
            "price",
            "wind_mw",
            "solar_mw",
            *LAGS,
            "price_7d",
            *SITE_FEATURES,
            "temperature",
        ),
    )


def _join_by_day(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join two DataFrames that each have one row per area and hour.

    Uses a union and an aggregation, because a regular join would shuffle each day across all partitions.
    """
    join_key = ["area_id", "day", "ts"]
    right_with_day = right.dropna(subset=["area_id", "ts"]).selectExpr(
        "*", f"{utc_day()} AS day"
    )
    df = left.selectExpr("*", "TRUE AS wanted").unionByName(
        right_with_day, allowMissingColumns=True
    )
    agg_exprs = exprs(
        *(f"max({name}) AS {name}" for name in df.columns if name not in join_key)
    )
    return (
        df.repartitionByRange("day", "area_id")
        .groupBy(*join_key)
        .agg(*agg_exprs)
        .where("wanted")
        .drop("wanted")
    )


def build_spread_lags(
    current: DataFrame, catalog: Catalog, zones: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute each zone's price minus the home price, lagged exactly 24 hours, for each `build_ml_features` row.

    `zones` maps output columns to signals and defaults to `spread_lag_<direction>` for all eight directions.
    A lag is null if either price is missing in the lagged hour.
    """
    zones = zones or {
        f"spread_lag_{direction.lower()}": f"NEIGHBOUR_{direction}"
        for direction in NEIGHBOUR_DIRECTIONS
    }
    spread_exprs = (
        f"{value_of(signal)} - {value_of(HOME_PRICE)} AS own_{name}"
        for name, signal in zones.items()
    )
    hourly = (
        current.where(catalog.is_in())
        .groupBy("area_id", "day", "ts")
        .agg(*exprs(*spread_exprs))
    )
    lags = {
        name: past_hours(f"max(own_{name})", HOURS_PER_DAY, HOURS_PER_DAY)
        for name in zones
    }
    return with_trailing_aggregates(hourly, ["area_id"], **lags).select(
        "area_id", "ts", *zones
    )
