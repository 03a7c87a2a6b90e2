"""Batch inference for target days using the latest saved models.

`weather` has the schema of the wide weather table and holds forecasts for future days. Market
observations are read only for the week before each target day.
"""

from collections.abc import Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from wattlake.analytics.prices import non_null_prices
from wattlake.catalog import Catalog
from wattlake.forecasting.models import PRICE, SOLAR, WIND, Forecaster
from wattlake.forecasting.registry import Registry
from wattlake.functions.sql import exprs, literal
from wattlake.functions.time import (
    HOURS_PER_DAY,
    from_epoch_hour,
    timestamp_in_days,
    utc_day,
    expand_days,
    within_days,
)
from wattlake.operators.joins import filter_by_keys
from wattlake.plans.runs import AREA_DAY_KEY
from wattlake.session import materialize, run_concurrently
from wattlake.sources.partitioned import DAILY, PartitionedTable, collect_distinct_days
from wattlake.warehouse.marts import (
    LAGS,
    LOOK_BACK_DAYS,
    build_hourly_market,
    build_ml_features,
)
from wattlake.warehouse.staging import get_current_market


def build_inference_features(
    targets: DataFrame, observations: DataFrame, weather: DataFrame, catalog: Catalog
) -> DataFrame:
    """Build 24 hourly feature rows per `area_id` and `day` in `targets`, as in training but without labels.

    Market features only use data from before the row's day, so results do not depend on the other days requested.
    """
    targets = materialize(targets.select(*AREA_DAY_KEY).distinct())
    days = collect_distinct_days(targets, "day")
    target_hours = targets.selectExpr(
        "*", f"explode(sequence(0, {HOURS_PER_DAY - 1})) AS hour"
    ).selectExpr(
        *AREA_DAY_KEY,
        f"{from_epoch_hour(f'unix_date(day) * {HOURS_PER_DAY}L + hour')} AS ts",
    )
    market_history = observations.where(
        timestamp_in_days(expand_days(days, before=LOOK_BACK_DAYS, after=-1))
    )
    hourly = (
        build_hourly_market(get_current_market(market_history, aligned=True), catalog)
        .unionByName(target_hours, allowMissingColumns=True)
        .groupBy(*AREA_DAY_KEY, "ts")
        .agg(*exprs(*(f"max({column}) AS {column}" for column in LAGS.values())))
    )
    features = build_ml_features(hourly, weather.where(timestamp_in_days(days))).drop(
        *LAGS.values()
    )
    return filter_by_keys(features.selectExpr("*", f"{utc_day()} AS day"), targets)


def forecast_days(
    registry: Registry,
    targets: DataFrame,
    observations: DataFrame,
    weather: DataFrame,
    catalog: Catalog,
) -> DataFrame:
    """Return hourly price, wind and solar forecasts with their input features for a batch of areas and days.

    Rows with missing features are kept. Raises an error if a model is missing.
    """
    price, wind, solar = run_concurrently(
        registry.spark, *(partial(registry.load, spec) for spec in (PRICE, WIND, SOLAR))
    )
    features = build_inference_features(targets, observations, weather, catalog)
    return _with_price_forecasts(
        solar.predict(wind.predict(features, "wind_mw"), "solar_mw"), price
    )


def forecast_prices(
    registry: Registry,
    day: date,
    observations: DataFrame,
    weather: DataFrame,
    catalog: Catalog,
) -> DataFrame:
    """Forecast hourly prices with an 80% prediction interval and daily mean, for areas with previous-day prices."""
    model = registry.load(PRICE)
    previous_day = day - timedelta(1)
    areas = non_null_prices(observations.where(within_days(previous_day, previous_day)))
    forecasts = _with_price_forecasts(
        build_inference_features(
            _targets_for_day(areas, day), observations, weather, catalog
        ),
        model,
    )
    return forecasts.select(
        "area_id", "ts", "predicted_price", "lower_price", "upper_price", "day_price"
    )


def forecast_generation(
    registry: Registry,
    day: date,
    observations: DataFrame,
    weather: DataFrame,
    catalog: Catalog,
) -> DataFrame:
    """Forecast hourly wind, solar and combined generation for areas with weather data on `day`."""
    wind, solar = run_concurrently(
        registry.spark, partial(registry.load, WIND), partial(registry.load, SOLAR)
    )
    features = build_inference_features(
        _targets_for_day(weather.where(within_days(day, day)), day),
        observations,
        weather,
        catalog,
    )
    return solar.predict(wind.predict(features, "wind_mw"), "solar_mw").selectExpr(
        "area_id", "ts", "wind_mw", "solar_mw", "wind_mw + solar_mw AS total_mw"
    )


def store_forecasts(
    forecasts: DataFrame, path: str, days: Collection[date]
) -> DataFrame:
    """Overwrite the forecast partitions for `days` and return the stored rows."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in forecasts.dtypes)
    table = PartitionedTable(forecasts.sparkSession, path, schema, DAILY)
    table.restate(forecasts, days)
    return table.read(days)


def _targets_for_day(areas: DataFrame, day: date) -> DataFrame:
    return areas.selectExpr("area_id", f"{literal(day)} AS day")


def _with_price_forecasts(features: DataFrame, model: Forecaster) -> DataFrame:
    """Add the predicted hourly price, its 80% prediction interval and the daily mean per area."""
    lower_offset, upper_offset = map(literal, model.error_range)
    return model.predict(features, "predicted_price").selectExpr(
        "*",
        f"predicted_price + {lower_offset} AS lower_price",
        f"predicted_price + {upper_offset} AS upper_price",
        "avg(predicted_price) OVER (PARTITION BY area_id, day) AS day_price",
    )
