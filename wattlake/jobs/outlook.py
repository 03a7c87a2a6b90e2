"""Daily forecast job: fetch the weather forecast for an upcoming day, then predict price, wind and solar."""

from datetime import date

from pyspark.sql import DataFrame

from wattlake.catalog import Catalog
from wattlake.forecasting.inference import forecast_days, store_forecasts
from wattlake.forecasting.registry import Registry
from wattlake.functions.sql import literal
from wattlake.functions.time import expand_days
from wattlake.jobs.feeds import WeatherFeed
from wattlake.sources.lake import Lake
from wattlake.warehouse.marts import LOOK_BACK_DAYS, build_weather_features
from wattlake.warehouse.staging import get_current_weather


def run_daily_forecast(
    lake: Lake,
    feed: WeatherFeed,
    registry: Registry,
    catalog: Catalog,
    areas: DataFrame,
    day: date,
) -> DataFrame:
    """Forecast the 24 hours of `day` for all `areas` with the latest models, overwriting earlier forecasts.

    Sites without a valid weather forecast are reported, and their areas are forecast without those features. The
    main features are stored alongside the predictions so that each forecast can be traced to its inputs.
    """
    targets = areas.selectExpr("area_id", f"{literal(day)} AS day").distinct()
    scan = feed.fetch(targets)
    lake.reports.file_failures("missing_weather_forecasts", scan.failures)
    weather = build_weather_features(
        get_current_weather(scan.rows.select(*lake.weather.columns), feed.sites)
    )
    market = lake.market.read(expand_days([day], before=LOOK_BACK_DAYS))
    forecasts = forecast_days(registry, targets, market, weather, catalog).selectExpr(
        *("area_id", "ts", "price_lag", "price_7d"),
        *(
            "wind_speed_100m__wind_a AS wind_speed",
            "shortwave_radiation__solar_a AS radiation",
        ),
        *(
            "predicted_price",
            "lower_price",
            "upper_price",
            "day_price",
            "wind_mw",
            "solar_mw",
        ),
    )
    return store_forecasts(forecasts, f"{lake.root}/forecasts/outlook", [day])
