"""Evaluation metrics for baseline forecasts that need no trained model."""

from pyspark.sql import DataFrame

from wattlake.analytics.demand import published_sources
from wattlake.analytics.generation import non_null_observations
from wattlake.analytics.prices import non_null_prices
from wattlake.catalog import SOLAR, WIND_OFFSHORE, WIND_ONSHORE, Catalog
from wattlake.functions import errors
from wattlake.functions.sql import exprs
from wattlake.functions.time import day_start, utc_day
from wattlake.operators.joins import join_with_skew_handling
from wattlake.operators.versions import DAY_KEY, pack_latest_by_day, explode_days
from wattlake.operators.windows import past_days, with_trailing_aggregates
from wattlake.warehouse.staging import WEATHER_SERIES_KEY, value_of

# Lag in days for each naive forecaster, which predicts the lagged daily mean price.
NAIVE_FORECASTERS = {"previous_day": 1, "previous_week": 7}


def score_naive_prices(observations: DataFrame) -> DataFrame:
    """Compute error metrics per area for the previous-day and previous-week mean price baselines."""
    daily_prices = (
        non_null_prices(observations)
        .groupBy("area_id", "day")
        .agg(*exprs("avg(price) AS actual"))
    )
    lags = {
        name: past_days("max(actual)", days, days)
        for name, days in NAIVE_FORECASTERS.items()
    }
    eval_cols = ("predicted", "actual")
    return (
        with_trailing_aggregates(daily_prices, ["area_id"], day_start(), **lags)
        .selectExpr("*", "previous_day AS previous")
        .unpivot(
            ["area_id", "actual", "previous"],
            list(NAIVE_FORECASTERS),
            "forecaster",
            "predicted",
        )
        .where("predicted IS NOT NULL AND previous IS NOT NULL")
        .groupBy("area_id", "forecaster")
        .agg(
            *exprs(
                "count(*) AS days",
                errors.mae(*eval_cols),
                errors.rmse(*eval_cols),
                errors.mape(*eval_cols),
            ),
            *exprs(errors.directional_accuracy(*eval_cols, "previous")),
        )
    )


def score_published_forecasts(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute error metrics per area for the source's generation forecasts, excluding incomplete totals."""
    wind_solar_signals = (WIND_ONSHORE, WIND_OFFSHORE, SOLAR)
    actuals = {
        **{f"FORECAST_{signal}": signal for signal in wind_solar_signals},
        "FORECAST_WIND_SOLAR": " + ".join(wind_solar_signals),
        "FORECAST_TOTAL": "IF(sources = published, total, NULL)",
    }
    generation_signals = catalog.names("generation")
    generation_filter = f"FILTER (WHERE {catalog.is_in('generation')})"
    comparison_structs = ", ".join(
        f"struct('{signal}' AS signal, {signal} AS predicted, {actual} AS actual)"
        for signal, actual in actuals.items()
    )
    metrics = (
        metric("predicted", "actual")
        for metric in (errors.bias, errors.mae, errors.rmse, errors.r2)
    )
    hourly = (
        non_null_observations(
            observations, [*generation_signals, *actuals], aligned=True
        )
        .groupBy("area_id", "day", "ts")
        .agg(
            *exprs(
                *(
                    f"{value_of(signal)} AS {signal}"
                    for signal in (*wind_solar_signals, *actuals)
                )
            ),
            *exprs(
                f"sum(value) {generation_filter} AS total",
                f"count(value) {generation_filter} AS sources",
            ),
        )
    )
    return (
        join_with_skew_handling(
            hourly,
            published_sources(observations, generation_signals),
            ["area_id"],
            "day",
        )
        .selectExpr("area_id", f"inline(array({comparison_structs}))")
        .where("predicted IS NOT NULL AND actual IS NOT NULL")
        .groupBy("area_id", "signal")
        .agg(*exprs("count(*) AS hours", *metrics))
    )


def score_weather_forecasts(observations: DataFrame) -> DataFrame:
    """Compute forecast error against the archive used for training, per site, variable and lead time in days."""
    non_null = observations.where("value IS NOT NULL")
    actuals = pack_latest_by_day(
        non_null.where("endpoint = 'archive'"),
        WEATHER_SERIES_KEY,
        "ingested_at",
        "truth",
    )
    forecasts = pack_latest_by_day(
        non_null.where("endpoint = 'forecast'"), [*WEATHER_SERIES_KEY, "ingested_at"]
    )
    angle_diff = "abs(value - truth) % 360"
    return (
        explode_days(
            forecasts.join(actuals, [*WEATHER_SERIES_KEY, *DAY_KEY]), "value", "truth"
        )
        .where("truth IS NOT NULL")
        .selectExpr(
            *WEATHER_SERIES_KEY,
            f"greatest(0, datediff(day, {utc_day('ingested_at')})) AS lead_days",
            f"IF(signal_type = 'wind_direction_100m', least({angle_diff}, 360 - {angle_diff}), value - truth) AS error",
        )
        .groupBy(*WEATHER_SERIES_KEY, "lead_days")
        .agg(
            *exprs(
                "count(*) AS forecasts",
                errors.mae("error", "0"),
                errors.rmse("error", "0"),
            )
        )
    )
