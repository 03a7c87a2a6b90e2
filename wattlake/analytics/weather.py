"""Correlation of weather variables with generation and demand."""

from pyspark.sql import DataFrame

from wattlake.catalog import SOLAR, TOTAL_CONSUMPTION, WIND_ONSHORE
from wattlake.functions.sql import exprs, literal, one_of
from wattlake.operators.versions import DAY_KEY, pack_latest_by_day, explode_days
from wattlake.warehouse.staging import MARKET_SERIES_KEY, get_current_weather_days

# Maps each weather variable to the market signal it is expected to predict.
SIGNAL_BY_VARIABLE = {
    "wind_speed_100m": WIND_ONSHORE,
    "shortwave_radiation": SOLAR,
    "cloud_cover": SOLAR,
    "temperature_2m": TOTAL_CONSUMPTION,
}


def correlations(market: DataFrame, weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and least-squares slope for each variable and its market signal, per site."""
    signal_expr = f"map({', '.join(literal(name) for pair in SIGNAL_BY_VARIABLE.items() for name in pair)})[signal_type]"
    predictors = get_current_weather_days(
        weather.where(one_of("signal_type", SIGNAL_BY_VARIABLE)), sites
    )
    predictors = predictors.withColumnRenamed("value", "x").selectExpr(
        "*", f"{signal_expr} AS signal"
    )
    targets = pack_latest_by_day(
        market.where(one_of("signal", SIGNAL_BY_VARIABLE.values())),
        MARKET_SERIES_KEY,
        "ingested_at",
        "y",
    )
    pearson_expr = "greatest(-1, least(1, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))))"
    return (
        explode_days(predictors.join(targets, [*MARKET_SERIES_KEY, *DAY_KEY]), "x", "y")
        .where("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("site_id", "signal_type", "signal")
        .agg(
            *exprs(
                "count(*) AS hours",
                f"IF(min(x) < max(x) AND min(y) < max(y), {pearson_expr}, NULL) AS correlation",
                "IF(min(x) < max(x), try_divide(covar_pop(x, y), var_pop(x)), NULL) AS slope",
            )
        )
    )
