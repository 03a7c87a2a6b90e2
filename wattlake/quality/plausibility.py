"""Range checks for physically impossible values. Violations are only reported; staging does not filter them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wattlake.catalog import TOTAL_CONSUMPTION, Catalog
from wattlake.functions.sql import literal, one_of
from wattlake.warehouse.staging import get_current_market, get_current_weather

Limits = Mapping[str, tuple[float, float | None]]

# Valid (min, max) range of each weather variable, in km/h, degrees, W/m^2, percent and degrees Celsius.
WEATHER_LIMITS = {
    "wind_speed_100m": (0.0, 400.0),
    "wind_direction_100m": (0.0, 360.0),
    "shortwave_radiation": (0.0, 1400.0),
    "cloud_cover": (0.0, 100.0),
    "temperature_2m": (-90.0, 60.0),
}


def find_implausible_market_values(
    observations: DataFrame, catalog: Catalog
) -> DataFrame:
    """Find current generation or consumption values below zero. Negative prices and residual load are valid."""
    limits = dict.fromkeys(
        [*catalog.names("generation"), TOTAL_CONSUMPTION], (0.0, None)
    )
    return _find_out_of_range(
        "market",
        get_current_market(observations).selectExpr("*", "bigint(NULL) AS site_id"),
        limits,
    )


def find_implausible_weather_values(
    observations: DataFrame, sites: DataFrame, limits: Limits = WEATHER_LIMITS
) -> DataFrame:
    """Find current weather values that are outside `limits` for the given sites."""
    return _find_out_of_range(
        "weather",
        get_current_weather(observations, sites).withColumnRenamed(
            "signal_type", "signal"
        ),
        limits,
    )


def _find_out_of_range(dataset: str, df: DataFrame, limits: Limits) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN value {operator} {literal(limit)} AND signal = {literal(signal)} THEN {literal(limit)}"
        for signal, bounds in limits.items()
        for operator, limit in zip("<>", bounds)
        if limit is not None
    )
    return (
        df.where(one_of("signal", limits))
        .selectExpr(
            f"'{dataset}' AS dataset", "area_id", "site_id", "signal", "ts", "value"
        )
        .selectExpr("*", f"CASE {when_clauses} END AS broken_limit")
        .where("broken_limit IS NOT NULL")
    )
