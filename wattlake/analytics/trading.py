"""Trading analytics: cross-border spreads, highest-priced hours and capture prices."""

from pyspark.sql import DataFrame

from wattlake.analytics.generation import MONTH_START_EXPR, non_null_observations
from wattlake.catalog import HOME_PRICE, Catalog
from wattlake.functions.calendar import season
from wattlake.functions.sql import exprs, literal
from wattlake.functions.time import hour_of_day
from wattlake.warehouse.marts import with_hourly_aggregates
from wattlake.warehouse.staging import IS_HOME_PRICE, value_of


def daily_spreads(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the mean, min and max spread per neighbouring zone and day, and count hours by spread sign."""
    zones = catalog.names("neighbour_price")
    return (
        _with_home_price(observations, zones)
        .selectExpr("area_id", "signal AS zone", "day", "value - home_price AS spread")
        .groupBy("area_id", "zone", "day")
        .agg(
            *exprs(
                "avg(spread) AS avg_spread",
                "min(spread) AS min_spread",
                "max(spread) AS max_spread",
                "count_if(spread > 0) AS hours_home_cheaper",
                "count_if(spread < 0) AS hours_home_dearer",
                "count_if(spread = 0) AS hours_equal",
            )
        )
    )


def best_export_zones(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Count how often each neighbouring zone has the highest premium over the home price, by season and hour.

    Ties are broken by zone name in ascending order.
    """
    zones = sorted(catalog.names("neighbour_price"))
    zone_prices = f"array({', '.join(map(value_of, zones))})"
    zone_names = f"array({', '.join(map(literal, zones))})"
    return (
        non_null_observations(observations, [*zones, HOME_PRICE], aligned=True)
        .groupBy("area_id", "day", "ts")
        .agg(
            *exprs(
                f"{zone_prices} AS offers",
                f"array_max({zone_prices}) - {value_of(HOME_PRICE)} AS spread",
            )
        )
        .where("spread > 0")
        .groupBy(
            *exprs("area_id", f"{season()} AS season", f"{hour_of_day()} AS hour"),
            *exprs(
                f"element_at({zone_names}, int(array_position(offers, array_max(offers)))) AS zone"
            ),
        )
        .agg(*exprs("count(*) AS best_hours", "avg(spread) AS avg_spread"))
        .selectExpr(
            "*",
            "best_hours / sum(best_hours) OVER (PARTITION BY area_id, season, hour) AS best_share",
        )
    )


def top_price_hours(observations: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` highest-priced hours per area and day, breaking ties by earliest timestamp."""
    day_partition = "PARTITION BY area_id, day"
    return (
        non_null_observations(observations, [HOME_PRICE], aligned=True)
        .selectExpr(
            "area_id",
            "day",
            f"row_number() OVER ({day_partition} ORDER BY value DESC, ts) AS place",
            "ts",
            "value AS price",
            f"avg(value) OVER ({day_partition}) AS day_avg_price",
        )
        .where(f"place <= {literal(top_n)}")
    )


def monthly_capture_prices(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each source's monthly day-ahead revenue and capture price (revenue per MWh), with the mean price."""
    return (
        _with_home_price(observations, [*catalog.names("generation"), HOME_PRICE])
        .groupBy(*exprs("area_id", MONTH_START_EXPR, "signal"))
        .agg(
            *exprs(
                "sum(value) AS energy_mwh",
                "sum(value * home_price) AS revenue_eur",
                "avg(value) AS mean",
            )
        )
        .selectExpr(
            "*",
            f"max(IF({IS_HOME_PRICE}, mean, NULL)) OVER (PARTITION BY area_id, month_start) AS base",
        )
        .where(f"NOT {IS_HOME_PRICE}")
        .selectExpr(
            "area_id",
            "month_start",
            "signal AS source",
            "energy_mwh",
            "revenue_eur",
            "try_divide(revenue_eur, energy_mwh) AS capture_price",
            "base AS base_price",
        )
    )


def _with_home_price(observations: DataFrame, signals: list[str]) -> DataFrame:
    current = non_null_observations(observations, [*signals, HOME_PRICE], aligned=True)
    return with_hourly_aggregates(
        current, signals, f"{value_of(HOME_PRICE)} AS home_price"
    ).where("home_price IS NOT NULL")
