"""Demand analytics: peak load, renewable supply balance and grid stress."""

from pyspark.sql import DataFrame

from wattlake.analytics.generation import non_null_observations
from wattlake.catalog import HOME_PRICE, RESIDUAL_LOAD, TOTAL_CONSUMPTION, Catalog
from wattlake.functions.calendar import TIME_SLOT_EXPRS
from wattlake.functions.sql import exprs, literal, one_of
from wattlake.functions.time import epoch_hour, from_epoch_hour
from wattlake.operators.joins import join_with_skew_handling
from wattlake.operators.stretches import find_consecutive_runs
from wattlake.warehouse.staging import get_current_market, value_of

# The grid is stressed when residual load (covered by dispatchable plants) exceeds this share of demand.
STRESS_THRESHOLD = 0.8

LOAD_SIGNALS = [RESIDUAL_LOAD, TOTAL_CONSUMPTION]

_LOAD_AGGREGATES = (
    f"{value_of(RESIDUAL_LOAD)} AS residual_mw",
    f"{value_of(TOTAL_CONSUMPTION)} AS consumption_mw",
)
_IS_STRESSED = f"residual_mw > {literal(STRESS_THRESHOLD)} * consumption_mw"


def published_sources(observations: DataFrame, signals: list[str]) -> DataFrame:
    """Count the distinct `signals` ever reported per area as `published`. A complete hour has all of them."""
    filtered = observations.where(one_of("signal", signals))
    return filtered.groupBy("area_id").agg(
        *exprs("count(DISTINCT signal) AS published")
    )


def hourly_profile(observations: DataFrame) -> DataFrame:
    """Compute mean and peak load by season, day type and hour, ranking hours by mean load."""
    return (
        non_null_observations(observations, [TOTAL_CONSUMPTION])
        .groupBy(*exprs("area_id", *TIME_SLOT_EXPRS))
        .agg(
            *exprs("count(*) AS hours", "avg(value) AS avg_mw", "max(value) AS max_mw")
        )
        .selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY area_id, season, is_working_day ORDER BY avg_mw DESC) AS peak_rank",
        )
    )


def renewable_balance(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute hourly renewable output minus consumption and flag grid stress.

    If any of an area's renewable sources is missing, the balance is null rather than understated.
    """
    renewable_filter = f"FILTER (WHERE {catalog.is_renewable})"
    hourly = (
        get_current_market(
            observations.where(one_of("signal", [*catalog.renewables, *LOAD_SIGNALS])),
            aligned=True,
        )
        .groupBy("area_id", "day", "ts")
        .agg(
            *exprs(
                *_LOAD_AGGREGATES,
                f"bool_or(signal = {literal(TOTAL_CONSUMPTION)}) AS metered",
            ),
            *exprs(
                f"sum(value) {renewable_filter} AS output",
                f"count(value) {renewable_filter} AS sources",
            ),
        )
        .where("metered")
    )
    return (
        join_with_skew_handling(
            hourly,
            published_sources(observations, catalog.renewables),
            ["area_id"],
            "day",
            "left",
        )
        .selectExpr("*", "IF(sources = published, output, NULL) AS renewable_mw")
        .selectExpr("*", "renewable_mw - consumption_mw AS balance_mw")
        .selectExpr(
            *("area_id", "ts", "renewable_mw", "consumption_mw", "balance_mw"),
            "CASE WHEN balance_mw > 0 THEN 'surplus' WHEN balance_mw <= 0 THEN 'deficit' END AS state",
            f"{_IS_STRESSED} AS stressed",
        )
    )


def stress_alerts(current: DataFrame) -> DataFrame:
    """Return the hours with grid stress, given the current rows of the two load signals."""
    return (
        current.groupBy("area_id", "ts")
        .agg(*exprs(*_LOAD_AGGREGATES))
        .where(_IS_STRESSED)
        .selectExpr("*", "try_divide(residual_mw, consumption_mw) AS residual_share")
    )


def stress_episodes(observations: DataFrame) -> DataFrame:
    """Find runs of consecutive stressed hours, with their residual energy, peak residual load and mean price."""
    stressed_hours = (
        non_null_observations(observations, [*LOAD_SIGNALS, HOME_PRICE], aligned=True)
        .groupBy("area_id", "day", "ts")
        .agg(*exprs(*_LOAD_AGGREGATES, f"{value_of(HOME_PRICE)} AS price"))
        .where(_IS_STRESSED)
    )
    episodes = find_consecutive_runs(
        stressed_hours,
        ["area_id"],
        epoch_hour(),
        residual_mwh=("sum", "residual_mw"),
        peak_residual_mw=("max", "residual_mw"),
        price_total=("sum", "price"),
        priced_hours=("sum", "int(price IS NOT NULL)"),
    )
    return episodes.selectExpr(
        "area_id",
        f"{from_epoch_hour('run_start')} AS start_ts",
        f"{from_epoch_hour('run_end')} AS end_ts",
        "run_end - run_start + 1 AS hours",
        "residual_mwh",
        "peak_residual_mw",
        "try_divide(price_total, priced_hours) AS avg_price",
    )
