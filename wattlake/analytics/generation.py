"""Energy mix and renewable share by day, season, month and year."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from wattlake.catalog import HOME_PRICE, TOTAL_CONSUMPTION, Catalog
from wattlake.functions.calendar import season
from wattlake.functions.sql import exprs, literal, one_of
from wattlake.functions.time import local_day, local_day_hours, within_days
from wattlake.warehouse.staging import IS_HOME_PRICE, get_current_market

MONTH_START_EXPR = "trunc(day, 'month') AS month_start"


def non_null_observations(
    observations: DataFrame, signals: list[str], aligned: bool = False
) -> DataFrame:
    """Return the current rows for the given signals, excluding null values."""
    return get_current_market(
        observations.where(one_of("signal", signals)), aligned
    ).where("value IS NOT NULL")


def mix_aggregates(catalog: Catalog) -> list[str]:
    """Build SQL aggregates over current rows: total and renewable energy, renewable share and mean price."""
    total_expr = f"sum(value) FILTER (WHERE {catalog.is_in('generation')})"
    renewable_expr = f"coalesce(sum(value) FILTER (WHERE {catalog.is_renewable}), 0)"
    return [
        f"{total_expr} AS total_mwh",
        f"{renewable_expr} AS renewable_mwh",
        f"try_divide({renewable_expr}, {total_expr}) AS renewable_share",
        f"avg(value) FILTER (WHERE {IS_HOME_PRICE}) AS avg_price",
    ]


def daily_overview(current: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute `mix_aggregates` per area and day from current rows, excluding days without generation data."""
    return (
        current.groupBy("area_id", "day")
        .agg(*exprs(*mix_aggregates(catalog)))
        .where("total_mwh IS NOT NULL")
    )


def hourly_mix(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute `mix_aggregates` per area and hour."""
    current = non_null_observations(
        observations, [*catalog.names("generation"), HOME_PRICE], aligned=True
    )
    hourly = current.groupBy("area_id", "day", "ts").agg(
        *exprs(*mix_aggregates(catalog))
    )
    return hourly.withColumnRenamed("avg_price", "price")


def daily_mix(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute daily energy and share per source, with the daily total, renewable share and mean price."""
    day_window = "OVER (PARTITION BY area_id, day)"
    return (
        non_null_observations(
            observations, [*catalog.names("generation"), HOME_PRICE], aligned=True
        )
        .groupBy("area_id", "day", "signal")
        .agg(*exprs("sum(value) AS energy_mwh", "avg(value) AS mean"))
        .selectExpr(
            "*",
            f"sum(IF({IS_HOME_PRICE}, NULL, energy_mwh)) {day_window} AS total_mwh",
            f"sum(IF({catalog.is_renewable}, energy_mwh, 0)) {day_window} AS renewable_mwh",
            f"max(IF({IS_HOME_PRICE}, mean, NULL)) {day_window} AS avg_price",
        )
        .where(f"NOT {IS_HOME_PRICE}")
        .selectExpr(
            "area_id",
            "day",
            "signal AS source",
            "energy_mwh",
            "try_divide(energy_mwh, total_mwh) AS share",
            "total_mwh",
            "try_divide(renewable_mwh, total_mwh) AS renewable_share",
            "avg_price",
        )
    )


def local_daily_overview(
    observations: DataFrame, catalog: Catalog, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Aggregate generation, renewable share and mean price by local day (23 to 25 hours, depending on DST)."""
    return (
        hourly_mix(observations, catalog)
        .selectExpr("*", f"{local_day(zone)} AS local_day")
        .groupBy("area_id", "local_day")
        .agg(
            *exprs(
                f"{local_day_hours(zone, 'local_day')} AS day_hours",
                "count(total_mwh) AS hours_seen",
                "sum(total_mwh) AS total_mwh",
                "try_divide(sum(renewable_mwh), sum(total_mwh)) AS renewable_share",
                "avg(price) AS avg_price",
            )
        )
        .where("hours_seen > 0")
    )


def monthly_mix(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each source's energy, share and rank per calendar month."""
    month_partition = "PARTITION BY area_id, month_start"
    return (
        non_null_observations(observations, catalog.names("generation"))
        .groupBy(*exprs("area_id", MONTH_START_EXPR, "signal AS source"))
        .agg(*exprs("sum(value) AS energy_mwh"))
        .selectExpr(
            "*",
            f"try_divide(energy_mwh, sum(energy_mwh) OVER ({month_partition})) AS share",
            f"rank() OVER ({month_partition} ORDER BY energy_mwh DESC) AS source_rank",
        )
    )


def yearly_renewable_share(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute the yearly renewable share and its year-over-year change in percentage points."""
    prior_year_window = "OVER (PARTITION BY area_id ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return (
        non_null_observations(observations, catalog.names("generation"))
        .groupBy(*exprs("area_id", "year(day) AS year"))
        .agg(*exprs(*mix_aggregates(catalog)))
        .drop("avg_price")
        .selectExpr(
            "*",
            f"100 * (renewable_share - max(renewable_share) {prior_year_window}) AS change_pp",
        )
    )


def mean_by_month_of_year(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute each source's mean output by month of year, weighting hours equally rather than years."""
    return (
        non_null_observations(observations, catalog.names("generation"))
        .groupBy(*exprs("area_id", MONTH_START_EXPR, "signal"))
        .agg(*exprs("count(*) AS hours", "sum(value) AS energy_mwh"))
        .groupBy(*exprs("area_id", "month(month_start) AS month", "signal AS source"))
        .agg(
            *exprs(
                "sum(hours) AS hours",
                "count(*) AS years",
                "sum(energy_mwh) / sum(hours) AS avg_mw",
            )
        )
    )


def recent_daily_generation(
    observations: DataFrame, catalog: Catalog, as_of: date, days: int = 30
) -> DataFrame:
    """Compute daily energy per source for the last `days` days, up to and including `as_of`."""
    recent = observations.where(within_days(as_of - timedelta(days - 1), as_of))
    return (
        non_null_observations(recent, catalog.names("generation"))
        .groupBy(*exprs("area_id", "day", "signal AS source"))
        .agg(*exprs("sum(value) AS energy_mwh", "count(*) AS hours"))
    )


def renewable_share_vs_season(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Compare each day's renewable share with a baseline of all prior days in the same season.

    The running sums use daily totals, so each window partition holds at most 92 rows per year.
    """
    baseline_window = "OVER (PARTITION BY area_id, season ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        daily_overview(
            non_null_observations(
                observations, catalog.names("generation"), aligned=True
            ),
            catalog,
        )
        .selectExpr("*", f"{season()} AS season")
        .selectExpr(
            "area_id",
            "day",
            "season",
            "renewable_share",
            f"count(*) {baseline_window} AS baseline_days",
            f"try_divide(sum(renewable_mwh) {baseline_window}, sum(total_mwh) {baseline_window}) AS seasonal_share",
        )
        .selectExpr("*", "100 * (renewable_share - seasonal_share) AS difference_pp")
    )


def monthly_kpis(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute monthly mean load, mean price and renewable share, with the prior year's values for that month."""
    metrics = ("avg_load_mw", "avg_price", "renewable_share")
    prior_year_window = """OVER (PARTITION BY area_id, month(month_start) ORDER BY year(month_start)
                           RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    avg_load_expr = f"avg(value) FILTER (WHERE signal = {literal(TOTAL_CONSUMPTION)}) AS avg_load_mw"
    return (
        non_null_observations(
            observations, [*catalog.names("generation"), HOME_PRICE, TOTAL_CONSUMPTION]
        )
        .groupBy(*exprs("area_id", MONTH_START_EXPR))
        .agg(*exprs(avg_load_expr, *mix_aggregates(catalog)))
        .selectExpr(
            "area_id",
            "month_start",
            *metrics,
            *(
                f"max({metric}) {prior_year_window} AS prior_{metric}"
                for metric in metrics
            ),
        )
    )
