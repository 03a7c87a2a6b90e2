"""Day-ahead price levels, distributions and extremes. Zero and negative prices are valid values."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from wattlake.analytics.generation import (
    MONTH_START_EXPR,
    hourly_mix,
    non_null_observations,
)
from wattlake.catalog import HOME_PRICE, Catalog
from wattlake.functions.calendar import TIME_SLOT_EXPRS, season
from wattlake.functions.sql import exprs, literal
from wattlake.functions.time import (
    HOURS_PER_WEEK,
    day_start,
    epoch_hour,
    from_epoch_hour,
    within_days,
)
from wattlake.operators.quantiles import exact_quantiles
from wattlake.operators.stretches import find_consecutive_runs
from wattlake.operators.windows import (
    TrailingAggregate,
    past_days,
    past_hours,
    with_trailing_aggregates,
)
from wattlake.warehouse.staging import get_home_prices, value_of

# A spike is more than SPIKE_DEVIATIONS standard deviations above the mean of at least MIN_BASELINE_HOURS prices.
SPIKE_DEVIATIONS = 3
MIN_BASELINE_HOURS = 24

# The relative rank error of approximate quantiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def non_null_prices(observations: DataFrame) -> DataFrame:
    """Return the current home prices, excluding nulls."""
    return get_home_prices(observations).where("price IS NOT NULL")


def seasonal_box_plot(observations: DataFrame) -> DataFrame:
    """Compute the exact minimum, quartiles and maximum of prices per area and season."""
    prices = non_null_prices(observations).selectExpr("*", f"{season()} AS season")
    probabilities = {
        "min_price": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "q3": 0.75,
        "max_price": 1.0,
    }
    return exact_quantiles(
        prices, ["area_id", "season"], "price", **probabilities
    ).withColumnRenamed("n", "hours")


def seasonal_quantile_sketch(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute approximate quantiles of home and neighbour prices across all areas, by year and season."""
    percentiles = (5, 25, 50, 75, 95)
    probabilities = ", ".join(str(percentile / 100) for percentile in percentiles)
    category_expr = (
        f"IF({catalog.is_in('price')}, 'price', 'neighbour_price') AS category"
    )
    return (
        non_null_observations(observations, catalog.names("price", "neighbour_price"))
        .groupBy(*exprs(category_expr, "year(day) AS year", f"{season()} AS season"))
        .agg(
            *exprs(
                "count(*) AS hours",
                "min(value) AS min_price",
                "max(value) AS max_price",
            ),
            *exprs(
                f"percentile_approx(value, array({probabilities}), {SKETCH_ACCURACY}) AS quantiles"
            ),
        )
        .selectExpr(
            *("category", "year", "season", "hours", "min_price"),
            *(
                f"quantiles[{index}] AS p{percentile:02}"
                for index, percentile in enumerate(percentiles)
            ),
            "max_price",
        )
    )


def recent_daily_prices(
    observations: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Compute daily and 7-day rolling means of hourly prices for the `days` days ending on `as_of`."""
    start_date = as_of - timedelta(days - 1)
    daily = (
        non_null_prices(
            observations.where(within_days(start_date - timedelta(6), as_of))
        )
        .groupBy("area_id", "day")
        .agg(*exprs("count(*) AS hours", "sum(price) AS total"))
    )
    rolling = with_trailing_aggregates(
        daily,
        ["area_id"],
        day_start(),
        week_total=past_days("sum(total)", 6),
        week_hours=past_days("sum(hours)", 6),
    )
    return rolling.where(f"day >= {literal(start_date)}").selectExpr(
        "area_id",
        "day",
        "hours",
        "total / hours AS avg_price",
        "week_total / week_hours AS avg_7d",
    )


def flag_spikes(prices: DataFrame) -> DataFrame:
    """Add trailing-week baseline statistics and `is_spike`. Drop hours with a null price or too little history."""

    def build_baseline_agg(agg_func: str) -> TrailingAggregate:
        return past_hours(f"{agg_func}(price)", HOURS_PER_WEEK, 1)

    # Floating-point error can put the mean of a constant series just below that constant and cause a false spike,
    # so use the latest price as the mean when the standard deviation is zero.
    return (
        with_trailing_aggregates(
            prices.where("price IS NOT NULL"),
            ["area_id"],
            baseline_hours=build_baseline_agg("count"),
            mean=build_baseline_agg("avg"),
            latest=build_baseline_agg("last"),
            baseline_std=build_baseline_agg("stddev_samp"),
        )
        .where(f"baseline_hours >= {MIN_BASELINE_HOURS}")
        .selectExpr(
            *prices.columns,
            "baseline_hours",
            "IF(baseline_std = 0, latest, mean) AS baseline_mean",
            "baseline_std",
        )
        .selectExpr(
            "*",
            f"price > baseline_mean + {SPIKE_DEVIATIONS} * baseline_std AS is_spike",
        )
    )


def find_spikes(observations: DataFrame) -> DataFrame:
    """Return the hours whose price is a spike relative to the trailing-week baseline."""
    return (
        flag_spikes(get_home_prices(observations).drop("day"))
        .where("is_spike")
        .drop("is_spike")
    )


def spike_patterns(observations: DataFrame) -> DataFrame:
    """Compute the spike rate and mean spike excess over the baseline by season, day type and hour."""
    return (
        flag_spikes(get_home_prices(observations))
        .groupBy(*exprs("area_id", *TIME_SLOT_EXPRS))
        .agg(
            *exprs(
                "count(*) AS hours",
                "count_if(is_spike) AS spike_hours",
                "count_if(is_spike) / count(*) AS spike_rate",
                "avg(price - baseline_mean) FILTER (WHERE is_spike) AS avg_excess",
            )
        )
    )


def monthly_mean_without_spikes(observations: DataFrame) -> DataFrame:
    """Compute the monthly mean price after iteratively sigma-clipping spikes, since large ones mask smaller ones.

    A month has at most 744 prices, so clipping runs to convergence within one row instead of one job per iteration.
    """
    clip_step_expr = f"""aggregate(
        state.kept,
        struct(0D AS n, 0D AS mean, 0D AS squares),
        (seen, price) -> struct(
            seen.n + 1 AS n,
            seen.mean + (price - seen.mean) / (seen.n + 1) AS mean,
            seen.squares + pow(price - seen.mean, 2) * seen.n / (seen.n + 1) AS squares),
        seen -> filter(
            state.kept, price -> price <= seen.mean + {SPIKE_DEVIATIONS} * sqrt(seen.squares / (seen.n - 1))))"""
    converged_state_expr = f"""aggregate(
        prices,
        struct(prices AS kept, size(prices) + 1 AS size_before, 0 AS passes),
        (state, unused) -> IF(
            size(state.kept) = state.size_before OR size(state.kept) < {MIN_BASELINE_HOURS},
            state,
            struct({clip_step_expr} AS kept, size(state.kept) AS size_before, state.passes + 1 AS passes)))"""
    return (
        non_null_prices(observations)
        .groupBy(*exprs("area_id", MONTH_START_EXPR))
        .agg(*exprs("sort_array(collect_list(price)) AS prices"))
        .selectExpr("*", f"inline(array({converged_state_expr}))")
        .selectExpr(
            "area_id",
            "month_start",
            "passes - int(size(kept) = size_before) AS rounds",
            "bigint(size(prices) - size(kept)) AS spike_hours",
            "bigint(size(kept)) AS kept_hours",
            "aggregate(kept, 0D, (total, price) -> total + price) / size(kept) AS level",
            "array_max(kept) AS max_kept",
        )
    )


def negative_episodes(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Find runs of consecutive negative-price hours, with the renewable energy produced in each."""
    negative_hours = (
        non_null_observations(
            observations, [HOME_PRICE, *catalog.renewables], aligned=True
        )
        .groupBy("area_id", "day", "ts")
        .agg(
            *exprs(
                f"{value_of(HOME_PRICE)} AS price",
                f"sum(value) FILTER (WHERE {catalog.is_renewable}) AS green",
            )
        )
        .where("price < 0")
    )
    aggregates = {
        "min_price": ("min", "price"),
        "total": ("sum", "price"),
        "renewable_mwh": ("sum", "green"),
    }
    return find_consecutive_runs(
        negative_hours, ["area_id"], epoch_hour(), **aggregates
    ).selectExpr(
        "area_id",
        f"{from_epoch_hour('run_start')} AS start_ts",
        f"{from_epoch_hour('run_end')} AS end_ts",
        "run_end - run_start + 1 AS hours",
        "min_price",
        "total / (run_end - run_start + 1) AS avg_price",
        "renewable_mwh",
    )


def prices_by_renewable_share(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute yearly price statistics by hourly renewable share, in ten equal-width buckets."""
    bucket_expr = "int(floor(least(9, greatest(0, 10 * renewable_mwh / total_mwh)))) AS share_band"
    return (
        hourly_mix(observations, catalog)
        .where("price IS NOT NULL AND total_mwh > 0")
        .groupBy(*exprs("area_id", "year(day) AS year", bucket_expr))
        .agg(
            *exprs(
                "count(*) AS hours",
                "avg(price) AS avg_price",
                "min(price) AS min_price",
                "max(price) AS max_price",
                "count_if(price < 0) AS negative_hours",
            )
        )
    )
