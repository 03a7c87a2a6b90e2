"""Data profiles of the raw lake. All rows are counted, including duplicates and superseded versions."""

from pyspark.sql import DataFrame

from wattlake.functions.sql import exprs
from wattlake.functions.time import utc_day

# HyperLogLog sketches use 2**SKETCH_BITS registers, which gives a standard error of 0.4 percent.
SKETCH_BITS = 16

_COUNT_EXPRS = ("count(*) AS row_count", "count(*) - count(value) AS null_values")


def profile_by_area(
    market: DataFrame, weather: DataFrame, sites: DataFrame
) -> DataFrame:
    """Profile each dataset by area: row and null counts, distinct signals, sites and days, and time range."""
    measures = exprs(*_COUNT_EXPRS, "min(ts) AS first_ts", "max(ts) AS last_ts")
    day_expr = f"{utc_day()} AS day"
    market_days = market.groupBy(*exprs("area_id", "signal", day_expr)).agg(*measures)
    weather_days = weather.groupBy(
        *exprs("site_id", "signal_type AS signal", day_expr)
    ).agg(*measures)
    series_days = market_days.selectExpr("*", "'market' AS dataset").unionByName(
        weather_days.join(sites.select("site_id", "area_id"), "site_id").selectExpr(
            "*", "'weather' AS dataset"
        ),
        allowMissingColumns=True,
    )
    return series_days.groupBy("dataset", "area_id").agg(
        *exprs(
            "sum(row_count) AS row_count",
            "sum(null_values) AS null_values",
            "count(DISTINCT signal) AS signals",
            "count(DISTINCT site_id) AS sites",
            "count(DISTINCT day) AS days",
            "min(first_ts) AS first_ts",
            "max(last_ts) AS last_ts",
        )
    )


def sketch_by_year(market: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute exact row counts and approximate distinct series and observation counts per dataset and year.

    Scans the lake once and shuffles only fixed-size sketches.
    """

    def approx_distinct_expr(key: str) -> str:
        # Union the sketch with itself, because an unmerged sketch uses an estimator that depends on row order.
        sketch = f"hll_sketch_agg({key}, {SKETCH_BITS})"
        return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"

    df = market.selectExpr(
        "'market' AS dataset", "xxhash64(area_id, signal) AS series", "ts", "value"
    ).unionByName(
        weather.selectExpr(
            "'weather' AS dataset",
            "xxhash64(site_id, signal_type) AS series",
            "ts",
            "value",
        )
    )
    return df.groupBy(*exprs("dataset", f"year({utc_day()}) AS year")).agg(
        *exprs(*_COUNT_EXPRS, f"{approx_distinct_expr('series')} AS approx_series"),
        *exprs(
            f"{approx_distinct_expr('xxhash64(series, ts)')} AS approx_observations"
        ),
    )


def profile_weather_by_month(weather: DataFrame) -> DataFrame:
    """Compute migration control totals per month and variable: row and null counts, min, max and sum."""
    month_exprs = exprs(f"year({utc_day()}) AS year", f"month({utc_day()}) AS month")
    return weather.groupBy(*month_exprs, "signal_type").agg(
        *exprs(
            *_COUNT_EXPRS,
            "min(value) AS min_value",
            "max(value) AS max_value",
            "sum(value) AS sum_value",
        )
    )
