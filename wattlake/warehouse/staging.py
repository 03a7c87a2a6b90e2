"""Deduplicate raw loads to one current row per key. Values are never modified or imputed.

With `by_day`, each day spans few partitions, so the output can be written partitioned by day without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattlake.catalog import HOME_PRICE, Catalog
from wattlake.functions.sql import exprs, literal
from wattlake.functions.time import utc_day
from wattlake.operators.versions import (
    pack_latest_by_day,
    current_values,
    split_timestamp,
    explode_days,
    winning_rows,
)

MARKET_SERIES_KEY = ["area_id", "signal"]
WEATHER_SERIES_KEY = ["site_id", "signal_type"]

IS_HOME_PRICE = f"signal = {literal(HOME_PRICE)}"

# A weather row's rank is packed into one integer, which is much cheaper to compare than three columns. The high
# bits flag a non-null value and an archive source; the low bits hold the load timestamp, offset to be positive.
_MEASURED, _ARCHIVED, _EPOCH = 2**61, 2**60, 2**59


def value_of(signal: str) -> str:
    """Return a SQL aggregate that selects one signal's value from the current rows of an area and hour."""
    return f"max(value) FILTER (WHERE signal = {literal(signal)})"


def get_current_market(
    observations: DataFrame, aligned: bool = False, by_day: bool = False
) -> DataFrame:
    """Return the current market values as `area_id`, `signal`, `day`, `ts` and `value`.

    The most recently loaded value is kept, even if it is null. With `aligned`, all signals for an area and day
    share a partition, for operations that combine them. Downstream filters on area or signal are still pushed
    down to the scan; time filters must be applied to `observations` beforehand.
    """
    return current_values(
        observations,
        MARKET_SERIES_KEY,
        "ingested_at",
        ["area_id"] if aligned else [],
        by_day,
    )


def get_current_weather(observations: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the values `stage_weather` selects for `sites`, with `area_id` and `slot`, partitioned by area and day."""
    return get_weather_by_area(
        _rank_weather(observations, "ingested_at"), sites, "rank"
    )


def get_current_weather_days(observations: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the same values as `get_current_weather`, but still packed by day."""
    return _join_sites(
        pack_latest_by_day(
            _rank_weather(observations, "ingested_at"), WEATHER_SERIES_KEY, "rank"
        ),
        sites,
    )


def get_weather_by_area(
    df: DataFrame, sites: DataFrame, rank: str | None = None, by_day: bool = False
) -> DataFrame:
    """Return weather values for `sites` with their `area_id` and `slot`, partitioned by area and day."""
    packed_days = _join_sites(pack_latest_by_day(df, WEATHER_SERIES_KEY, rank), sites)
    return explode_days(
        packed_days.repartitionByRange("day", "area_id")
        if by_day
        else packed_days.repartition("area_id", "day")
    )


def repartition_by_area_day(
    staged: DataFrame, series: Sequence[str] = MARKET_SERIES_KEY
) -> DataFrame:
    """Repartition staged values by day and area, so that hourly facts need no additional shuffle."""
    return current_values(staged, series, align_by=["area_id"], by_day=True)


def get_home_prices(observations: DataFrame, by_day: bool = False) -> DataFrame:
    """Return each area's current day-ahead `price`, by `day` and `ts`."""
    current = current_values(
        observations.where(IS_HOME_PRICE), ["area_id"], "ingested_at", by_day=by_day
    )
    return current.withColumnRenamed("value", "price")


def stage_generation(
    observations: DataFrame, catalog: Catalog, by_day: bool = False
) -> DataFrame:
    """Stage generation and consumption in MW."""
    return get_current_market(
        observations.where(catalog.is_in("generation", "consumption")), by_day=by_day
    ).selectExpr(
        "area_id",
        "signal",
        "ts",
        f"IF({catalog.is_in('consumption')}, 'consumption', 'generation') AS category",
        "value AS value_mw",
    )


def stage_prices(observations: DataFrame, by_day: bool = False) -> DataFrame:
    """Stage each area's own day-ahead price."""
    return get_home_prices(observations, by_day).selectExpr(
        "area_id", "ts", f"{literal(HOME_PRICE)} AS zone", "price AS price_eur_mwh"
    )


def stage_neighbour_prices(
    observations: DataFrame, catalog: Catalog, by_day: bool = False
) -> DataFrame:
    """Stage the day-ahead prices of each area's neighbouring zones."""
    return get_current_market(
        observations.where(catalog.is_in("neighbour_price")), by_day=by_day
    ).selectExpr("area_id", "signal AS zone", "ts", "value AS price_eur_mwh")


def stage_weather(
    observations: DataFrame, loaded_at: str = "ingested_at", by_day: bool = False
) -> DataFrame:
    """Deduplicate by site, variable and hour, preferring non-null values, then archive data, then the latest load."""
    deduplicated = winning_rows(
        _rank_weather(observations, loaded_at),
        WEATHER_SERIES_KEY,
        "rank",
        ["unit"],
        by_day,
    )
    return deduplicated.selectExpr(
        *(*WEATHER_SERIES_KEY, "ts", "value", "unit"),
        f"IF(rank & {_ARCHIVED} = 0, 'forecast', 'archive') AS endpoint",
        f"timestamp_micros(rank % {_ARCHIVED} - {_EPOCH}) AS {loaded_at}",
    )


def find_days_using_forecasts(observations: DataFrame) -> DataFrame:
    """Return each `site_id` and `day` for which `stage_weather` selects any forecast, without ranking the rows."""

    def hour_bitmask(condition: str) -> str:
        return f"bit_or(IF({condition}, shiftleft(1, hour_slot), 0))"

    is_archive = "endpoint = 'archive'"
    has_value = "value IS NOT NULL"
    archive_selected_mask = f"{hour_bitmask(f'{is_archive} AND {has_value}')} | ({hour_bitmask(is_archive)} & ~{hour_bitmask(has_value)})"
    return (
        split_timestamp(observations)
        .groupBy("day_anchor", *WEATHER_SERIES_KEY)
        .agg(
            *exprs(f"{hour_bitmask('TRUE')} != ({archive_selected_mask}) AS unsettled")
        )
        .where("unsettled")
        .selectExpr("site_id", f"{utc_day('timestamp_micros(day_anchor)')} AS day")
        .distinct()
    )


def _join_sites(df: DataFrame, sites: DataFrame) -> DataFrame:
    return df.join(sites.select("site_id", "area_id", "slot"), "site_id")


def _rank_weather(observations: DataFrame, loaded_at: str) -> DataFrame:
    flags = (
        f"IF(value IS NULL, 0, {_MEASURED}) + IF(endpoint = 'archive', {_ARCHIVED}, 0)"
    )
    return observations.selectExpr(
        "*", f"{flags} + {_EPOCH} + unix_micros({loaded_at}) AS rank"
    )
