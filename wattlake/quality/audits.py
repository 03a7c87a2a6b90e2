"""Market lake audits: gaps, revisions, consistency and reconciliation with the source."""

from pyspark.sql import DataFrame

from wattlake.catalog import (
    RESIDUAL_LOAD,
    SOLAR,
    TOTAL_CONSUMPTION,
    WIND_OFFSHORE,
    WIND_ONSHORE,
    Catalog,
)
from wattlake.functions.sql import exprs, literal, one_of
from wattlake.functions.time import epoch_hour, from_epoch_hour
from wattlake.operators.joins import filter_by_keys
from wattlake.operators.stretches import find_inner_gaps
from wattlake.operators.versions import (
    DAY_KEY,
    pack_latest_by_day,
    first_and_last_versions,
    explode_days,
)
from wattlake.sources.market import decode_chunks
from wattlake.sources.responses import CHUNK_REQUEST_KEY, get_latest_responses
from wattlake.warehouse.staging import MARKET_SERIES_KEY, get_current_market, value_of


def find_series_gaps(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Find every range of missing or null hours between two non-null values of a catalog series."""
    current = get_current_market(observations.where(catalog.is_in()))
    return find_inner_gaps(
        current, MARKET_SERIES_KEY, epoch_hour(), "value IS NOT NULL"
    ).selectExpr(
        *MARKET_SERIES_KEY,
        f"{from_epoch_hour('gap_start')} AS gap_start",
        f"{from_epoch_hour('gap_end')} AS gap_end",
        "gap_end - gap_start + 1 AS missing_hours",
        "empty_rows AS null_hours",
    )


def summarise_revisions(observations: DataFrame) -> DataFrame:
    """Summarise revision count, size and delay per series by comparing each hour's first and last versions."""
    changed_filter = "FILTER (WHERE first_value != last_value)"
    return (
        first_and_last_versions(observations, MARKET_SERIES_KEY, "ingested_at")
        .groupBy(*MARKET_SERIES_KEY)
        .agg(
            *exprs(
                "count(*) AS hours",
                "count_if(first_rank < last_rank) AS reloaded",
                "count_if(first_value IS NULL AND last_value IS NOT NULL) AS filled",
                "count_if(first_value IS NOT NULL AND last_value IS NULL) AS erased",
                f"count(*) {changed_filter} AS changed",
                f"avg(abs(last_value - first_value)) {changed_filter} AS mean_abs_change",
                f"max(unix_micros(last_rank) - unix_micros(first_rank)) {changed_filter} DIV 1000000 AS max_delay_seconds",
            )
        )
    )


def find_residual_load_mismatches(
    observations: DataFrame, tolerance_mw: float = 1.0
) -> DataFrame:
    """Find hours where published residual load differs from consumption minus wind and solar beyond the tolerance."""
    terms = [TOTAL_CONSUMPTION, WIND_ONSHORE, WIND_OFFSHORE, SOLAR]
    return (
        get_current_market(
            observations.where(one_of("signal", [RESIDUAL_LOAD, *terms])), aligned=True
        )
        .groupBy("area_id", "day", "ts")
        .agg(
            *exprs(
                f"{value_of(RESIDUAL_LOAD)} AS published_mw",
                f"{' - '.join(map(value_of, terms))} AS derived_mw",
            )
        )
        .selectExpr(
            "area_id",
            "ts",
            "published_mw",
            "derived_mw",
            "published_mw - derived_mw AS difference_mw",
        )
        .where(f"abs(difference_mw) > {literal(tolerance_mw)}")
    )


def reconcile(
    chunk_responses: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    tolerance: float = 0.001,
) -> DataFrame:
    """Count the hourly source values that match, differ or are missing in the lake, per series and day."""
    joined = _join_source_with_lake(
        chunk_responses, observations, catalog, "hour", DAY_KEY
    )
    return joined.groupBy(*MARKET_SERIES_KEY, "day").agg(
        *exprs(
            "count(*) AS source_hours",
            f"count_if(abs(source_value - lake_value) <= {literal(tolerance)}) AS matching",
            f"count_if(abs(source_value - lake_value) > {literal(tolerance)}) AS differing",
            "count_if(lake_value IS NULL) AS missing",
        )
    )


def roll_up_quarter_hours(
    chunk_responses: DataFrame, observations: DataFrame, catalog: Catalog
) -> DataFrame:
    """The hourly means of the source's quarter-hourly values, beside the lake's value of that hour."""
    quarter_hour_series = catalog.tag(
        chunk_responses.where("resolution = 'quarter-hour'")
    ).select(*MARKET_SERIES_KEY)
    hourly = filter_by_keys(observations, quarter_hour_series).where(
        f"ts = {from_epoch_hour(epoch_hour())}"
    )
    return (
        _join_source_with_lake(
            chunk_responses, hourly, catalog, "quarter-hour", ["day"]
        )
        .groupBy(*MARKET_SERIES_KEY, *exprs(f"{from_epoch_hour(epoch_hour())} AS ts"))
        .agg(
            *exprs(
                "count(*) AS quarters",
                "avg(source_value) AS mean_value",
                "max(lake_value) AS lake_value",
            )
        )
    )


def _join_source_with_lake(
    chunk_responses: DataFrame,
    observations: DataFrame,
    catalog: Catalog,
    resolution: str,
    day_key: list[str],
) -> DataFrame:
    """Left-join the maximum `source_value` per timestamp in the latest chunks with the current `lake_value`.

    Packed days are joined on the series key and `day_key`, and their values are matched by hour slot.
    """
    responses = get_latest_responses(
        chunk_responses.where(f"resolution = {literal(resolution)}"), CHUNK_REQUEST_KEY
    )
    values = decode_chunks(responses, catalog).where("value IS NOT NULL")
    source_days = pack_latest_by_day(values, MARKET_SERIES_KEY, name="source_value")
    lake_days = pack_latest_by_day(
        observations.where(catalog.is_in()),
        MARKET_SERIES_KEY,
        "ingested_at",
        "lake_value",
    )
    join_keys = [*MARKET_SERIES_KEY, *day_key]
    return explode_days(
        source_days.join(lake_days.select(*join_keys, "lake_value"), join_keys, "left"),
        "source_value",
        "lake_value",
    )
