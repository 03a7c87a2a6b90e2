"""Plan the index and chunk requests for a market scan."""

from pyspark.sql import DataFrame

from wattlake.catalog import RESOLUTIONS, Catalog, Signal
from wattlake.functions.sql import exprs, literal
from wattlake.functions.time import SECONDS_PER_DAY
from wattlake.operators.intervals import join_tiles
from wattlake.operators.joins import force_shuffle_join
from wattlake.sources.market import (
    INDEX_PATH_EXPR,
    REGION_CODE_EXPR,
    build_index_tiles,
    parse_indexes,
)
from wattlake.sources.responses import INDEX_REQUEST_KEY, join_latest_responses

# Four-week range join buckets: most chunks fit in one, and a range is compared with few irrelevant chunks.
_BUCKET_MS = 28 * SECONDS_PER_DAY * 1000


def expand_ranges_by_signal(
    ranges: DataFrame, catalog: Catalog, resolution: str = "hour"
) -> DataFrame:
    """Expand each area's range to one row per catalog signal at the given resolution."""
    if resolution not in RESOLUTIONS:
        raise ValueError(
            f"Resolution {resolution!r} is none of {', '.join(RESOLUTIONS)}."
        )
    return catalog.expand(
        ranges.selectExpr("*", f"{literal(resolution)} AS resolution")
    )


def build_index_requests(areas: DataFrame, catalog: Catalog) -> DataFrame:
    """Build the hourly index request for every area and signal, including its source path."""
    return (
        catalog.expand(areas, Signal._fields)
        .selectExpr("*", f"{REGION_CODE_EXPR} AS region_code", "'hour' AS resolution")
        .selectExpr(
            *(
                "area_id",
                "signal",
                "filter_id",
                "category",
                "unit",
                "is_renewable",
                "region_code",
            ),
            f"{INDEX_PATH_EXPR} AS index_path",
        )
    )


def plan_chunks(requests: DataFrame, index_responses: DataFrame) -> DataFrame:
    """Look up the chunks that cover each requested range, reading every index once.

    `requests` has the index request key, `range_start` and `range_end`. A range needs the last chunk that
    starts at or before it and all that start within it. Every request appears at least once; if no chunk
    covers its start, `chunk_ms` is null and `index_problem` may give the reason.
    """
    indexes = parse_indexes(
        join_latest_responses(requests, index_responses, INDEX_REQUEST_KEY)
    )
    ranges = requests.selectExpr(
        "*",
        "unix_millis(range_start) AS range_from",
        "unix_millis(range_end) AS range_to",
    )
    # An index lists years of chunks. Prune to the overall span of the requested ranges before shuffling.
    spans = ranges.groupBy(*INDEX_REQUEST_KEY).agg(
        *exprs("min(range_from) AS span_from", "max(range_to) AS span_to")
    )
    tiles = build_index_tiles(
        indexes.join(force_shuffle_join(spans), INDEX_REQUEST_KEY),
        "span_from",
        "span_to",
    ).where(
        "coalesce(tile_from <= span_to, TRUE) AND coalesce(tile_until > span_from, TRUE)"
    )
    return join_tiles(ranges, tiles, INDEX_REQUEST_KEY, _BUCKET_MS).selectExpr(
        *requests.columns, "tile_from AS chunk_ms", "index_problem"
    )
