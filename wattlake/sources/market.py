"""Parse the market API's payloads.

A series is published in chunks, usually one per week. Its index lists the chunks' start timestamps,
and each chunk is a list of `[epoch milliseconds, value]` pairs.
"""

from pyspark.sql import DataFrame

from wattlake.catalog import Catalog
from wattlake.functions.json import (
    finite_or_null,
    from_epoch_ms,
    json_number,
    with_strict_payload,
)
from wattlake.sources.responses import INDEX_REQUEST_KEY, parse_bodies

# The API's file naming scheme. Prices use an area's bidding zone code; volumes use its grid code.
REGION_CODE_EXPR = "IF(unit = 'EUR_MWH', zone_code, grid_code)"
INDEX_PATH_EXPR = (
    "format_string('%d/%s/index_%s.json', filter_id, region_code, resolution)"
)
CHUNK_PATH_EXPR = "format_string('%1$d/%2$s/%1$d_%2$s_%3$s_%4$d.json', filter_id, region_code, resolution, chunk_ms)"


def parse_indexes(responses: DataFrame) -> DataFrame:
    """Add `problem` and `chunk_starts`, the index's sorted, distinct integers (empty if the list is missing)."""
    integer_expr = (
        "IF(schema_of_variant(entry) = 'BIGINT', try_cast(entry AS BIGINT), NULL)"
    )
    return (
        _parse_list(responses, "timestamps", "BIGINT", integer_expr)
        .selectExpr(
            "*",
            "sort_array(array_except(entries, array(bigint(NULL)))) AS chunk_starts",
        )
        .drop("entries")
    )


def parse_chunks(responses: DataFrame) -> DataFrame:
    """Add `problem` and `pairs`, the series as numeric arrays. Non-numeric elements become null."""
    timestamp_expr = json_number("try_variant_get(entry, '$[0]')")
    value_expr = json_number("try_variant_get(entry, '$[1]')", allow_text=True)
    chunks = _parse_list(
        responses, "series", "ARRAY<DOUBLE>", f"array({timestamp_expr}, {value_expr})"
    )
    return chunks.withColumnRenamed("entries", "pairs")


def _parse_list(
    responses: DataFrame, key: str, entry_type: str, cast_expr: str
) -> DataFrame:
    """Add `problem` and the `entries` at `key`. If strict parsing fails, `cast_expr` converts each VARIANT `entry`."""
    strict_parsed = with_strict_payload(
        responses, "IF(status = 200, body, NULL)", f"{key}: ARRAY<{entry_type}>"
    )
    return (
        parse_bodies(
            strict_parsed, f"{key}: ARRAY<VARIANT>", unless="plain IS NOT NULL"
        )
        .selectExpr(
            "*",
            f"coalesce(plain.{key}, transform(payload.{key}, entry -> {cast_expr}), array()) AS entries",
        )
        .drop("plain", "payload")
    )


def explode_pairs(chunks: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per pair with a valid timestamp, containing `keep_cols`, `pos`, `ts` and a nullable `value`."""
    return (
        chunks.selectExpr(*keep_cols, "posexplode_outer(pairs) AS (pos, pair)")
        .selectExpr("*", "get(pair, 0) AS ms", "get(pair, 1) AS number")
        .selectExpr(
            "*", f"{from_epoch_ms('ms')} AS ts", f"{finite_or_null('number')} AS value"
        )
        .where("ts IS NOT NULL")
        .drop("pair", "ms", "number")
    )


def count_pairs_sql(condition: str) -> str:
    """Return SQL that counts a chunk's `pairs` whose timestamp `ts` satisfies `condition`, without exploding them."""
    return f"array_size(filter(transform(pairs, pair -> {from_epoch_ms('get(pair, 0)')}), ts -> {condition}))"


def decode_chunks(responses: DataFrame, catalog: Catalog) -> DataFrame:
    """Decode chunk responses for catalog signals into observations. Invalid responses produce no rows."""
    return explode_pairs(
        parse_chunks(catalog.tag(responses)),
        *(
            "response_id",
            "area_id",
            "resolution",
            "signal",
            "unit",
            "fetched_at AS ingested_at",
        ),
    )


def build_index_tiles(indexes: DataFrame, *keep_cols: str) -> DataFrame:
    """Build contiguous time intervals (tiles) for each parsed index: one before the first chunk, then one per chunk.

    Each interval runs from `tile_from` to `tile_until`, where null means unbounded. An index with no chunks yields
    one unbounded interval, with the reason in `index_problem`. `keep_cols` are passed through to every interval.
    """
    return indexes.selectExpr(
        *INDEX_REQUEST_KEY,
        *keep_cols,
        """CASE WHEN problem = 'absent' THEN 'index_absent'
                WHEN problem IS NOT NULL THEN 'index_failed'
                WHEN size(chunk_starts) = 0 THEN 'index_empty' END AS index_problem""",
        "arrays_zip(array_prepend(chunk_starts, bigint(NULL)), chunk_starts) AS tiles",
    ).selectExpr(
        *INDEX_REQUEST_KEY,
        *keep_cols,
        "index_problem",
        "inline_outer(tiles) AS (tile_from, tile_until)",
    )


def list_chunks(indexes: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per chunk in the parsed indexes of catalog signals, including the next chunk's start."""
    return catalog.tag(
        build_index_tiles(indexes).where("tile_from IS NOT NULL")
    ).selectExpr(
        "area_id",
        "signal",
        "resolution",
        "tile_from AS chunk_ms",
        f"{from_epoch_ms('tile_from')} AS chunk_start",
        "tile_until AS next_chunk_ms",
    )
