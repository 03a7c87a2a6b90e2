"""Explicit schemas for the input tables. Schemas are never inferred from files."""

SIGNAL_CATALOG = "filter_id BIGINT, signal STRING, category STRING, unit STRING, is_renewable BOOLEAN"
MARKET_AREAS = "area_id BIGINT, area_name STRING, grid_code STRING, zone_code STRING"
WEATHER_SITES = "site_id BIGINT, area_id BIGINT, slot STRING, site_name STRING, latitude DOUBLE, longitude DOUBLE"

MARKET_OBSERVATIONS = "area_id BIGINT, signal STRING, ts TIMESTAMP, value DOUBLE, unit STRING, ingested_at TIMESTAMP"
WEATHER_OBSERVATIONS = (
    "site_id BIGINT, signal_type STRING, ts TIMESTAMP, endpoint STRING, value DOUBLE, unit STRING, "
    "ingested_at TIMESTAMP"
)

_ATTEMPT_FIELDS = "fetched_at TIMESTAMP, status INT, body STRING"
INDEX_RESPONSES = f"response_id BIGINT, area_id BIGINT, filter_id BIGINT, resolution STRING, {_ATTEMPT_FIELDS}"
CHUNK_RESPONSES = f"response_id BIGINT, area_id BIGINT, filter_id BIGINT, resolution STRING, chunk_ms BIGINT, {_ATTEMPT_FIELDS}"
WEATHER_RESPONSES = f"response_id BIGINT, site_id BIGINT, endpoint STRING, start_date DATE, end_date DATE, {_ATTEMPT_FIELDS}"

INGEST_RUNS = "run_id BIGINT, area_id BIGINT, start_date DATE, end_date DATE, requested_at TIMESTAMP"
HISTORY_REQUESTS = (
    "request_id BIGINT, area_id BIGINT, route STRING, start_date DATE, end_date DATE, source STRING, "
    "requested_at TIMESTAMP"
)
MODEL_RUNS = (
    "model_run_id BIGINT, area_id BIGINT, model STRING, trained_at TIMESTAMP, status STRING, "
    "artifact_path STRING, metrics STRING"
)

SCHEMAS_BY_TABLE = {
    "signal_catalog": SIGNAL_CATALOG,
    "market_areas": MARKET_AREAS,
    "weather_sites": WEATHER_SITES,
    "market_observations": MARKET_OBSERVATIONS,
    "weather_observations": WEATHER_OBSERVATIONS,
    "index_responses": INDEX_RESPONSES,
    "chunk_responses": CHUNK_RESPONSES,
    "weather_responses": WEATHER_RESPONSES,
    "ingest_runs": INGEST_RUNS,
    "history_requests": HISTORY_REQUESTS,
    "model_runs": MODEL_RUNS,
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string."""
    return [column.split()[0] for column in schema.split(",")]
