"""Helpers for building small input tables. Rows are tuples in the column order of the table's schema."""

import json
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wattlake import schemas

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

SIGNALS = [
    (1, "SOLAR", "generation", "MW", True),
    (2, "NATURAL_GAS", "generation", "MW", False),
    (3, "HOME_PRICE", "price", "EUR_MWH", False),
    (4, "NEIGHBOUR_N", "neighbour_price", "EUR_MWH", False),
]

_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_response_ids = count(90_000_000)


def at(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


FETCHED_AT = at("2025-04-08T06:00")
LOADED_AT = at("2025-01-01")


def ms(ts: datetime | str) -> int:
    """Convert a datetime or ISO string to epoch milliseconds."""
    return round((at(ts) if isinstance(ts, str) else ts).timestamp() * 1000)


def hours(start: str, num_hours: int) -> list[datetime]:
    """Return consecutive hourly timestamps beginning at `start`."""
    return [at(start) + offset * HOUR for offset in range(num_hours)]


def market_rows(
    area_id: int,
    signal: str,
    start: str,
    values,
    loaded_at: datetime = LOADED_AT,
    unit: str = "MW",
) -> list:
    """Build one batch of consecutive hourly rows for a market series."""
    return [
        (area_id, signal, ts, value, unit, loaded_at)
        for ts, value in zip(hours(start, len(values)), values)
    ]


def weather_rows(
    site_id: int,
    variable: str,
    start: str,
    values,
    endpoint="archive",
    loaded_at=LOADED_AT,
    unit="%",
) -> list:
    """Build one batch of consecutive hourly rows for a weather series."""
    return [
        (site_id, variable, ts, endpoint, value, unit, loaded_at)
        for ts, value in zip(hours(start, len(values)), values)
    ]


def index_response(
    area_id: int,
    filter_id: int,
    body,
    status=200,
    fetched=FETCHED_AT,
    resolution="hour",
) -> tuple:
    """Build an index response row. `body` is raw text or a list of chunk start timestamps."""
    text = (
        json.dumps({"timestamps": [ms(start) for start in body]})
        if isinstance(body, list)
        else body
    )
    return next(_response_ids), area_id, filter_id, resolution, fetched, status, text


def chunk_response(
    area_id: int,
    filter_id: int,
    start: str,
    body,
    status=200,
    fetched=FETCHED_AT,
    resolution="hour",
):
    """Build a chunk response row. `body` is raw text or a list of hourly values."""
    if isinstance(body, list):
        body = json.dumps(
            {
                "series": [
                    [ms(ts), value] for ts, value in zip(hours(start, len(body)), body)
                ]
            }
        )
    return (
        next(_response_ids),
        area_id,
        filter_id,
        resolution,
        ms(start),
        fetched,
        status,
        body,
    )


def weather_body(start_date: str, num_days: int, value) -> str:
    """Build a JSON weather payload with a constant hourly `cloud_cover` value."""
    times = [f"{ts:%Y-%m-%dT%H:%M}" for ts in hours(start_date, 24 * num_days)]
    hourly = {"time": times, "cloud_cover": [value] * len(times)}
    return json.dumps({"hourly_units": {"cloud_cover": "%"}, "hourly": hourly})


def weather_response(
    site_id: int,
    endpoint: str,
    start_date: str,
    num_days: int,
    body,
    status=200,
    fetched=FETCHED_AT,
) -> tuple:
    """Build a weather response row. `body` is raw text or a number to use for every hour."""
    text = (
        weather_body(start_date, num_days, body)
        if isinstance(body, int | float)
        else body
    )
    start = date.fromisoformat(start_date)
    return (
        next(_response_ids),
        site_id,
        endpoint,
        start,
        start + (num_days - 1) * DAY,
        fetched,
        status,
        text,
    )


def arrow_table(schema: str, rows) -> pa.Table:
    """Create an Arrow table from a DDL schema string and row tuples."""
    arrow_schema = pa.schema(
        (name, _TYPES[sql_type]) for name, sql_type in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    return spark.createDataFrame(arrow_table(schema, rows))


def market(spark: SparkSession, *batches: list) -> DataFrame:
    """Combine batches of market rows into a DataFrame."""
    return make_dataframe(
        spark, schemas.MARKET_OBSERVATIONS, [row for batch in batches for row in batch]
    )


def write_tables(
    folder: Path, on_top_of: Path | None = None, **rows_by_table: list
) -> str:
    """Write every table as Parquet, prepending its rows from `on_top_of` if set. Tables with no rows are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in schemas.SCHEMAS_BY_TABLE.items():
        table = arrow_table(schema, rows_by_table.get(name, []))
        if on_top_of:
            table = pa.concat_tables(
                [
                    pq.read_table(on_top_of / f"{name}.parquet", schema=table.schema),
                    table,
                ]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def collect_sorted(df: DataFrame, *exprs: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting the SQL expressions `exprs` if given."""
    table = (df.selectExpr(*exprs) if exprs else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def data_files(folder) -> set[str]:
    """Return the paths of a table's Parquet data files, relative to the table root."""
    relative_paths = (
        path.relative_to(folder)
        for path in Path(folder).rglob("*.parquet")
        if path.is_file()
    )
    return {
        str(path) for path in relative_paths if not path.parts[0].startswith(("_", "."))
    }


def partition_dirs(paths) -> set[str]:
    """Return the partition directories containing the given data files."""
    return {path.rpartition("/")[0] for path in paths}
