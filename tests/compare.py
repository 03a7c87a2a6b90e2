"""Compare Spark results with DuckDB's, or with each other, regardless of row order."""

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wattlake.schemas import SCHEMAS_BY_TABLE
from wattlake.statements import expand


def run_sql(sql: str, data_dir) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS_BY_TABLE:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(expand(sql)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match. Doubles use a tolerance; null and NaN are distinct."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]
    for left, right in zip(_sorted_columns(actual), _sorted_columns(expected)):
        if left.dtype == "double[pyarrow]":
            pd.testing.assert_series_equal(
                left.astype(float), right.astype(float), rtol=1e-9, atol=1e-7
            )
        else:
            assert left.equals(
                right
            ), f"The column {left.name} differs:\n{left.compare(right)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sorted_columns(table: pa.Table) -> list[pd.Series]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    normalized_fields = [
        pa.field(
            field.name,
            (
                pa.timestamp("us", "UTC")
                if pa.types.is_timestamp(field.type)
                else field.type
            ),
        )
        for field in table.schema
    ]
    pdf = table.cast(pa.schema(normalized_fields)).to_pandas(types_mapper=pd.ArrowDtype)
    return [pdf[name] for name in pdf.columns]
