"""Helpers for building SQL expressions safely."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from wattlake.clock import as_utc

Constant = str | bool | int | float | date | datetime | None

# Spark substitutes ${name} even inside quotes, so the dollar sign is escaped too.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: Constant) -> str:
    """Format a value as a typed SQL literal. Strings are escaped, and timestamps ignore the session time zone."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case bool():
            return str(value).upper()
        case int():
            return f"{value}L"
        case float():
            return f"double('{float(value)!r}')"
        case datetime():
            return f"TIMESTAMP '{as_utc(value).isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
    raise TypeError(f"Cannot write {value!r} as a SQL literal.")


def one_of(expression: str, values: Iterable[Constant]) -> str:
    """Build an `expression IN (values)` predicate, or FALSE if `values` is empty."""
    in_list = ", ".join(literal(value) for value in values)
    return f"{expression} IN ({in_list})" if in_list else "FALSE"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for `groupBy` and `agg`."""
    return [expr(expression) for expression in expressions]


def literal_frame(
    spark: SparkSession, schema: str, rows: Sequence[Sequence[Constant]] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from literals and a flat schema. The optimizer knows its exact size."""
    columns = [column.split() for column in schema.split(",")]
    values = ", ".join(
        f"({', '.join(f'CAST({literal(value)} AS {dtype})' for value, (_, dtype) in zip(row, columns))})"
        for row in rows or [[None] * len(columns)]
    )
    df = spark.sql(f"SELECT * FROM VALUES {values}").toDF(
        *(name for name, _ in columns)
    )
    return df if rows else df.limit(0)
