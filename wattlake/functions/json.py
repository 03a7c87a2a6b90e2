"""Strict parsing of JSON bodies.

`from_json` is fast, but cannot distinguish malformed JSON, which invalidates the whole body, from a type
mismatch, which should invalidate only that value. VARIANT parsing can, and also distinguishes the number 7
from the string "7", but takes about four times as long. Decoders try `from_json` and fall back to VARIANT.
"""

from pyspark.sql import DataFrame

STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flaw')"

_DECIMAL_PATTERN = r"r'\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z'"
_ISO_MINUTE_PATTERN = r"r'\A\d{4}-\d\d-\d\dT\d\d:\d\d\z'"

# Valid timestamp range (years 1 to 9999) in epoch milliseconds.
_EPOCH_MS_RANGE = "-62135596800000 AND 253402300799999"

# Field name for both the envelope and the sentinel that follows the body. No source uses this name.
_ENVELOPE_FIELD = "wattlake_envelope"
_IS_SINGLE_VALUE = (
    f"array_size({_ENVELOPE_FIELD}) = 2 AND get({_ENVELOPE_FIELD}, 1).{_ENVELOPE_FIELD}"
)


def with_payload(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Parse `json_col` into a `payload` struct with `schema`, or null if it is not a complete JSON object.

    Values that cannot be cast to their declared type become null.
    """
    parse_expr = f"try_cast(try_parse_json({_wrap_in_envelope(json_col)}) AS STRUCT<{_envelope_schema(schema)}>)"
    return _parse_once(
        df, parse_expr, f"IF({_IS_SINGLE_VALUE}, {_ENVELOPE_FIELD}[0], NULL) AS payload"
    )


def with_strict_payload(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Parse `json_col` into `plain`. Faster than `with_payload`, but any schema mismatch nulls the whole struct."""
    parse_expr = f"from_json({_wrap_in_envelope(json_col)}, 'STRUCT<{_envelope_schema(schema)}, flaw: STRING>', {STRICT_JSON_OPTIONS})"
    return _parse_once(
        df,
        parse_expr,
        f"IF({_IS_SINGLE_VALUE} AND flaw IS NULL, {_ENVELOPE_FIELD}[0], NULL) AS plain",
    )


def _wrap_in_envelope(json_col: str) -> str:
    """Wrap the body in an array with a sentinel to detect trailing content, as parsers stop after the first value."""
    return f"""concat('{{"{_ENVELOPE_FIELD}":[', {json_col}, ',{{"{_ENVELOPE_FIELD}":true}}]}}')"""


def _envelope_schema(schema: str) -> str:
    return f"{_ENVELOPE_FIELD}: ARRAY<STRUCT<{schema}, {_ENVELOPE_FIELD}: BOOLEAN>>"


def _parse_once(df: DataFrame, parse_expr: str, result_expr: str) -> DataFrame:
    """Parse inside a generator so the optimizer does not repeat the parsing in every downstream filter."""
    return df.selectExpr("*", f"inline(array({parse_expr}))").selectExpr(
        *df.columns, result_expr
    )


def json_number(variant: str, allow_text: bool = False) -> str:
    """Cast a JSON number to a double, or return null. With `allow_text`, also accept numeric strings."""
    condition = f"schema_of_variant({variant}) NOT IN ('STRING', 'BOOLEAN')"
    if allow_text:
        condition += f" OR try_cast({variant} AS STRING) RLIKE {_DECIMAL_PATTERN}"
    return f"IF({condition}, try_cast({variant} AS DOUBLE), NULL)"


def finite_or_null(number: str) -> str:
    """Replace infinite and NaN values with null."""
    return f"IF(abs({number}) < double('Infinity'), {number}, NULL)"


def from_epoch_ms(epoch_ms: str) -> str:
    """Convert epoch milliseconds to a timestamp, or null if the value is fractional or out of range."""
    is_valid = (
        f"{epoch_ms} BETWEEN {_EPOCH_MS_RANGE} AND {epoch_ms} = floor({epoch_ms})"
    )
    return f"IF({is_valid}, timestamp_millis(floor({epoch_ms})), NULL)"


def from_iso_minute(text: str) -> str:
    """Parse a yyyy-MM-ddTHH:mm string as a UTC timestamp, or return null if it is invalid."""
    return f"IF({text} RLIKE {_ISO_MINUTE_PATTERN}, try_cast(concat({text}, ':00Z') AS TIMESTAMP), NULL)"
