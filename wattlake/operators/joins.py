"""Broadcast joins guarded by a row count, with shuffle join fallbacks for larger inputs.

Adaptive query execution (AQE) also broadcasts small sides, but only after it has shuffled the large one.
Counting first avoids that shuffle when the large side is a raw table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wattlake.functions.sql import exprs
from wattlake.session import materialize

# Sized for DataFrames with a few key columns: tens of megabytes at most.
MAX_BROADCAST_ROWS = 500_000

_NUM_SALTS = 32


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a narrow DataFrame is small enough to broadcast. Counting stops at the limit."""
    return df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small; otherwise leave it to a shuffle join."""
    return broadcast(df) if is_broadcastable(df) else df


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that both sides are shuffled.

    The planner estimates size from file bytes and ignores rows added by generators. It can therefore mistake
    millions of exploded or highly compressible rows for a small table and collect them for a broadcast.
    """
    return df.hint("merge")


def join_with_skew_handling(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed `df` to a narrow lookup table with one row per key.

    A small lookup table is broadcast. Otherwise `df` is salted by a hash of the `spread_by` columns and the lookup
    table is replicated per salt. It is materialized first because AQE cannot split skewed partitions of a join
    fed by an aggregation.
    """
    lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    salted_df = df.selectExpr(
        "*", f"pmod(xxhash64({spread_by}), {_NUM_SALTS}) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0L, {_NUM_SALTS - 1})) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def filter_by_keys(
    df: DataFrame, keys: DataFrame, count: int | None = None
) -> DataFrame:
    """Semi-join `df` to `keys`, broadcasting the keys if they are few. Pass their `count` if it is known."""
    keys = keys.distinct()
    known_small = count is not None and count <= MAX_BROADCAST_ROWS
    return df.join(
        broadcast(keys) if known_small else _apply_join_hint(keys),
        keys.columns,
        "left_semi",
    )


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that match one of the distinct `keys` and rows that do not."""
    hinted_keys = _apply_join_hint(keys)
    matched_df, unmatched_df = (
        df.join(hinted_keys, keys.columns, how).select(*df.columns)
        for how in ("semi", "anti")
    )
    return matched_df, unmatched_df


def split_by_day_keys(
    df: DataFrame, keys: DataFrame, day: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` like `split_by_keys`, for `keys` that include the date column `day`.

    Dates are packed into bitmaps of 64 days per row, so that far more keys can be broadcast.
    """
    series_cols = [name for name in keys.columns if name != day]
    block_expr = f"shiftright(unix_date({day}), 6)"
    bit_expr = f"shiftleft(1L, unix_date({day}) & 63)"
    key_exprs = {f"_key{i}": key for i, key in enumerate([*series_cols, block_expr])}
    blocks = keys.groupBy(
        *exprs(*(f"{key} AS {name}" for name, key in key_exprs.items()))
    )
    day_bitmaps = _apply_join_hint(blocks.agg(*exprs(f"bit_or({bit_expr}) AS _days")))
    join_conditions = exprs(
        *(f"{key} = {name}" for name, key in key_exprs.items()),
        f"(_days & {bit_expr}) != 0",
    )
    return df.join(day_bitmaps, join_conditions, "semi"), df.join(
        day_bitmaps, join_conditions, "anti"
    )


def _apply_join_hint(keys: DataFrame) -> DataFrame:
    return broadcast(keys) if is_broadcastable(keys) else force_shuffle_join(keys)
