"""Gaps-and-islands operators for series of any length.

Both operators first find segments within fixed-size blocks. Only segments that touch a block boundary, at most
two per block, are then merged using a window over the whole series.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattlake.functions.sql import exprs

BLOCK_LENGTH = 2048

_MASK_BITS = 62


def find_consecutive_runs(
    df: DataFrame,
    series: Sequence[str],
    position: str,
    block_length: int = BLOCK_LENGTH,
    **measures: tuple[str, str],
) -> DataFrame:
    """Return one row per maximal run of consecutive positions, with `run_start`, `run_end` and the measures.

    `position` is an integer expression that is unique within a series. Each measure is a pair of an aggregate
    function (`sum`, `min` or `max`) and the expression to aggregate.
    """
    keys = ", ".join(series)
    segments = (
        df.selectExpr(
            "*", f"{position} AS _at", f"floor(({position}) / {block_length}) AS _block"
        )
        .selectExpr(
            "*",
            f"_at - row_number() OVER (PARTITION BY {keys}, _block ORDER BY _at) AS _run",
        )
        .groupBy(*series, "_block", "_run")
        .agg(
            *exprs("min(_at) AS run_start", "max(_at) AS run_end"),
            *exprs(
                *(
                    f"{agg_func}({value_expr}) AS {name}"
                    for name, (agg_func, value_expr) in measures.items()
                )
            ),
        )
        .drop("_run")
    )
    at_block_boundary = (
        f"pmod(run_start, {block_length}) = 0 OR pmod(run_end + 1, {block_length}) = 0"
    )
    cumulative_length = f"sum(run_end - run_start + 1) OVER (PARTITION BY {keys}, _lane ORDER BY run_start)"
    return (
        segments.selectExpr("*", f"IF({at_block_boundary}, NULL, _block) AS _lane")
        .selectExpr("*", f"run_end - {cumulative_length} AS _run")
        .groupBy(*series, "_lane", "_run")
        .agg(
            *exprs("min(run_start) AS run_start", "max(run_end) AS run_end"),
            *exprs(
                *(
                    f"{agg_func}({name}) AS {name}"
                    for name, (agg_func, _) in measures.items()
                )
            ),
        )
        .drop("_lane", "_run")
    )


def find_inner_gaps(
    df: DataFrame, series: Sequence[str], position: str, is_filled: str
) -> DataFrame:
    """Return one row per gap between successive rows of a series that satisfy `is_filled`.

    `position` is an integer expression that is unique within a series. Returns `gap_start`, `gap_end`
    and `empty_rows`, the number of rows inside the gap. Each block is encoded as a pair of bitmasks, so
    only the masks are shuffled.
    """

    def set_bit_positions(mask: str) -> str:
        return f"filter(sequence(0L, {_MASK_BITS - 1}L), bit -> getbit({mask}, int(bit)) = 1)"

    bit = f"shiftleft(1L, int(pmod({position}, {_MASK_BITS})))"
    # A gap segment extends from the end of one run of filled bits to the start of the next. The first
    # segment of a block has no lower bound, and the last has no upper bound.
    lower_bounds = f"array_prepend({set_bit_positions('filled & ~shiftright(filled, 1)')}, bigint(NULL))"
    upper_bounds = set_bit_positions("filled & ~shiftleft(filled, 1)")
    gap_mask = f"shiftleft(1L, int(coalesce(closed, {_MASK_BITS}))) - shiftleft(1L, int(coalesce(opened, 0)))"
    segments = (
        df.selectExpr(
            *series,
            f"floor(({position}) / {_MASK_BITS}) AS _block",
            f"{bit} AS bit",
            f"{is_filled} AS full",
        )
        .groupBy(*series, "_block")
        .agg(
            *exprs(
                "bit_or(IF(full, bit, 0)) AS filled",
                "bit_or(IF(full, 0, bit)) AS empty",
            )
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip({lower_bounds}, {upper_bounds})) AS (opened, closed)",
        )
        .selectExpr(
            *series,
            "_block",
            "IF(opened IS NULL OR closed IS NULL, NULL, _block) AS _lane",
            f"_block * {_MASK_BITS} + opened + 1 AS first",
            f"_block * {_MASK_BITS} + closed - 1 AS last",
            f"bit_count(empty & ({gap_mask})) AS empty_rows",
        )
    )
    window = f"OVER (PARTITION BY {', '.join(series)}, _lane ORDER BY _block, first NULLS FIRST)"
    return (
        segments.selectExpr("*", f"max(first) {window} AS gap_start")
        .groupBy(*series, "_lane", "gap_start")
        .agg(*exprs("max(last) AS gap_end", "sum(empty_rows) AS empty_rows"))
        .where("gap_start <= gap_end")
        .drop("_lane")
    )
