"""Range joins implemented as equi-joins on time buckets.

Joining on the key alone would compare every range with every row of that key in one task. Adding the bucket
to the join key limits comparisons to nearby rows and distributes a hot key across tasks by time.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattlake.functions.sql import exprs
from wattlake.operators.joins import join_with_skew_handling, force_shuffle_join

_BUCKET_DAYS = 8
_MAX_TILE_BUCKETS = 64
_LONG_TILE_BUCKET = f"{2**63 - 1}L"


def join_tiles(
    ranges: DataFrame, tiles: DataFrame, keys: Sequence[str], bucket_width: int
) -> DataFrame:
    """Join each range to the overlapping tiles with the same key, combining an as-of join and a range join.

    Ranges are closed intervals [`range_from`, `range_to`]. Tiles are half-open intervals [`tile_from`, `tile_until`)
    that must not overlap within a key; a null tile bound means unbounded. All bounds are integers.
    A key's few unbounded or very long tiles share one overflow bucket, which every range probes.
    """

    def bucket_expr(bound: str) -> str:
        return f"floor(({bound}) / {bucket_width})"

    first_bucket = bucket_expr("tile_from")
    last_bucket = bucket_expr("tile_until")
    tile_buckets = f"IF({last_bucket} - {first_bucket} < {_MAX_TILE_BUCKETS}, sequence({first_bucket}, {last_bucket}), array({_LONG_TILE_BUCKET}))"
    range_buckets = f"array_append(sequence({bucket_expr('range_from')}, {bucket_expr('range_to')}), {_LONG_TILE_BUCKET})"
    return (
        ranges.where("range_from <= range_to")
        .selectExpr("*", f"explode({range_buckets}) AS _bucket")
        .join(
            force_shuffle_join(
                tiles.selectExpr("*", f"explode({tile_buckets}) AS _bucket")
            ),
            [*keys, "_bucket"],
        )
        .where(
            "coalesce(tile_from <= range_to, TRUE) AND coalesce(tile_until > range_from, TRUE)"
        )
        .where(
            f"_bucket IN ({_LONG_TILE_BUCKET}, {bucket_expr('greatest(tile_from, range_from)')})"
        )
        .drop("_bucket")
    )


def join_day_ranges(
    df: DataFrame, ranges: DataFrame, keys: Sequence[str], known_days: DataFrame
) -> DataFrame:
    """Join each row to the ranges with the same key where `day` is between `start_date` and `end_date`, inclusive.

    A null bound means unbounded. Ranges are first clipped to their key's date span in `known_days`, so an
    unbounded or very long range costs no more than the key's history. `known_days` should be cheap to
    compute and must contain the keys and every `day` in `df`.
    """

    def bucket_expr(day: str) -> str:
        return f"floor(unix_date({day}) / {_BUCKET_DAYS})"

    date_spans = known_days.groupBy(*keys).agg(
        *exprs("min(day) AS _first", "max(day) AS _last")
    )
    clipped_start = "greatest(start_date, _first)"
    clipped_end = "least(end_date, _last)"
    bucketed_ranges = (
        join_with_skew_handling(ranges, date_spans, keys, spread_by="*")
        .where(f"{clipped_start} <= {clipped_end}")
        .selectExpr(
            *ranges.columns,
            f"explode(sequence({bucket_expr(clipped_start)}, {bucket_expr(clipped_end)})) AS _bucket",
        )
    )
    return (
        df.selectExpr("*", f"{bucket_expr('day')} AS _bucket")
        .join(bucketed_ranges, [*keys, "_bucket"])
        .where("coalesce(day >= start_date, TRUE) AND coalesce(day <= end_date, TRUE)")
        .drop("_bucket")
    )
