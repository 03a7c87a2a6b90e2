"""Pivot rows within each partition.

An aggregation always shuffles by its grouping keys. This map-side pivot needs no shuffle, so its few wide rows
can go directly into the partitioning that the downstream stage requires.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Number of Arrow batches pivoted together; by default each has 10,000 rows.
_BATCHES = 25


def pivot_in_tasks(
    df: DataFrame,
    keys: Sequence[str],
    index_expr: str,
    value_expr: str,
    output_cols: Sequence[str],
) -> DataFrame:
    """Pivot by `keys`, filling each of `output_cols` with the maximum `value_expr` where `index_expr` is its index.

    `value_expr` must be a SQL expression for a non-null double. A key appears more than once if its rows span
    chunks of batches or partitions, so callers must still take each column's maximum per key.
    """
    keys, output_cols = list(keys), list(output_cols)

    # Nested so that it is serialized with the tasks and executors do not need the library installed.
    def pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES):
            grouped = pa.Table.from_batches(chunk).group_by(keys, use_threads=False)
            for groups in grouped.aggregate(
                [("_place", "list"), ("_cell", "list")]
            ).to_batches():
                column_idx = groups["_place_list"]
                shape = (len(output_cols), len(groups))
                group_idx = np.repeat(
                    np.arange(len(groups)), column_idx.value_lengths().to_numpy()
                )
                flat_idx = np.ravel_multi_index(
                    (column_idx.flatten().to_numpy(), group_idx), shape
                )
                values, null_mask = np.full(shape, -np.inf), np.full(shape, True)
                np.maximum.at(
                    values.ravel(), flat_idx, groups["_cell_list"].flatten().to_numpy()
                )
                null_mask.ravel()[flat_idx] = False
                columns = [
                    pa.array(column, mask=mask)
                    for column, mask in zip(values, null_mask)
                ]
                yield pa.record_batch(
                    [*groups.select(keys).columns, *columns], [*keys, *output_cols]
                )

    indexed_df = df.selectExpr(
        *keys, f"{index_expr} AS _place", f"{value_expr} AS _cell"
    ).where("_place IS NOT NULL")
    fields = [*df.select(*keys).dtypes, *((name, "double") for name in output_cols)]
    return indexed_df.mapInArrow(
        pivot, ", ".join(f"{name} {dtype}" for name, dtype in fields)
    )
