"""Global row numbers without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from wattlake.functions.sql import exprs, literal
from wattlake.session import get_checkpoint_dir

# Spark pads part file numbers to five digits; beyond that, file names no longer sort in partition order.
_MAX_PARTITIONS = 100_000

# `monotonically_increasing_id` stores the row offset within the partition in this many low bits.
_ROW_OFFSET_BITS = 33


def add_global_row_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort the rows and add a 1-based `row_no`. Writing the result directly preserves this order across files.

    The rows are range-partitioned, and each partition is offset by the row count of the preceding ones. The
    input partition ID breaks ties, so even a heavily skewed sort key is spread over many tasks.
    """
    spark = df.sparkSession
    get_checkpoint_dir(spark)
    exceeds_limit = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) > _MAX_PARTITIONS
    )
    sorted_df = (
        df.selectExpr("*", "spark_partition_id() AS _split")
        .repartitionByRange(
            *([_MAX_PARTITIONS] if exceeds_limit else []), *order_by, "_split"
        )
        .sortWithinPartitions(*order_by)
        .selectExpr(*df.columns, "monotonically_increasing_id() AS _place")
        .checkpoint()
    )
    partition_expr = f"int(shiftright(_place, {_ROW_OFFSET_BITS}))"
    row_counts = dict(sorted_df.groupBy(*exprs(partition_expr)).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    offset_expr = f"array({', '.join(map(literal, offsets))})[{partition_expr}]"
    return sorted_df.selectExpr(
        f"{offset_expr} + _place % {2**_ROW_OFFSET_BITS} AS row_no", *df.columns
    )
