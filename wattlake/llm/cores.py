"""Count the links within a large cluster of near-duplicates without pairwise comparisons.

Jaccard and angular distance satisfy the triangle inequality, so all items within half the maximum distance of a
centre (its *core*) are linked to each other. Checking this takes one comparison per item, and the similarity join
only has to handle pairs with an item outside the core. Any centre gives correct links; a good one prunes more pairs.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, collect_list, explode, struct

from wattlake.operators.joins import join_with_skew_handling
from wattlake.session import materialize

# Subtracted from the core radius (half the maximum distance) so that rounding errors cannot create false links.
_MARGIN = 1e-6


def find_cores(
    skewed_entries: DataFrame,
    join_payload: Callable[[DataFrame], DataFrame],
    distance_fn: Callable[[pa.Table, int], np.ndarray],
    max_distance: float,
) -> DataFrame:
    """Return the `id`, `copies` and `core` (the id of the centre) of each item that belongs to a core.

    `skewed_entries` has one row per item `id` and oversized `bucket`, with the bucket's item `count` and the
    item's `load` (the fraction of a block it fills). `join_payload` adds `copies` and any columns that
    `distance_fn` needs, by `id`. `distance_fn` returns each row's distance from the row at the given index.
    """
    if skewed_entries.isEmpty():
        return skewed_entries.selectExpr("id", "0L AS copies", "id AS core").limit(0)

    def filter_core_members(block: pa.Table) -> pa.Table:
        is_centre = block["is_centre"].to_numpy()
        within_radius = (
            distance_fn(block, int(is_centre.argmax())) <= max_distance / 2 - _MARGIN
        )
        return block.select(["id", "copies", "core"]).filter(within_radius & ~is_centre)

    blocks = join_payload(_assign_core_blocks(_choose_centres(skewed_entries))).groupBy(
        "core", "block"
    )
    return materialize(
        blocks.applyInArrow(filter_core_members, "id LONG, copies LONG, core LONG")
    )


def report_core_links(cores: DataFrame) -> DataFrame:
    """Report the links within each core, using the same schema as the tile reports."""
    totals = cores.groupBy("core").agg(F.sum("copies").alias("total"))
    return join_with_skew_handling(cores, totals, ["core"], "id").selectExpr(
        "id", "total - copies AS n_links", "core AS root"
    )


def _choose_centres(skewed_entries: DataFrame) -> DataFrame:
    """Assign each item a candidate `core`: the item in its buckets with the largest total bucket size.

    That item is the most representative of its cluster, and shares a bucket with nearly every other member.
    """
    aggregates = F.sum("count").alias("company"), collect_list("bucket").alias(
        "buckets"
    )
    entries = materialize(
        skewed_entries.groupBy("id", "load").agg(*aggregates)
    ).withColumn("bucket", explode("buckets"))
    leaders = entries.groupBy("bucket").agg(
        F.max(struct("company", "id")).alias("leader")
    )
    with_leaders = join_with_skew_handling(entries, leaders, ["bucket"], "id")
    return materialize(
        with_leaders.groupBy("id", "load").agg(F.max("leader")["id"].alias("core"))
    )


def _assign_core_blocks(candidates: DataFrame) -> DataFrame:
    """Hash-partition each candidate core into blocks of bounded size, and replicate its centre to every block."""
    block_counts = candidates.groupBy("core").agg(ceil(F.sum("load")).alias("blocks"))
    items = join_with_skew_handling(
        candidates, block_counts, ["core"], "id"
    ).selectExpr(
        "id", "core", "pmod(xxhash64(id), blocks) AS block", "FALSE AS is_centre"
    )
    centres = block_counts.selectExpr(
        "core AS id",
        "core",
        "explode(sequence(0, blocks - 1)) AS block",
        "TRUE AS is_centre",
    )
    return items.unionByName(centres)
