"""Compute link counts and connected components from similar pairs without materializing the pairs.

Similarity joins compare items in tiles, each a pair of bounded-size blocks. A tile emits one row per linked
item, so a dense group of n items produces n rows per block rather than n rows per item.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from wattlake.session import materialize

TILE_REPORT_SCHEMA = "id LONG, n_links LONG, root LONG"


def report_tile_links(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Summarize the links between row indices `left` and `right` of a tile with `id` and `copies` columns.

    Returns each linked item's neighbour count, including exact duplicates, and the `root` of its connected
    component within the tile.
    """
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    n_links = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
    root = np.arange(len(ids))
    while (root[left] != root[right]).any():
        np.minimum.at(root, root[src], root[dst])
        root = root[root]
    return pa.table({"id": ids, "n_links": n_links, "root": ids[root]}).filter(
        n_links > 0
    )


def summarize_links(items: DataFrame, reports: DataFrame) -> DataFrame:
    """Add `n_links` and `component` to distinct items, each representing `copies` duplicates by their smallest `id`.

    Exact duplicates count as linked to each other and to every copy of the item's neighbours.
    """
    reports = materialize(
        reports.groupBy("id", "root").agg(F.sum("n_links").alias("n_links"))
    )
    components = connected_components(reports.select("id", "root"))
    return (
        items.join(
            reports.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
        )
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("n_links", coalesce("n_links", lit(0)) + col("copies") - 1)
        .withColumn("component", coalesce("component", "id"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to its `component`, the smallest node it can reach.

    In each iteration, every node takes its smallest neighbour as its parent. The edge to the parent is redirected
    to the grandparent (path halving), and its other edges are redirected to the parents of their endpoints.
    Iteration stops when every component is a star. The edge count never grows, and each iteration is
    materialized in the shared directory. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    """
    edges = materialize(
        _canonicalize_edges(
            edges, *(edges[name] for name in edges.columns), moved=lit(True)
        )
    )
    while True:
        # Joining to a materialized table lets adaptive query execution split a high-degree node's edges across tasks.
        parents = materialize(edges.groupBy("node").agg(F.min("other").alias("parent")))
        edges_with_parents = edges.join(parents, "node").join(
            parents.toDF("other", "its_parent"), "other", "left"
        )
        is_parent_edge = col("other") == col("parent")
        new_src = when(is_parent_edge, col("node")).otherwise(col("parent"))
        moved = ~is_parent_edge | col("its_parent").isNotNull()
        edges = materialize(
            _canonicalize_edges(
                edges_with_parents, new_src, coalesce("its_parent", "other"), moved
            )
        )
        if edges.where("moved").isEmpty():
            return parents.toDF("node", "component")


def _canonicalize_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    """Deduplicate edges, directing each from its larger endpoint `node` to its smaller endpoint `other`."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("other")
    return edges.where(src != dst).groupBy(*endpoints).agg(F.max(moved).alias("moved"))
