"""Exact top-k inner product search, implemented as a Voronoi-partitioned join.

Queries and candidates are assigned to the cell of their nearest pivot. The cell radii bound every distance,
and therefore every inner product, between two cells. This gives each query cell a lower bound on its k-th
best score. Neighbouring cells are grouped, and a candidate is replicated only to the groups where its score
could reach that bound.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    explode_outer,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from wattlake.llm.arrays import to_list_array, to_padded_matrix
from wattlake.llm.sampling import bounded_sample
from wattlake.llm.vectors import clean_embeddings
from wattlake.session import materialize

MAX_PIVOTS = 1024

# Approximate limit on values in memory, applied separately to query components, candidate components and scores.
_TILE_VALUES = 2**21

# Relative padding added to cell radii, well above any floating-point rounding error.
_FLOAT_TOLERANCE = 1e-9


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize each component x to floor(scale * x) and return `vec_id` and `vector`, materialized for reuse.

    Drops null vectors, vectors with a null or non-finite component, and vectors whose inner products could
    overflow 64 bits. Duplicate ids keep the greatest vector, and rows with a null id are dropped.
    """
    scaled = transform("vector", lambda value: value.cast("double") * scale)
    fits_int64 = (
        aggregate(scaled, lit(0.0), lambda acc, value: acc + (F.abs(value) + 1) ** 2)
        < 9.2e18
    )
    valid_df = clean_embeddings(embeddings).where(fits_int64)
    return materialize(
        valid_df.select(
            "vec_id", transform(scaled, lambda value: F.floor(value)).alias("vector")
        )
    )


def search_top_k(
    queries: DataFrame, candidates: DataFrame, k: int, num_pivots: int | None = None
) -> DataFrame:
    """Return each query's top `k` candidates by inner product: `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs must be outputs of `quantize`, or subsets of one. Candidates with the query's own id are excluded,
    and ties are broken by the smaller id. If there are fewer than `k` candidates, all are returned. Shorter
    vectors are zero-padded. The result is empty if either input is empty.

    The result is exact for any `num_pivots`. Pivots are sampled from the candidates, up to `MAX_PIVOTS`. More
    pivots improve pruning on clustered vectors; without clusters, every group needs every candidate.
    """
    if k < 1:
        raise ValueError(f"At least one neighbour must be asked for, not {k}.")
    schema = "query_id LONG, vec_id LONG, score LONG"
    plan = VoronoiPlan.fit(queries, candidates, k, num_pivots)
    if plan is None:
        tile_top_k = queries.sparkSession.createDataFrame([], schema)
    else:
        query_tiles, candidate_tiles = (
            df.groupBy("group", "slice", "shard")
            for df in plan.tiles(queries, candidates)
        )
        tile_top_k = query_tiles.cogroup(candidate_tiles).applyInArrow(
            lambda left, right: _search_tile_top_k(left, right, k), schema
        )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _Cells:
    """Statistics per Voronoi cell: vector count, maximum distance to the pivot and maximum vector norm."""

    count: np.ndarray
    radius: np.ndarray
    longest: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, pivots: np.ndarray) -> "_Cells":
        stats = np.zeros((3, len(pivots)))
        assignments = df.select(
            _place(pivots, np.arange(len(pivots))).alias("place")
        ).select("place.*")
        for pivot_idx, *row in (
            assignments.groupBy("label")
            .agg(F.count("*"), F.max("distance"), F.max("length"))
            .collect()
        ):
            stats[:, pivot_idx] = row
        count, radius, max_norm = stats
        return cls(count, radius + _FLOAT_TOLERANCE * (radius + max_norm), max_norm)


@dataclass(frozen=True)
class VoronoiPlan:
    """Partitioning plan: the pivots, their query cell statistics (`asking`) and each cell's `group`."""

    pivots: np.ndarray
    asking: _Cells
    group: np.ndarray
    floor: np.ndarray
    """Per cell, a lower bound on the k-th best score of each of its queries."""
    offered: np.ndarray
    """Per group, an upper bound on the number of candidates that can reach the `floor` of any of its cells."""

    @classmethod
    def fit(
        cls,
        queries: DataFrame,
        candidates: DataFrame,
        k: int,
        num_pivots: int | None = None,
    ) -> "VoronoiPlan | None":
        """Compute cell statistics and score bounds, or return None if either input is empty."""
        n_queries, query_dim = queries.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        candidate_dim = candidates.agg(F.max(F.size("vector"))).first()[0]
        if not n_queries or candidate_dim is None:
            return None
        sample = bounded_sample(
            candidates,
            min(num_pivots or 8 * math.isqrt(n_queries), MAX_PIVOTS),
            "vec_id",
        )
        pivots = np.unique(
            to_padded_matrix(
                sample.toArrow()["vector"], max(candidate_dim, query_dim, 1)
            ),
            axis=0,
        ).astype(float)
        query_cells = _Cells.of(queries, pivots)
        candidate_cells = _Cells.of(candidates, pivots)

        # With q = p + a and x = c + b, q.x - p.c = p.b + a.x. Cauchy-Schwarz bounds each term by its product of norms.
        products = pivots @ pivots.T
        norms = np.linalg.norm(pivots, axis=1)
        margin = np.outer(norms, candidate_cells.radius) + np.outer(
            query_cells.radius, candidate_cells.longest
        )
        # Each pivot is itself a candidate, with b = 0. Use k + 1 because one candidate may be the query's own row.
        lower_bounds = np.hstack(
            [products - np.outer(query_cells.radius, norms), products - margin]
        )
        thresholds = _weighted_kth_largest(
            lower_bounds,
            np.concatenate(
                [np.ones(len(pivots)), np.maximum(candidate_cells.count - 1, 0)]
            ),
            k + 1,
        )
        thresholds[query_cells.count == 0] = np.inf

        # Larger groups reduce replication and smaller ones reduce computation; the square root balances the two.
        group = _group_neighbouring_cells(
            pivots, query_cells.count, 8 * math.isqrt(n_queries)
        )
        group_mask = _reduce_cell_mask_by_group(
            (products + margin).T >= thresholds, group
        )
        return cls(
            pivots, query_cells, group, thresholds, candidate_cells.count @ group_mask
        )

    def destinations(self) -> Column:
        """Return the groups in which a candidate's `vector` could be in some query's top k."""

        def find_target_groups(vectors: pa.Array) -> pa.Array:
            matrix = to_padded_matrix(vectors, self.pivots.shape[1]).astype(float)
            upper_bounds = matrix @ self.pivots.T + np.outer(
                np.linalg.norm(matrix, axis=1), self.asking.radius
            )
            group_mask = _reduce_cell_mask_by_group(
                upper_bounds >= self.floor, self.group
            )
            return to_list_array(np.nonzero(group_mask)[1], group_mask.sum(axis=1))

        return arrow_udf(find_target_groups, "array<long>")("vector")

    def tiles(
        self, queries: DataFrame, candidates: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Assign both inputs to size-limited tiles, keyed by `group`, query `slice` and candidate `shard`."""
        rows_per_tile = max(_TILE_VALUES // self.pivots.shape[1], 1)
        counts = np.bincount(self.group, self.asking.count), self.offered
        slices, shards = (
            count.astype(np.int64) // rows_per_tile + 1 for count in counts
        )
        split_counts = pa.table(
            {"group": np.arange(len(slices)), "slice": slices, "shard": shards}
        )
        split_counts = broadcast(queries.sparkSession.createDataFrame(split_counts))

        def assign_tiles(
            df: DataFrame, group: Column, hash_col: str, replicate_col: str
        ) -> DataFrame:
            return (
                df.select(
                    col("vec_id").alias("id"),
                    col("vector").alias("values"),
                    group.alias("group"),
                )
                .join(split_counts, "group", "left")
                .withColumn(hash_col, pmod(xxhash64("id"), col(hash_col)))
                .withColumn(
                    replicate_col,
                    explode_outer(sequence(lit(0), col(replicate_col) - 1)),
                )
            )

        return (
            assign_tiles(
                queries, _place(self.pivots, self.group)["label"], "slice", "shard"
            ),
            assign_tiles(candidates, explode(self.destinations()), "shard", "slice"),
        )


def _place(pivots: np.ndarray, labels: np.ndarray) -> Column:
    """Return a struct per `vector`: its nearest pivot's `label`, the `distance` to it and its own norm (`length`)."""

    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        matrix = to_padded_matrix(vectors, pivots.shape[1]).astype(float)
        pivot_idx = np.argmax(matrix @ pivots.T - (pivots**2).sum(axis=1) / 2, axis=1)
        fields = (
            labels[pivot_idx],
            np.linalg.norm(matrix - pivots[pivot_idx], axis=1),
            np.linalg.norm(matrix, axis=1),
        )
        return pa.StructArray.from_arrays(fields, ["label", "distance", "length"])

    return arrow_udf(
        find_nearest_pivot, "struct<label: long, distance: double, length: double>"
    )("vector")


def _group_neighbouring_cells(
    pivots: np.ndarray, queries: np.ndarray, size: int
) -> np.ndarray:
    """Assign cells to groups of about `size` queries along a greedy nearest-neighbour traversal of the pivots."""
    squared_norms = (pivots**2).sum(axis=1)
    distances = squared_norms[:, None] + squared_norms - 2 * pivots @ pivots.T
    group = np.zeros(len(pivots), int)
    unvisited = queries > 0
    cell = 0
    assigned_queries = 0
    while unvisited.any():
        cell = np.argmin(np.where(unvisited, distances[cell], np.inf))
        group[cell], unvisited[cell] = assigned_queries // size, False
        assigned_queries += queries[cell]
    return np.unique(group, return_inverse=True)[1]


def _reduce_cell_mask_by_group(cell_mask: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Reduce a mask from one column per cell to one column per group with a logical OR."""
    return (
        cell_mask.astype(np.float32) @ np.eye(group.max() + 1, dtype=np.float32)[group]
        > 0
    )


def _weighted_kth_largest(
    values: np.ndarray, counts: np.ndarray, rank: int
) -> np.ndarray:
    """Return each row's `rank`-th largest value, counting columns `counts` times, or -inf if there are too few."""
    order = np.argsort(-values, axis=1)
    rank_reached = np.cumsum(counts[order], axis=1) >= rank
    return np.where(
        rank_reached, np.take_along_axis(values, order, axis=1), -np.inf
    ).max(axis=1)


def _search_tile_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top `k` candidates for each query within one tile."""
    results = [np.zeros((3, 0), np.int64)]
    if queries.num_rows and candidates.num_rows:
        candidates = candidates.sort_by("id")
        query_ids = queries["id"].to_numpy()
        candidate_ids = candidates["id"].to_numpy()
        candidate_matrix = to_padded_matrix(candidates["values"])
        query_matrix = to_padded_matrix(queries["values"], candidate_matrix.shape[1])[
            :, : candidate_matrix.shape[1]
        ]
        # Multiplication is much faster with doubles, and exact as long as no sum can exceed 2**53.
        if (
            float(np.abs(query_matrix).sum(axis=1).max())
            * np.abs(candidate_matrix).max(initial=0)
            < 2**53
        ):
            query_matrix = query_matrix.astype(float)
            candidate_matrix = candidate_matrix.astype(float)
        batch_size = max(_TILE_VALUES // len(candidate_ids), 1)
        for start in range(0, len(query_matrix), batch_size):
            scores = (
                query_matrix[start : start + batch_size] @ candidate_matrix.T
            ).astype(np.int64)
            row, column = _top_k_indices(
                scores, query_ids[start : start + batch_size, None] != candidate_ids, k
            )
            results.append(
                np.stack(
                    [query_ids[start + row], candidate_ids[column], scores[row, column]]
                )
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _top_k_indices(
    scores: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's `k` highest allowed scores, breaking ties by the lowest column index."""
    scores = np.where(allowed, scores, np.iinfo(np.int64).min)
    kth_idx = max(scores.shape[1] - k, 0)
    kth_score = np.partition(scores, kth_idx, axis=1)[:, kth_idx, None]
    above = scores > kth_score
    tied = scores == kth_score
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(
        allowed
        & (above | tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= remaining_slots))
    )
