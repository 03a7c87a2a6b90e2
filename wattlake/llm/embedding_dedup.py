"""Find near-duplicate embeddings using random-hyperplane LSH, exact cosine similarity and connected components.

Each hash table buckets vectors by the signs of their random projections. Vectors are only compared within a
bucket, and each pair is counted in the first table where it collides. Exact duplicates are collapsed first.
To handle skew, oversized buckets are split into blocks, and each pair of blocks is compared as a tile. Pairs within
a core of near-duplicates are skipped, because their exact cosines with its centre prove that they are all linked.

Only a 256-bit sketch of additional projection signs is replicated to every table. The full vector is sent only to
tiles where its sketch is close to another, so shuffle size barely grows with the number of dimensions.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    exists,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from wattlake.llm.arrays import to_padded_matrix, matrix_to_list_array
from wattlake.llm.cores import find_cores, report_core_links
from wattlake.llm.links import TILE_REPORT_SCHEMA, summarize_links, report_tile_links
from wattlake.llm.vectors import clean_embeddings
from wattlake.operators.joins import broadcast_if_small, filter_by_keys
from wattlake.session import materialize

# Comparing a vector with this many others costs about as much as shuffling it into one more hash table.
_VECTORS_PER_BUCKET = 256
_BLOCK_VECTORS = 2 * _VECTORS_PER_BUCKET
_MIN_BITS = 6
_SKETCH_BITS = 256

# Fraction of the false-negative budget allocated to the sketch filter; the hash tables get the rest.
_SKETCH_MISS_RATE = 0.05

_BUCKET_KEY = ("table", "bucket")
_TILE_KEY = (*_BUCKET_KEY, "left_block", "right_block")


@dataclass(frozen=True)
class Hyperplanes:
    """Random hyperplanes for the LSH tables and the sketches. `normals` has shape (dimensions, tables, bits)."""

    normals: np.ndarray
    sketch_normals: np.ndarray
    max_distance: int
    """The maximum Hamming distance between the sketches of a candidate pair."""

    @classmethod
    def choose(
        cls, n_vectors: int, n_dims: int, threshold: float, recall: float, seed: int
    ) -> "Hyperplanes":
        """Sample hyperplanes with enough bits for small buckets and enough tables to reach `recall` at `threshold`."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("The threshold and the recall must be between 0 and 1.")
        n_bits = max(_MIN_BITS, (n_vectors // _VECTORS_PER_BUCKET).bit_length())
        flip_prob = math.acos(threshold) / math.pi
        n_tables = math.ceil(
            math.log((1 - recall) * (1 - _SKETCH_MISS_RATE))
            / math.log1p(-((1 - flip_prob) ** n_bits))
        )
        distance_pmf = np.polynomial.polynomial.polypow(
            [1 - flip_prob, flip_prob], _SKETCH_BITS
        )
        max_distance = (
            np.count_nonzero(
                np.cumsum(distance_pmf[::-1]) > (1 - recall) * _SKETCH_MISS_RATE
            )
            - 1
        )
        sample_normal = np.random.default_rng(seed).standard_normal
        return cls(
            sample_normal((n_dims, n_tables, n_bits)),
            sample_normal((n_dims, _SKETCH_BITS)),
            max_distance,
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sketch, packed into 64-bit integers."""
        return np.packbits(
            vectors @ self.sketch_normals[: vectors.shape[1]] > 0, axis=1
        ).view(np.int64)

    def are_close(
        self, left_sketches: np.ndarray, right_sketches: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix of the sketch pairs whose Hamming distance is at most `max_distance`."""
        word_pairs = zip(
            left_sketches.view(np.uint64).T, right_sketches.view(np.uint64).T
        )
        distances = sum(
            np.bitwise_count(left[:, None] ^ right).astype(np.int16)
            for left, right in word_pairs
        )
        return distances <= self.max_distance

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each hash table."""
        sign_bits = np.tensordot(vectors, self.normals[: vectors.shape[1]], 1) > 0
        return sign_bits @ (1 << np.arange(self.normals.shape[2]))


def find_near_duplicates(
    embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.999, seed: int = 0
) -> DataFrame:
    """Link vectors whose cosine similarity, computed in double precision, is at least `threshold`.

    There are no false positives. A pair exactly at the threshold is found with probability `recall` regardless
    of input size, and more similar pairs with higher probability.

    Returns one row per `vec_id`: `n_links` (the number of directly linked vectors), `component_id` (the smallest
    id in its connected component) and `kept` (whether it has that smallest id).

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Shorter
    vectors are zero-padded. Rows with the same id are deduplicated to the greatest vector, and rows with a null
    id are dropped. Empty input returns an empty DataFrame.
    """
    digest = struct(
        xxhash64("vector").alias("low"), xxhash64(lit(1), "vector").alias("high")
    )
    is_nonzero = exists("vector", lambda value: value != 0)
    hashed = materialize(
        clean_embeddings(embeddings).withColumn("digest", when(is_nonzero, digest))
    )
    distinct = materialize(
        hashed.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    n_vectors, n_dims = distinct.agg(count("*"), F.max(size("vector"))).first()
    planes = Hyperplanes.choose(n_vectors, n_dims or 0, threshold, recall, seed)

    def prefilter_tile(key: tuple, tile: pa.Table) -> pa.Table:
        return _filter_by_sketch(key, tile, planes)

    def verify_tile(key: tuple, tile: pa.Table) -> pa.Table:
        return _verify_pairs(key, tile, planes, threshold)

    signatures = materialize(_compute_signatures(distinct, planes))
    skewed_buckets = materialize(
        _entries(signatures)
        .groupBy(*_BUCKET_KEY)
        .count()
        .where(col("count") > _BLOCK_VECTORS)
    )
    skewed_entries = (
        _entries(signatures)
        .drop("sketch")
        .join(broadcast_if_small(skewed_buckets), list(_BUCKET_KEY))
    )
    cores = find_cores(
        skewed_entries.withColumns(
            {"bucket": xxhash64(*_BUCKET_KEY), "load": lit(1 / _BLOCK_VECTORS)}
        ),
        lambda df: df.join(distinct.drop("digest"), "id"),
        _angles_to_centre,
        math.acos(threshold),
    )
    tiles = _tiles(signatures, skewed_entries, cores)
    candidates = materialize(
        tiles.groupBy(*_TILE_KEY).applyInArrow(
            prefilter_tile, tiles.drop("sketch").schema
        )
    )
    candidate_vectors = filter_by_keys(distinct.drop("digest"), candidates.select("id"))
    reports = (
        candidates.join(candidate_vectors, "id")
        .groupBy(*_TILE_KEY)
        .applyInArrow(verify_tile, TILE_REPORT_SCHEMA)
    )
    summary = summarize_links(
        distinct.drop("vector"), reports.unionByName(report_core_links(cores))
    )
    valid = hashed.join(summary, "digest").selectExpr(
        "vec_id", "n_links", "component AS component_id"
    )
    invalid = hashed.where(col("digest").isNull()).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid.unionByName(invalid).withColumn(
        "kept", col("vec_id") == col("component_id")
    )


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 and scale each by a power of two, which is exact, so that squares cannot overflow."""
    matrix = to_padded_matrix(vectors).astype(np.float64)
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def _angles_to_centre(block: pa.Table, centre: int) -> np.ndarray:
    """Return the angle between each row's vector and the vector at row index `centre`."""
    vectors = _rescale_vectors(block["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    return np.arccos(
        np.clip(vectors @ vectors[centre] / (norms * norms[centre]), -1, 1)
    )


def _compute_signatures(distinct: DataFrame, planes: Hyperplanes) -> DataFrame:
    """Return each vector's `id`, `buckets` (one per hash table) and `sketch`."""

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        fields = (
            matrix_to_list_array(hash_fn(_rescale_vectors(vectors)))
            for hash_fn in (planes.buckets, planes.sketches)
        )
        return pa.StructArray.from_arrays(list(fields), ["buckets", "sketch"])

    signature = arrow_udf(
        hash_vectors, "struct<buckets: array<long>, sketch: array<long>>"
    )("vector").alias("signs")
    return distinct.select("id", signature).select("id", "signs.*")


def _entries(signatures: DataFrame) -> DataFrame:
    """Explode signatures into one row per vector and hash `table`, with the vector's `bucket` in that table."""
    return signatures.select("*", posexplode_outer("buckets").alias(*_BUCKET_KEY)).drop(
        "buckets"
    )


def _tiles(
    signatures: DataFrame, skewed_entries: DataFrame, cores: DataFrame
) -> DataFrame:
    """Replicate each vector's `id`, `core` and `sketch` to every tile it belongs to.

    In an oversized bucket, the largest core gets dedicated blocks with negative ids. These are paired only with
    the remaining blocks, never with each other.
    """
    cores = broadcast_if_small(cores.drop("copies"))
    layouts = broadcast_if_small(
        materialize(_bucket_layouts(skewed_entries.join(cores, "id", "left")))
    )
    in_main_core = col("core") == col("main_core")
    n_blocks = col("blocks")
    id_hash = xxhash64("id")
    block = when(in_main_core, -1 - pmod(id_hash, "core_blocks")).otherwise(
        pmod(id_hash, n_blocks)
    )
    partner_blocks = sequence(
        when(in_main_core, 0).otherwise(-col("core_blocks")), n_blocks - 1
    )
    return (
        _entries(signatures.join(cores, "id", "left"))
        .join(layouts, list(_BUCKET_KEY), "left")
        .fillna({"blocks": 1, "core_blocks": 0})
        .where(n_blocks > 0)
        .select(
            *_BUCKET_KEY,
            "id",
            "core",
            "sketch",
            block.alias("block"),
            explode(partner_blocks).alias("partner"),
        )
        .withColumns(
            {
                "left_block": least("block", "partner"),
                "right_block": greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def _bucket_layouts(entries: DataFrame) -> DataFrame:
    """Return each bucket's largest core (`main_core`) and block counts for it (`core_blocks`) and the rest (`blocks`)."""
    largest_core = F.max(when(col("core").isNotNull(), struct("count", "core")))
    core_sizes = entries.groupBy(*_BUCKET_KEY, "core").count().groupBy(*_BUCKET_KEY)
    return core_sizes.agg(
        F.sum("count").alias("total"), largest_core.alias("main")
    ).selectExpr(
        *_BUCKET_KEY,
        "main.core AS main_core",
        f"ceil(coalesce(main.count, 0) / {_BLOCK_VECTORS}) AS core_blocks",
        f"ceil((total - coalesce(main.count, 0)) / {_BLOCK_VECTORS}) AS blocks",
    )


def _tile_candidate_pairs(
    key: tuple, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a mask of their unique pairs, excluding same-core pairs."""
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block.as_py()) for block in key[2:]
    )
    core = tile["core"].fill_null(0).to_numpy()
    in_core = tile["core"].is_valid().to_numpy()
    same_core = (core[left, None] == core[right]) & in_core[left, None] & in_core[right]
    return left, right, ((left[:, None] < right) | (key[2] != key[3])) & ~same_core


def _filter_by_sketch(key: tuple, tile: pa.Table, planes: Hyperplanes) -> pa.Table:
    """Keep the rows of a tile that have at least one candidate pair within the maximum Hamming distance."""
    left, right, is_candidate = _tile_candidate_pairs(key, tile)
    sketches = to_padded_matrix(tile["sketch"])
    is_close = is_candidate & planes.are_close(sketches[left], sketches[right])
    return tile.drop_columns("sketch").take(
        np.union1d(left[is_close.any(axis=1)], right[is_close.any(axis=0)])
    )


def _verify_pairs(
    key: tuple, tile: pa.Table, planes: Hyperplanes, threshold: float
) -> pa.Table:
    """Report a tile's pairs that meet the cosine threshold, skipping any that collided in an earlier hash table."""
    left, right, is_candidate = _tile_candidate_pairs(key, tile)
    vectors = _rescale_vectors(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    is_similar = is_candidate & (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    if is_similar.any():
        for buckets in planes.buckets(vectors).T[: key[0].as_py()]:
            is_similar &= buckets[left, None] != buckets[right]
    left_matches, right_matches = np.nonzero(is_similar)
    return report_tile_links(tile, left[left_matches], right[right_matches])
