"""Jaccard similarity join on word n-gram sets, using MinHash LSH banding and exact verification.

Exact duplicates are collapsed first. Band hashes are shuffled for all texts, but the text itself is shuffled
only for candidates that share a bucket. Each candidate is assigned to one block based on its largest bucket,
and two blocks are compared as a tile if they share a bucket. Each pair is therefore verified once, however
many bands it shares, and a large near-duplicate group is spread across tiles of bounded size. Blocks in such a
group's core are never compared with each other: their full n-gram sets are close enough to the core's centre
that every pair is guaranteed to link.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    md5,
    octet_length,
    pmod,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from wattlake.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    matrix_to_list_array,
    mix64,
)
from wattlake.llm.cores import find_cores, report_core_links
from wattlake.llm.links import TILE_REPORT_SCHEMA, summarize_links, report_tile_links
from wattlake.llm.words import Words, count_values_per_text, make_text_udf
from wattlake.operators.joins import broadcast_if_small
from wattlake.session import materialize

_BLOCK_TEXTS = 256
_BLOCK_BYTES = 2**21
_NGRAM_BATCH_SIZE = 4096

_TILE_KEY = ("left_block", "right_block")


def choose_banding(
    threshold: float, recall: float, max_hashes: int = 192
) -> tuple[int, int]:
    """Return (bands, rows per band) such that a pair at the threshold shares a bucket with probability `recall`.

    More rows per band mean fewer false positives, so this uses as many as `max_hashes` allows, and at least one.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
        )

    def required_bands(rows: int) -> int:
        return (
            1
            if threshold == 1
            else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
        )

    rows = 1
    while required_bands(rows + 1) * (rows + 1) <= max_hashes:
        rows += 1
    return required_bands(rows), rows


def cluster_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9999
) -> DataFrame:
    """Cluster documents by linking pairs whose n-gram sets have a Jaccard similarity of at least `threshold`.

    Text is lowercased and split on ASCII whitespace. Pairs below the threshold are never linked. A pair exactly
    at the threshold is found with probability `recall`, and more similar pairs with higher probability.

    Returns one row per `doc_id`: `class_id` (the smallest id in its connected component), `n_links` (the number
    of other documents linked directly) and `kept` (whether it has the smallest id in its cluster).

    A text with fewer than `n` words is a single n-gram, so null, empty and blank texts are duplicates of each
    other. Rows that share an id count as one document, using the text with the greatest digest. Rows with a null
    id are ignored. Texts are never truncated, and empty input produces empty output.
    """
    bands, rows = choose_banding(threshold, recall)
    buckets_udf = make_text_udf(
        lambda texts: _band_hashes(texts, n, bands, rows), "array<long>"
    )
    docs = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), _text_digest().alias("digest"), "text"
    )
    n_bytes = coalesce(octet_length("text"), lit(0))
    signatures = materialize(
        docs.select(
            "doc_id",
            "digest",
            n_bytes.alias("bytes"),
            buckets_udf("text").alias("buckets"),
        )
    )
    doc_digests = materialize(
        signatures.groupBy("doc_id").agg(F.max("digest").alias("digest"))
    )
    distinct_texts = materialize(
        doc_digests.groupBy("digest")
        .agg(F.min("doc_id").alias("id"), count("*").alias("copies"))
        .join(signatures.drop("doc_id").dropDuplicates(["digest"]), "digest")
    )

    def verify_tile(blocks: tuple, tile: pa.Table) -> pa.Table:
        return _verify(blocks, tile, n, threshold)

    def compute_distances(block: pa.Table, centre: int) -> np.ndarray:
        return (
            1
            - _jaccard_similarities(
                block, np.array([centre]), np.arange(len(block)), n
            )[0]
        )

    candidates = _find_candidates(distinct_texts)
    skewed_entries = candidates.select("id", "load", inline("crowded"))
    core_candidates = candidates.where(size("crowded") > 0).select(
        "id", "digest", "copies"
    )
    cores = find_cores(
        skewed_entries,
        lambda items: items.join(_with_texts(docs, core_candidates), "id"),
        compute_distances,
        1 - threshold,
    )
    # Tiles range from two texts to hundreds. Range partitioning splits by row count, so it balances tasks better than hashing.
    tiles = _tiles(
        docs, _with_partner_blocks(_assign_blocks(candidates, cores))
    ).repartitionByRange(*_TILE_KEY)
    reports = (
        tiles.groupBy(*_TILE_KEY)
        .applyInArrow(verify_tile, TILE_REPORT_SCHEMA)
        .unionByName(report_core_links(cores))
    )
    return doc_digests.join(
        summarize_links(distinct_texts.select("id", "digest", "copies"), reports),
        "digest",
    ).selectExpr(
        "doc_id", "component AS class_id", "n_links", "doc_id = component AS kept"
    )


def deduplicate_by_cluster(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return one full row per document kept by `cluster_near_duplicates`. Rows with a null id are preserved."""
    dropped_ids = clusters.where(~col("kept")).select(
        "doc_id", lit(True).alias("dropped")
    )
    duplicate_ids = (
        docs.groupBy("doc_id")
        .count()
        .where("count > 1")
        .select("doc_id", lit(False).alias("dropped"))
    )
    flagged_ids = materialize(
        dropped_ids.unionByName(duplicate_ids)
        .groupBy("doc_id")
        .agg(F.max("dropped").alias("dropped"))
    )
    deduplicated_docs = (
        docs.join(
            broadcast_if_small(flagged_ids.where("NOT dropped")), "doc_id", "left_semi"
        )
        .groupBy("doc_id")
        .agg(max_by(struct("*"), _text_digest()).alias("doc"))
        .select("doc.*")
    )
    unflagged_docs = docs.join(
        broadcast_if_small(flagged_ids),
        docs["doc_id"] == flagged_ids["doc_id"],
        "left_anti",
    )
    return unflagged_docs.unionByName(deduplicated_docs)


def _text_digest() -> Column:
    return unhex(md5(coalesce("text", lit(""))))


def _band_hashes(texts: pa.StringArray, n: int, bands: int, rows: int) -> pa.ListArray:
    """For each text and band, hash the band number with the band's MinHash values over all the text's n-grams."""
    ngrams, ngram_counts = Words.of(texts).ngrams(n)
    values = ngrams.astype(np.uint32)
    starts = sizes_to_offsets(ngram_counts)[:-1]
    # Multiplying by an odd factor permutes the 32-bit integers.
    factors = (
        mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    minhashes = np.column_stack(
        [np.minimum.reduceat(values * factor, starts) for factor in factors]
    )
    hashes = mix64(np.arange(1, bands + 1, dtype=np.uint64))
    for row in range(rows):
        hashes = mix64(hashes + minhashes[:, row::rows])
    return matrix_to_list_array(hashes.view(np.int64))


def _find_candidates(distinct_texts: DataFrame) -> DataFrame:
    """Return texts that share a bucket, with their shared (`buckets`), skewed (`crowded`) and largest (`home`) buckets.

    `load` is the fraction of a block's capacity that a text uses.
    """
    bucket_entries = distinct_texts.select("id", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        bucket_entries.groupBy("bucket").count().where("count > 1")
    )
    count_and_bucket = struct("count", "bucket")
    return materialize(
        bucket_entries.join(shared_buckets.hint("shuffle_hash"), "bucket")
        .groupBy("id")
        .agg(
            collect_list("bucket").alias("buckets"),
            collect_list(when(col("count") > _BLOCK_TEXTS, count_and_bucket)).alias(
                "crowded"
            ),
            F.max(count_and_bucket)["bucket"].alias("home"),
        )
        .join(distinct_texts.drop("buckets"), "id")
        .withColumn(
            "load", greatest(lit(1 / _BLOCK_TEXTS), col("bytes") / _BLOCK_BYTES)
        )
    )


def _assign_blocks(candidates: DataFrame, cores: DataFrame) -> DataFrame:
    """Add each candidate's `core`, if any, and assign a `block` by core, falling back to its `home` bucket."""
    group_key = xxhash64(col("core").isNull(), coalesce("core", "home"))
    keyed = candidates.join(
        broadcast_if_small(cores.drop("copies")), "id", "left"
    ).withColumn("home", group_key)
    large_groups = materialize(
        keyed.groupBy("home")
        .agg(ceil(F.sum("load")).alias("blocks"))
        .where("blocks > 1")
    )
    block_id = xxhash64("home", pmod(xxhash64("id"), coalesce("blocks", lit(1))))
    with_block_counts = keyed.join(broadcast_if_small(large_groups), "home", "left")
    return with_block_counts.select(
        "id", "digest", "copies", "buckets", "core", block_id.alias("block")
    )


def _with_partner_blocks(assignments: DataFrame) -> DataFrame:
    """Add `partners` to each text: the blocks that share a bucket with it, excluding those in its own core."""
    bucket_blocks = materialize(
        assignments.select(
            explode("buckets").alias("bucket"), "core", "block"
        ).distinct()
    )
    # A core's blocks share one join key until same-core matches are filtered out, so their pairs are never generated.
    bucket_blocks = bucket_blocks.withColumn("party", coalesce("core", "block"))
    block_pairs = (
        bucket_blocks.drop("party")
        .join(materialize(bucket_blocks.select("bucket", "party").distinct()), "bucket")
        .where(~col("core").eqNullSafe(col("party")))
        .join(
            bucket_blocks.select("bucket", "party", col("block").alias("partner")),
            ["bucket", "party"],
        )
        .groupBy("block", "partner")
        .agg(collect_list("bucket").alias("common"))
    )
    # Also grouping by block would tie the join to its partitioning, forcing a block with many partners into one task.
    passthrough_cols = (
        first(name).alias(name) for name in ("digest", "copies", "block")
    )
    return materialize(
        assignments.join(block_pairs, "block")
        .where(arrays_overlap("buckets", "common"))
        .groupBy("id")
        .agg(*passthrough_cols, collect_list("partner").alias("partners"))
    )


def _with_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join each candidate to its text on `id` and `digest`."""
    candidate_docs = docs.withColumnRenamed("doc_id", "id").join(
        broadcast_if_small(candidates.select("id")), "id", "left_semi"
    )
    return candidate_docs.dropDuplicates(["id", "digest"]).join(
        candidates, ["id", "digest"]
    )


def _tiles(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Explode each candidate, with its text, into one row per tile it belongs to."""
    return (
        _with_texts(docs, candidates)
        .select("id", "copies", "text", "block", explode("partners").alias("partner"))
        .withColumns(
            {
                "left_block": least("block", "partner"),
                "right_block": greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def _verify(blocks: tuple, tile: pa.Table, n: int, threshold: float) -> pa.Table:
    """Report pairs whose exact Jaccard similarity meets the threshold, across a tile's two blocks or within a single block."""
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block.as_py()) for block in blocks
    )
    is_similar = _jaccard_similarities(tile, left, right, n) >= threshold
    left_matches, right_matches = np.nonzero(
        np.triu(is_similar, 1) if blocks[0] == blocks[1] else is_similar
    )
    return report_tile_links(tile, left[left_matches], right[right_matches])


def _jaccard_similarities(
    rows: pa.Table, left: np.ndarray, right: np.ndarray, n: int
) -> np.ndarray:
    """Compute the exact n-gram Jaccard similarity of each left/right row pair. Values for self-pairs are not valid."""
    ngrams, counts = Words.of(
        rows["text"].combine_chunks().cast(pa.string()).fill_null("")
    ).ngrams(n)
    text_indices, ngram_ids, _ = count_values_per_text(
        parent_indices(counts), pd.factorize(ngrams)[0]
    )
    set_sizes = np.bincount(text_indices)
    intersections = _intersection_sizes(text_indices, ngram_ids, left, right)
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)


def _intersection_sizes(
    text: np.ndarray, ngram_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the n-grams shared by each left/right pair of different texts, using binary matrix products."""
    is_shared = np.bincount(ngram_ids) > 1
    row_indices = text[is_shared[ngram_ids]]
    col_indices = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, is_shared.sum(), _NGRAM_BATCH_SIZE):
        incidence = np.zeros(
            (text[-1] + 1, min(is_shared.sum() - start, _NGRAM_BATCH_SIZE)), np.float32
        )
        in_batch = (col_indices >= start) & (col_indices < start + _NGRAM_BATCH_SIZE)
        incidence[row_indices[in_batch], col_indices[in_batch] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
