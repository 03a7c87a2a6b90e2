"""Deterministic sampling: bounded samples for training and holdout folds for evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, shiftrightunsigned, xxhash64


def bounded_sample(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Return up to `limit` rows with the smallest hashes of `key_cols`, sorted by hash.

    A prefilter limits the sort to about twice that many rows, regardless of the partition count.
    """
    normalized_hash = (
        shiftrightunsigned(xxhash64(lit("sample"), *key_cols), 11) / 2.0**53
    )
    sample_fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.where(normalized_hash < sample_fraction)
        .orderBy(normalized_hash, *df.columns)
        .limit(limit)
    )


def is_held_out(
    id_col: str = "doc_id", n_folds: int = 4, holdout_fold: int = 2
) -> Column:
    """Return whether a document is in the fold held out for evaluation. Null ids are never held out."""
    return (crc32(col(id_col).cast("string")) % n_folds).eqNullSafe(holdout_fold)
