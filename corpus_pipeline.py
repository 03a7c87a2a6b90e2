"""Convert raw documents to training tokens: filter, deduplicate lines and documents, mix sources and tokenize.

Each stage consumes the previous stage's output. Results are written to shared storage and read back,
so losing an executor recomputes at most one stage, and a stage's intermediate data can be deleted as
soon as it finishes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wattlake.llm import bpe, jaccard, line_dedup, mixing, quality
from wattlake.llm.queries import (
    MIX_SCALE,
    MIX_WEIGHTS,
    TOKEN_DIGESTS,
    get_default_tokenizer_path,
    read_training_labels,
)
from wattlake.llm.tables import limit_arrow_batch_size, read_table
from wattlake.session import new_work_path, work_scope, write_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality classifier. Keep all documents if either label class is missing."""
    docs = _select_document_columns(docs)
    return quality.fit_to_labels(
        quality.extract_quality_features(docs), read_training_labels(spark, sf_dir)
    ).keep(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping every document. Null text becomes an empty string."""
    docs = _select_document_columns(docs)
    return _recompute_n_chars(
        line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each cluster of exact and near duplicates. Empty texts form one cluster."""
    docs = _select_document_columns(docs)
    return jaccard.deduplicate_by_cluster(docs, jaccard.cluster_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the default source mix. Each document is sampled 0-2 times; the last per source may be truncated."""
    docs = _select_document_columns(docs)
    return _recompute_n_chars(
        mixing.mix(docs, mixing.cyclic_weights(docs, MIX_WEIGHTS), MIX_SCALE)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as packed token `ids`, with digests of the IDs and the decoded text."""
    encoded = bpe.encode(
        _select_document_columns(docs), get_default_tokenizer_path(), decoded=True
    )
    return encoded.selectExpr("doc_id", "n_tokens", *TOKEN_DIGESTS, "ids")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, write each output table under `root`, and return the last."""
    root = root or new_work_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with work_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{root}/{name}")
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    """Limit the session's Arrow batch size and select only the columns of the `documents` schema."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select("doc_id", "text", "lang", "source", "n_chars")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return _select_document_columns(docs).withColumn(
        "n_chars", length("text").cast("long")
    )
