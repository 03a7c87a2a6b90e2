"""Predefined corpus queries, each applying one operator to the full tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from wattlake.llm import (
    bpe,
    embedding_dedup,
    jaccard,
    language_model,
    line_dedup,
    mixing,
    pii,
    quality,
    search,
    toxicity,
)
from wattlake.llm.pii_examples import generate_weak_examples
from wattlake.llm.pii_patterns import PATTERN_KINDS
from wattlake.llm.sampling import is_held_out
from wattlake.llm.tables import read_table

# Default mix: source weights cycle through 3, 1 and 2, with a total word budget of 1.5 times the corpus size.
MIX_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5

TOKEN_DIGESTS = ("sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256")


def read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the training labels, excluding the 25% of documents held out for evaluation."""
    return read_table(spark, sf_dir, "labels").where(~is_held_out())


def get_default_tokenizer_path() -> str:
    """Return the path of the word-level BPE file in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document counts and a digest of PII pattern matches, plus all spans, including the model's."""
    docs = read_table(spark, sf_dir, "documents")
    serialize_spans_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    spans_df = (
        pii.Tagger.fit(generate_weak_examples(docs))
        .find(docs)
        .selectExpr("*", "filter(spans, s -> s.by_pattern) AS base")
    )
    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({serialize_spans_sql.format('base')}, 256) AS base_sha256",
        f"{serialize_spans_sql.format('spans')} AS spans",
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return per-document line counts and a digest of the remaining text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    deduplicated_df = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs)
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out of training."""
    features_df = quality.extract_quality_features(
        read_table(spark, sf_dir, "documents")
    )
    scored_df = quality.fit_to_labels(
        features_df, read_training_labels(spark, sf_dir)
    ).classify(features_df)
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "merit"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation in the default mix, along with its source's size and target."""
    docs = read_table(spark, sf_dir, "documents")
    allocation = mixing.allocate_word_budget(
        docs, mixing.cyclic_weights(docs, MIX_WEIGHTS), MIX_SCALE
    )
    return allocation.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's insult, contempt, veiled abuse and overall toxicity probabilities and predicted label."""
    docs = read_table(spark, sf_dir, "documents")
    examples = toxicity.sample_labelled_docs(
        docs, read_training_labels(spark, sf_dir), ["toxic"]
    )
    classifier_chain = toxicity.fit_chain(
        toxicity.derive_category_labels(examples, "toxic"),
        [*toxicity.SEED_WORDS, "veiled", "toxic"],
    )
    prediction_cols = {
        "predicted": (col("p_toxic") >= 0.5).cast("int"),
        "held_out": is_held_out(),
    }
    return classifier_chain.predict(docs).withColumns(prediction_cols)


def duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (cosine similarity >= 0.9), connected component and keep flag."""
    return embedding_dedup.find_near_duplicates(read_table(spark, sf_dir, "embeddings"))


def pseudo_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudo-log-likelihood and perplexity under a model trained on the full corpus."""
    docs = read_table(spark, sf_dir, "documents")
    return language_model.train(docs).score(docs)


def best_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five other vectors by 8-bit quantized inner product for each vector whose id is divisible by 50."""
    vectors = search.quantize(read_table(spark, sf_dir, "embeddings"), scale=256)
    return search.search_top_k(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard similarity >= 0.8 on five-word shingles)."""
    return jaccard.cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded_df = bpe.encode(
        read_table(spark, sf_dir, "documents"),
        tokenizer_file or get_default_tokenizer_path(),
        decoded=True,
    )
    return encoded_df.selectExpr("doc_id", "n_tokens", *TOKEN_DIGESTS)
