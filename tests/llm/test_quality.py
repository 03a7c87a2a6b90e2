"""Tests for the quality classifier on held-out documents."""

import zlib

import pytest

from tests.llm.corpus import documents, labels, edge_case_documents, prose, words
from tests.rows import make_dataframe, collect_sorted
from wattlake.llm import queries
from wattlake.llm.quality import (
    fit_to_labels,
    fit_to_preferences,
    extract_quality_features,
)


def low_quality_text(seed: int) -> str:
    """Generate deliberately noisy or repetitive text."""
    tokens = words(seed, 60 + seed % 90)
    return (
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(tokens[:3] * 40),
        "### ".join(tokens),
    )[seed // 5 % 4]


ROWS = [
    (
        doc_id,
        prose(doc_id, 60 + doc_id % 90) if doc_id % 5 else low_quality_text(doc_id),
    )
    for doc_id in range(400)
]


@pytest.fixture(scope="module")
def measured(spark):
    return extract_quality_features(documents(spark, ROWS))


def test_rejects_unlabelled_low_quality_docs_and_scores_edge_cases(spark, measured):
    label_rows = [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(200)] + [
        (1, 1),
        (None, 0),
        (300, None),
        (9999, 0),
    ]
    classifier = fit_to_labels(measured, labels(spark, label_rows, "quality"))
    held_out_rows = collect_sorted(
        classifier.classify(measured).where("doc_id >= 200"), "doc_id", "predicted"
    )
    assert (
        sum(predicted != (doc_id % 5 > 0) for doc_id, predicted in held_out_rows) <= 1
    )

    docs = documents(spark, ROWS[:10] + edge_case_documents(1000))
    scored = collect_sorted(
        classifier.classify(extract_quality_features(docs)),
        "doc_id",
        "score",
        "predicted",
    )
    assert len(scored) == docs.count()
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scored
    )
    assert len({score for doc_id, score, _ in scored if doc_id in (1000, 1001)}) == 1
    filtered_df = classifier.keep(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, _, predicted in scored if predicted
    ]


def test_pairwise_preferences_rank_documents_with_quantile_threshold(spark, measured):
    pairs = [
        (doc_id + offset, doc_id) for doc_id in range(0, 200, 5) for offset in (1, 2)
    ] + [(None, 1), (9999, 1)]
    classifier = fit_to_preferences(
        measured,
        make_dataframe(spark, "better BIGINT, worse BIGINT", pairs),
        reject_share=0.5,
    )
    rejected_ids = {
        doc_id
        for (doc_id,) in collect_sorted(
            classifier.classify(measured).where("predicted = 0"), "doc_id"
        )
    }
    assert len(rejected_ids) == 200 and rejected_ids > set(range(0, 400, 5))


@pytest.mark.parametrize("known", [[], [(1, 1), (2, 1)], [(5, 0)]])
def test_all_documents_pass_with_equal_scores_when_a_class_is_missing(
    spark, measured, known
):
    scored_df = fit_to_labels(measured, labels(spark, known, "quality")).classify(
        measured
    )
    assert set(collect_sorted(scored_df, "score", "predicted")) == {(0.7, 1)}


def test_quality_scores_are_accurate_without_leaking_held_out_labels(
    spark, sample_data, tmp_path
):
    folder = sample_data / "sf0.01"
    labels_df = spark.read.parquet(f"{folder}/labels.parquet")
    scored = collect_sorted(queries.quality_scores(spark, str(folder)))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in scored
    )
    labels_by_id = dict(collect_sorted(labels_df, "doc_id", "quality"))
    is_correct = [
        row[3] == labels_by_id[row[0]]
        for row in scored
        if row[1] and row[0] in labels_by_id
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0

    (tmp_path / "documents.parquet").symlink_to(folder / "documents.parquet")
    flipped_df = labels_df.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert collect_sorted(queries.quality_scores(spark, str(tmp_path))) == scored
