"""Tests for the toxicity classifier chain on held-out documents. The abusive texts are synthetic."""

import numpy as np

from tests.llm.corpus import documents, labels, edge_case_documents, prose
from tests.rows import collect_sorted
from wattlake.llm import queries, toxicity
from wattlake.llm.toxicity import (
    fit_chain,
    sample_labelled_docs,
    derive_category_labels,
)

CATEGORIES = ["rude", "threat", "toxic"]


def truth(doc_id: int) -> tuple[int, int, int]:
    rude = int(doc_id % 7 == 0)
    threat = int(doc_id % 11 == 0)
    return rude, threat, rude | threat


def text(doc_id: int) -> str:
    rude, threat, _ = truth(doc_id)
    return (
        prose(doc_id, 40 + doc_id % 100)
        + " You GRUMBLEWIT, you snarf!" * rude
        + " I will zorch, zorch." * threat
    )


def test_chain_learns_each_category_using_earlier_predictions(spark):
    docs = documents(
        spark,
        [(doc_id, text(doc_id)) for doc_id in range(900)] + edge_case_documents(1000),
    )
    label_rows = [(doc_id, *truth(doc_id)) for doc_id in range(600)]
    label_rows += [
        label_rows[7],
        (None, 1, 1, 1),
        (1000, 0, None, 0),
        (1001, None, None, None),
        (9999, 1, 1, 1),
    ]
    chain = fit_chain(
        sample_labelled_docs(docs, labels(spark, label_rows, *CATEGORIES), CATEGORIES),
        CATEGORIES,
    )
    assert [len(link.chain_weights) for link in chain.links.values()] == [1, 2, 3]
    assert (chain.links["toxic"].chain_weights[1:] > 0).all()

    predictions = collect_sorted(chain.predict(docs))
    assert len(predictions) == docs.count()
    for doc_id, *probabilities in predictions:
        assert tuple(round(value) for value in probabilities) == (
            truth(doc_id) if doc_id in range(900) else (0, 0, 0)
        )


def test_out_of_fold_predictions_do_not_leak_labels():
    # Only the 30 positive documents contain the word. The first split puts them all in one fold.
    targets = (np.arange(200) < 30).astype(int)
    bags = toxicity._Bags(200, 1, np.arange(30), np.zeros(30, int), np.ones(30))
    intercept = np.ones((200, 1))
    assert (
        toxicity._predict_out_of_fold(
            bags, intercept, targets, fold=np.arange(200) // 100
        )[:30].max()
        < 0.01
    )
    assert (
        toxicity._predict_out_of_fold(
            bags, intercept, targets, fold=np.arange(200) % 2
        )[:30].min()
        > 0.8
    )


def test_derives_category_labels_from_seed_words(spark):
    rows = [
        (1, "What an IDIOT."),
        (2, "idiot, trash"),
        (3, "idiotic"),
        (4, "trash day"),
        (5, None),
    ]
    labels_df = labels(spark, [(1, 1), (2, 1), (3, 1), (4, 0), (5, 1)], "toxic")
    examples = derive_category_labels(
        sample_labelled_docs(documents(spark, rows), labels_df, ["toxic"]), "toxic"
    )
    assert collect_sorted(examples, "doc_id", "insult", "contempt", "veiled") == [
        (1, 1, 0, 0),
        (2, 1, 1, 0),
        (3, 0, 0, 1),
        (4, 0, 0, 0),
        (5, 0, 0, 1),
    ]


def test_sampling_caps_size_and_reserves_quota_for_toxic_rows(spark):
    docs = documents(spark, [(doc_id, "a") for doc_id in range(500)])
    labels_df = labels(
        spark, [(doc_id, int(doc_id < 15)) for doc_id in range(500)], "toxic"
    )
    assert collect_sorted(
        sample_labelled_docs(docs, labels_df, ["toxic"], 30).groupBy("toxic").count()
    ) == [(0, 20), (1, 10)]


def test_predicts_non_toxic_without_labels_and_handles_empty_input(spark):
    docs = documents(spark, [(1, "a text")])
    chain = fit_chain(
        sample_labelled_docs(docs, labels(spark, [], *CATEGORIES), CATEGORIES),
        CATEGORIES,
    )
    assert max(collect_sorted(chain.predict(docs))[0][1:]) < 1e-9
    assert collect_sorted(chain.predict(documents(spark, []))) == []


def test_toxicity_scores_are_accurate_on_held_out_labels(spark, sample_data):
    folder = sample_data / "sf0.1"
    scored_df = queries.toxicity_scores(spark, str(folder)).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    positive_rates = dict(
        collect_sorted(scored_df.where("held_out").groupBy("toxic").avg("predicted"))
    )
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.85
