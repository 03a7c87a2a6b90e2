"""Test PII patterns against reference regexes, and the CRF against exact enumeration and held-out text.

All names, numbers, addresses and credentials here are synthetic test data.
"""

import hashlib
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, edge_case_documents, prose
from tests.rows import collect_sorted
from wattlake.llm import queries
from wattlake.llm.crf import SkipChainCrf, TokenGraph
from wattlake.llm.pii import Tagger
from wattlake.llm.pii_examples import generate_weak_examples
from wattlake.llm.pii_patterns import PATTERN_KINDS, pattern_spans

TEXT_FRAGMENTS = [
    *"@.-+() 01a_é\n",
    "255",
    "256",
    "0001",
    "a@b.c",
    "1.2.3",
    "4111111111111111",
    "4111 1111 ",
    "+49 (30) 1234",
]


def brute_force_pii_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [(doc_id, prose(doc_id)) for doc_id in range(300)] + edge_case_documents(1000),
    )


@pytest.fixture(scope="module")
def tagger(corpus):
    return Tagger.fit(generate_weak_examples(corpus))


def extract_mentions(tagger: Tagger, *texts: str) -> list[list[tuple]]:
    spans_per_text = tagger.spans(pa.array(texts)).to_pylist()
    return [
        [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
        for text, spans in zip(texts, spans_per_text)
    ]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
@settings(max_examples=1500, deadline=None, database=None)
def test_linear_time_search_matches_reference_regexes(text):
    assert pattern_spans(text) == brute_force_pii_spans(text)


def test_long_near_matches_avoid_catastrophic_backtracking():
    assert (
        pattern_spans(
            "a" * 500_000 + "@ " + "1" * 500_000 + ".1.1.1 +1" + "(" * 500_000
        )
        == []
    )


def test_beliefs_match_exact_marginals_on_acyclic_graph():
    # Two chains of two tokens, connected by a skip edge from token 1 to token 2.
    graph = TokenGraph(
        np.arange(4)[None],
        breaks=np.array([1]),
        twins=np.array([1, 2]),
        groups=np.zeros(2, int),
    )
    crf = SkipChainCrf(
        np.random.default_rng(5).uniform(0, 2, (3 + 3 + 4, 3)).astype(np.float32)
    )
    chain, skip, unary = crf.tables
    exact = np.zeros((3, 4))
    for a, b, c, d in product(range(3), repeat=4):
        score = (
            unary[range(4), [a, b, c, d]].sum() + chain[a, b] + skip[b, c] + chain[c, d]
        )
        exact[[a, b, c, d], range(4)] += np.exp(score)
    assert crf.marginals(graph) == pytest.approx(exact / exact.sum(axis=0), abs=1e-5)


def test_belief_propagation_converges_on_long_chain():
    # Only the first token has evidence; each later token repeats the previous label with odds of e ** 3 to 1.
    empty = np.zeros(0, int)
    graph = TokenGraph(
        np.minimum(np.arange(30), 1)[None], breaks=empty, twins=empty, groups=empty
    )
    crf = SkipChainCrf(
        np.array([[3, 0], [0, 3], [0, 0], [0, 0], [0, 20], [0, 0]], np.float32)
    )
    assert crf.marginals(graph)[1] == pytest.approx(
        (1 + np.tanh(1.5) ** np.arange(30)) / 2, abs=1e-4
    )


def test_skip_edges_propagate_name_labels_only_within_document(tagger):
    filler = prose(7, 3000)
    cued_text = f"We met Mr. Tamura at noon. {filler} Later, Tamura left for Lisbon. {filler} So TAMURA said."
    uncued_text = f"Later, Tamura left for Lisbon. {filler} So TAMURA said."
    assert extract_mentions(tagger, cued_text, uncued_text) == [
        [("name", "Tamura"), ("name", "Tamura"), ("name", "TAMURA")],
        [],
    ]

    linear_chain_crf = SkipChainCrf(tagger.crf.weights.copy())
    linear_chain_crf.tables[1][:] = 0
    assert extract_mentions(replace(tagger, crf=linear_chain_crf), cued_text) == [
        [("name", "Tamura")]
    ]


@pytest.mark.parametrize(
    "before, after", [(0, 40), (0, 400), (400, 0), (10_000, 10_000)]
)
def test_single_context_cue_tags_all_repeated_mentions(tagger, before, after):
    uncued_text = "Later, Tamura left for the coast. "
    cued_text = (
        f"{uncued_text * before}We met Mr. Tamura at noon. {uncued_text * after}"
    )
    with_cue, without_cue = extract_mentions(
        tagger, cued_text, uncued_text * (before + after)
    )
    assert len(with_cue) == before + 1 + after and set(with_cue) == {("name", "Tamura")}
    assert without_cue == []


def test_repeated_mentions_next_to_other_pii_do_not_override_context_cue(tagger):
    text = "We met Mr. Tamura at noon. " + "ask Tamura a@b.org now. " * 200
    assert extract_mentions(tagger, text) == [
        [("email", "a@b.org")] * 200 + [("name", "Tamura")] * 201
    ]


def test_crf_detects_pii_missed_by_patterns(tagger):
    text = "😀 é call (415) 555-0132, or write to a@b.org from 10.0.0.1"
    text += ' with “token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"”'
    assert extract_mentions(
        tagger,
        text,
        "my name is Ada Quill, and in 1984 version 2.0 of it made Quill rich",
    ) == [
        [
            ("email", "a@b.org"),
            ("ip", "10.0.0.1"),
            ("phone", "(415) 555-0132"),
            ("secret", "9f8e7d6c5b4a39281706f5e4d3c2b1a0"),
        ],
        [("name", "Ada Quill"), ("name", "Quill")],
    ]


def test_precision_and_recall_on_held_out_examples(corpus, tagger):
    texts, gold_spans = zip(*generate_weak_examples(corpus, 400, seed=1))
    predicted_spans = tagger.spans(pa.array(texts)).to_pylist()
    predicted = {
        (i, span["kind"], span["start"], span["end"])
        for i, spans in enumerate(predicted_spans)
        for span in spans
    }
    expected = {(i, *span) for i, spans in enumerate(gold_spans) for span in spans}
    assert len(predicted & expected) >= 0.93 * len(predicted) and len(
        predicted & expected
    ) >= 0.85 * len(expected)


def test_clean_and_edge_case_documents_have_no_spans(spark, corpus, tagger):
    assert collect_sorted(tagger.find(corpus), "size(spans)") == [(0,)] * corpus.count()
    assert collect_sorted(tagger.find(documents(spark, []))) == []
    assert len(generate_weak_examples(documents(spark, []), 5)) == 5


def test_pii_query_matches_reference_regexes_and_flags_only_texts_with_digits(
    spark, sample_data
):
    data_dir = sample_data / "sf0.01"
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    }
    actual = collect_sorted(queries.personal_data(spark, str(data_dir)))
    assert len(actual) == len(texts) and any(row[-1] for row in actual)
    for doc_id, *counts, digest, spans in actual:
        expected_spans = brute_force_pii_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            sum(span[0] == kind for span in expected_spans) for kind in PATTERN_KINDS
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
        assert not spans or re.search("[0-9]", texts[doc_id])
