"""Test source mixing against hand-computed targets and a running sum in Python."""

import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import CONFLICTING_COLUMNS, documents, edge_case_documents, prose
from tests.rows import make_dataframe, collect_sorted
from wattlake.llm.mixing import allocate_word_budget, cyclic_weights, mix

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [
            (doc_id, "", source)
            for doc_id, source in enumerate([None, "é", "b", "Z", "", "b", "😀"])
        ],
    )
    assert dict(collect_sorted(cyclic_weights(docs, (3, 1, 2)))) == {
        "": 3,
        "Z": 1,
        "b": 2,
        "é": 3,
        "😀": 1,
        None: 2,
    }


def test_allocation_redistributes_excess_from_capped_sources_and_respects_budgets(
    spark, plans
):
    # Of 1500 words, source a's share of 750 is capped at 200. The null source's 867 is then capped at 600, leaving 700 for b.
    sources = ["a"] * 10 + ["b"] * 60 + [None] * 30
    docs = documents(
        spark,
        [(doc_id, prose(doc_id, 10), source) for doc_id, source in enumerate(sources)],
    )
    weights = make_dataframe(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 3.0), ("b", 1.0), (None, 2.0), (None, 0.5), ("absent", 9.0)],
    )
    allocation = allocate_word_budget(docs, weights, scale=1.5)
    assert collect_sorted(
        allocation.groupBy("source", "source_size", "target", "taken").count()
    ) == [
        (None, 300, 600, 20, 30),
        ("a", 100, 200, 20, 10),
        ("b", 600, 700, 10, 50),
        ("b", 600, 700, 20, 10),
    ]
    sorted_rows = collect_sorted(
        allocation.where("source = 'b'"), "key", "offset", "taken"
    )
    assert [row[1:] for row in sorted_rows] == [
        (offset, 20 if offset < 100 else 10) for offset in range(0, 600, 10)
    ]
    plan = plans(allocation)
    assert "rangepartitioning(source" in plan and not re.search(
        "Python|Arrow|Pandas", plan
    )


def test_mixed_word_counts_match_allocation(spark):
    rows = [
        (doc_id, prose(doc_id, 5 + doc_id % 40) + "\n", "hot" if doc_id % 3 else "b")
        for doc_id in range(300)
    ]
    rows += [(*row, None) for row in edge_case_documents(1000)] + [
        (2000, "no weight", "c"),
        *[(2001, prose(1, 4000), "d")] * 3,
    ]
    docs = documents(spark, rows)
    weights = make_dataframe(
        spark, WEIGHTS_SCHEMA, [("hot", 1.0), ("b", 1.5), (None, 20.0), ("d", 1.0)]
    )
    allocation = collect_sorted(
        allocate_word_budget(docs, weights, 0.8, seed=4),
        "doc_id",
        "source",
        "size",
        "target",
        "taken",
    )
    assert len(allocation) == len(rows)

    allocated_by_source = defaultdict(int)
    allocated_by_doc = Counter()
    for doc_id, source, size, target, allocated in allocation:
        assert 0 <= allocated <= 2 * size
        allocated_by_source[source, target] += allocated
        allocated_by_doc[doc_id] += allocated
    assert sum(target for _, target in allocated_by_source) == pytest.approx(
        0.8 * sum(row[2] for row in allocation)
    )
    for (source, target), allocated in allocated_by_source.items():
        assert allocated == (round(target) // 3 * 3 if source == "d" else round(target))

    mixed = collect_sorted(
        mix(docs.repartition(5), weights, 0.8, seed=4),
        "doc_id",
        "text",
        "epoch",
        *CONFLICTING_COLUMNS
    )
    word_counts = Counter()
    for doc_id, text, *_ in mixed:
        assert any(
            input_text and input_text.startswith(text)
            for input_id, input_text, _ in rows
            if input_id == doc_id
        )
        word_counts[doc_id] += len(text.encode().split())
    assert word_counts == +allocated_by_doc and 2000 not in word_counts
    assert {row[2] for row in mixed} == {0, 1} and {
        value for row in mixed for value in row[3:]
    } == {"unrelated"}
