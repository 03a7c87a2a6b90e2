"""Test line deduplication against a dictionary-based reference implementation."""

import random
import re
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase, whitespace

from tests.llm.corpus import CONFLICTING_COLUMNS, documents, edge_case_documents, prose
from tests.rows import collect_sorted
from wattlake.llm import line_dedup
from wattlake.llm.line_dedup import apply_bitmaps, build_keep_bitmaps

FOOTER = "All rights reserved by nobody"


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.strip(whitespace).translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )

    docs_by_line = defaultdict(set)
    split_docs = [
        (doc_id, (doc_id is not None, doc_id), (text or "").split("\n"))
        for doc_id, text in rows
    ]
    for _, doc_key, lines in split_docs:
        for line in set(lines):
            docs_by_line[normalize(line)].add(doc_key)
    owner_by_line = {
        line: max(doc_keys)
        for line, doc_keys in docs_by_line.items()
        if len(line) >= 20 and len(doc_keys) >= 3
    }
    cleaned = []
    for doc_id, doc_key, lines in split_docs:
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_key) == doc_key
        ]
        cleaned.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return cleaned


def test_bitmaps_run_length_encode_retained_lines(spark, plans):
    min_length_line = "é" * 20
    short_line = "é" * 19
    rare_line = "only two documents have this"
    rows = [
        (
            1,
            f"own\n \t{FOOTER.upper()}\r\n{short_line}\n{rare_line}\n{min_length_line}\n",
        ),
        (
            2,
            f"{FOOTER}\n{min_length_line}\n{rare_line}\n{rare_line}\n{short_line}\n{min_length_line.upper()}",
        ),
        (3, f"{FOOTER}\n{FOOTER}"),
        (4, f"{FOOTER}\n{min_length_line}\n{short_line}\n{FOOTER}"),
        (5, None),
    ]
    bitmaps = build_keep_bitmaps(documents(spark, rows))
    assert collect_sorted(
        bitmaps,
        "doc_id",
        "n_lines",
        "n_dropped",
        "transform(keep, r -> array(r.start, r.length))",
    ) == [
        (1, 6, 2, [[0, 1], [2, 2], [5, 1]]),
        (2, 6, 2, [[2, 4]]),
        (3, 2, 2, []),
        (4, 4, 0, [[0, 4]]),
        (5, 1, 0, [[0, 1]]),
    ]
    plan = plans(apply_bitmaps(documents(spark, rows), bitmaps))
    assert "rangepartitioning(hash" in plan and not re.search(
        "Python|Arrow|Pandas", plan
    )


def test_edge_cases_and_skewed_line_match_brute_force(spark):
    rng = random.Random(2)
    line_pool = [prose(seed, 8) for seed in range(400)]
    line_pool += ["", "short", "Ünïcode Line That Repeats", "ÜNïCODE LINE THAT REPEATS"]
    rows = [
        (doc_id, "\n".join([*rng.choices(line_pool, k=2), FOOTER]))
        for doc_id in range(600)
    ]
    rows += [
        *edge_case_documents(1000),
        rows[0],
        (1, FOOTER),
        (None, FOOTER),
        (None, f"a\n{FOOTER}"),
        (599, f"{FOOTER}\nb"),
    ]
    docs = documents(spark, rows)
    cleaned = apply_bitmaps(docs, build_keep_bitmaps(docs))
    actual = collect_sorted(
        cleaned, "doc_id", "text", "n_lines", "n_dropped", *CONFLICTING_COLUMNS
    )
    assert sorted((row[:4] for row in actual), key=repr) == sorted(
        brute_force_line_dedup(rows), key=repr
    )
    assert {value for row in actual for value in row[4:]} == {"unrelated"}

    lines = line_dedup._hash_lines(docs, 20).where("hash IS NOT NULL")
    assert max(
        collect_sorted(
            line_dedup._split_skewed_hashes(lines, 3).groupBy("hash", "slice").count(),
            "count",
        )
    ) < (150,)


def test_handles_document_with_many_lines(spark):
    docs = documents(
        spark, [(1, f"{FOOTER}\nkept\n" * 100_000), (2, FOOTER), (3, FOOTER)]
    )
    cleaned = collect_sorted(
        apply_bitmaps(docs, build_keep_bitmaps(docs)), "doc_id", "text"
    )
    assert cleaned == [(1, "kept\n" * 100_000), (2, ""), (3, FOOTER)]
