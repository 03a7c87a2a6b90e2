"""End-to-end pipeline tests verifying that each stage consumes the previous stage's output."""

from collections import Counter
from functools import partial

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import documents, labels, edge_case_documents, prose, words
from tests.rows import collect_sorted
from wattlake.session import run_concurrently

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
FOOTER = "All rights are reserved by nobody."


def write(spark, data_dir, doc_rows: list[tuple], label_rows: list[tuple]) -> str:
    documents(spark, doc_rows).write.parquet(f"{data_dir}/documents.parquet")
    labels(spark, label_rows, "quality").write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, tokenizer_files):
    clean = {
        doc_id: prose(doc_id, 100 + doc_id) + f"\n{FOOTER}" * (doc_id % 2)
        for doc_id in range(120)
    }
    clean |= {
        200 + doc_id: prose(doc_id, 100 + doc_id) + " Plus two." for doc_id in range(10)
    }
    # Deliberately corrupted texts that the quality filter should drop.
    low_quality = {
        doc_id: "### ".join(words(doc_id, 80)).upper() for doc_id in range(300, 330)
    }
    rows = [
        (doc_id, text, "ab"[doc_id % 2])
        for doc_id, text in (clean | low_quality).items()
    ]
    data_dir = write(
        spark,
        tmp_path,
        rows,
        [(doc_id, int(doc_id in clean)) for doc_id, *_ in rows if doc_id % 3],
    )
    encoded = corpus_pipeline.run(spark, data_dir, root=f"{data_dir}/stages")

    stage_dfs = [
        spark.read.parquet(f"{data_dir}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == COLUMNS for df in stage_dfs)
    filtered, line_deduped, doc_deduped, mixed = (
        collect_sorted(df, "doc_id", "text") for df in stage_dfs
    )
    assert dict(filtered) == clean
    assert dict(line_deduped) == {
        doc_id: text if doc_id == 119 else text.split("\n")[0]
        for doc_id, text in clean.items()
    }
    assert doc_deduped == line_deduped[:120]
    total_words = sum(len(text.split()) for _, text in doc_deduped)
    assert abs(sum(len(text.split()) for _, text in mixed) - 1.5 * total_words) <= 1
    assert {
        copies
        for doc_id, copies in Counter(doc_id for doc_id, _ in mixed).items()
        if doc_id % 2 == 0
    } == {2}
    assert stage_dfs[-1].where("n_chars IS DISTINCT FROM length(text)").isEmpty()

    model = Tokenizer.from_file(str(tokenizer_files / "word_bpe_49k.json"))
    token_ids = sorted(
        (doc_id, list(memoryview(packed_ids).cast("I")))
        for doc_id, packed_ids in collect_sorted(encoded, "doc_id", "ids")
    )
    assert token_ids == sorted(
        (doc_id, model.encode(text, add_special_tokens=False).ids)
        for doc_id, text in mixed
    )


def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path):
    data_dirs = write(spark, tmp_path / "odd", edge_case_documents(0), []), write(
        spark, tmp_path / "empty", [], []
    )
    edge_case_df, empty_df = run_concurrently(
        spark,
        *(partial(corpus_pipeline.run, spark, data_dir) for data_dir in data_dirs),
    )
    assert {doc_id for (doc_id,) in collect_sorted(edge_case_df, "doc_id")} == {
        None,
        3,
        4,
        5,
        6,
        7,
    }
    assert empty_df.schema == edge_case_df.schema and empty_df.isEmpty()
