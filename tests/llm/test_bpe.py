"""Test spliced encodings against the reference tokenizer, with and without chunk boundary repair."""

import random
import struct
from hashlib import md5, sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.corpus import documents, edge_case_documents, prose
from tests.rows import collect_sorted
from wattlake.llm import bpe, queries
from wattlake.llm.chunking import content_defined_chunks
from wattlake.llm.tokenizer import BatchTokenizer

TEXT_FRAGMENTS = [
    *"ab1.,'(ΣİßÉÿЯ中😀\0̣́한  \x1c",
    "'s",
    "'ll",
    "The",
    "ing",
    "<|endoftext|>",
]


def packed(model: Tokenizer, text: str | None) -> bytes:
    ids = model.encode(text or "", add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


def decoded(model: Tokenizer, ids: bytes) -> str:
    return model.decode(list(memoryview(ids).cast("I")), skip_special_tokens=False)


def chunks(*texts: str) -> list[list[str]]:
    return content_defined_chunks(pa.array(texts)).to_pylist()


def make_shared_chunk_table(ids_by_chunk: dict[str, bytes]) -> pa.Table:
    digests = [md5(chunk.encode()).digest() for chunk in ids_by_chunk]
    return pa.table(
        {
            "digest": pa.array(digests, pa.binary()),
            "ids": pa.array(list(ids_by_chunk.values()), pa.binary()),
        }
    )


@pytest.fixture(
    scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json", "across spaces"]
)
def tokenizers(request, tokenizer_files):
    if request.param == "across spaces":
        merges = [("a", " "), ("a ", "b"), ("b", "b"), ("e", " "), ("t", "h")]
        tokens = [*"abeght ", *map("".join, merges)]
        model = Tokenizer(
            models.BPE(
                {token: token_id for token_id, token in enumerate(tokens)}, merges
            )
        )
    else:
        model = Tokenizer.from_file(str(tokenizer_files / request.param))
    batch_tokenizer = BatchTokenizer(model.to_str())
    assert batch_tokenizer.splits_at_spaces == (request.param != "across spaces")
    return model, batch_tokenizer


@given(seed=st.integers(0, 2**32), spaces=st.sampled_from(["", " ", "      \n\t"]))
@settings(max_examples=25, deadline=None, database=None)
def test_splicing_any_chunk_subset_matches_full_text_encoding(tokenizers, seed, spaces):
    model, batch_tokenizer = tokenizers
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices([*TEXT_FRAGMENTS, *spaces], k=length))
        for length in (1500, 0, 3, 700)
    ]
    cached_chunks = [
        chunk
        for text_chunks in chunks(*texts)
        for chunk in text_chunks
        if rng.random() < 0.8
    ]
    ids = bpe.splice(
        pa.array(texts),
        make_shared_chunk_table(
            {chunk: packed(model, chunk) for chunk in cached_chunks}
        ),
        batch_tokenizer,
    )
    assert ids.to_pylist() == [packed(model, text) for text in texts]
    assert batch_tokenizer.decode(ids).to_pylist() == [
        decoded(model, packed_ids) for packed_ids in ids.to_pylist()
    ]


def test_splice_repairs_mid_word_splits_and_reuses_word_aligned_chunks(tokenizer_files):
    model = Tokenizer.from_file(str(tokenizer_files / "word_bpe_49k.json"))
    batch_tokenizer = BatchTokenizer(model.to_str())
    spaced = prose(1, 500)
    unspaced = spaced.replace(" ", "")
    shared_chunks = make_shared_chunk_table(
        {chunk: packed(model, chunk) for chunk in chunks(unspaced)[0]}
    )
    assert b"".join(shared_chunks["ids"].to_pylist()) != packed(model, unspaced)
    assert bpe.splice(
        pa.array([unspaced]), shared_chunks, batch_tokenizer
    ).to_pylist() == [packed(model, unspaced)]

    sentinel_chunks = make_shared_chunk_table({chunks(spaced)[0][2]: b"MARK"})
    assert (
        b"MARK"
        in bpe.splice(pa.array([spaced]), sentinel_chunks, batch_tokenizer)[0].as_py()
    )


def test_chunk_boundaries_are_shift_invariant():
    passage = prose(2, 2000)
    standalone, embedded = chunks(passage, f"é {prose(3, 77)} {passage} and more")
    assert (
        "".join(standalone) == passage
        and chunks("another text", passage)[1] == standalone
    )
    assert len(standalone) > 20 and set(standalone[2:-1]) <= set(embedded)


def test_shared_chunks_are_encoded_once_and_edge_cases_round_trip(
    spark, tokenizer_files
):
    tokenizer_path = str(tokenizer_files / "byte_bpe_50k.json")
    model = Tokenizer.from_file(tokenizer_path)
    passage = prose(-5, 600)
    rows = [
        (doc_id, f"{prose(doc_id, 50)} {passage} {prose(-doc_id - 9, 50)}")
        for doc_id in range(30)
    ]
    ids_by_digest = dict(
        collect_sorted(
            bpe.find_shared_chunks(documents(spark, rows), tokenizer_path, 2**20)
        )
    )
    assert all(
        ids_by_digest[md5(chunk.encode()).digest()] == packed(model, chunk)
        for chunk in chunks(passage)[0][2:-1]
    )
    assert (
        0
        < bpe.find_shared_chunks(documents(spark, rows), tokenizer_path, 1500).count()
        < len(ids_by_digest)
    )

    rows += edge_case_documents(1000)
    encoded = bpe.encode(documents(spark, rows), tokenizer_path)
    expected = [
        (doc_id, len(ids := packed(model, text)) // 4, ids) for doc_id, text in rows
    ]
    assert sorted(collect_sorted(encoded), key=repr) == sorted(expected, key=repr)
    decoded_rows = collect_sorted(bpe.decode(encoded, tokenizer_path))
    assert sorted(decoded_rows, key=repr) == sorted(
        ((doc_id, text or "") for doc_id, text in rows), key=repr
    )


def test_token_digests_query_matches_reference_tokenizer(
    spark, sample_data, tokenizer_files
):
    model = Tokenizer.from_file(str(tokenizer_files / "word_bpe_49k.json"))
    data_dir = sample_data / "sf0.001"
    ids_by_doc = {
        row["doc_id"]: packed(model, row["text"])
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    }
    assert collect_sorted(queries.token_digests(spark, str(data_dir))) == sorted(
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(decoded(model, ids).encode()).hexdigest(),
        )
        for doc_id, ids in ids_by_doc.items()
    )
