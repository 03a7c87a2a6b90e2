"""Encode and decode a corpus with a BPE tokenizer, encoding duplicate passages only once.

Texts are split into content-defined chunks, whose digests are counted across the corpus. Shared chunks are
encoded once, and each document is assembled from them and the text in between. A token may span a chunk
boundary, so the text around each boundary is re-encoded. On a mismatch, the two pieces are merged and encoded
together, until all boundaries match. The ids are identical to those from encoding the whole text, and the only
text shuffled is one copy of each shared chunk.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from hashlib import md5
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    unhex,
    xxhash64,
)

from wattlake.llm.chunking import MIN_CHUNK_BYTES, content_defined_chunks
from wattlake.llm.memory import release_free_memory
from wattlake.llm.tokenizer import BatchTokenizer
from wattlake.llm.words import iter_text_chunks, make_text_udf
from wattlake.session import materialize

Piece = tuple[str, bytes | None]
"""A text span and its packed token ids (None until it is encoded)."""

# Larger input batches contain a higher share of repeated words. Token ids and decoded text take four times
# the memory of the input, so they are emitted in smaller batches.
_PART_BYTES = 2**20
_BATCH_ROWS = 64

_WORD_END = re.compile("[!-~](?= )")
_LAST_WORD_END = re.compile(".*[!-~](?= )", re.DOTALL)


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    decoded: bool = False,
    max_shared_bytes: int = 2**25,
) -> DataFrame:
    """Tokenize each row's full text without adding special tokens, returning `doc_id`, `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers; read them with `numpy.frombuffer(ids, "<u4")`. If
    `decoded` is set, an extra `decoded` column holds the result of `decode`. The tokenizer's JSON file is read
    on the driver. The most frequent shared chunks, up to `max_shared_bytes` of text, are broadcast; the rest
    are encoded inline, which produces the same ids.

    Null text is treated as empty and yields no tokens. Text is never truncated. Rows with a null `doc_id` and
    duplicate rows are encoded as usual. Empty input returns an empty DataFrame.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    docs = docs.select(col("doc_id").cast("long"), "text")
    shared_chunks = docs.sparkSession.sparkContext.broadcast(
        find_shared_chunks(docs, tokenizer_file, max_shared_bytes).toArrow()
    )

    def encode_batch(
        tokenizer: BatchTokenizer, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        text_batches = iter_text_chunks(batch["text"], _PART_BYTES)
        ids = pa.chunked_array(
            [splice(texts, shared_chunks.value, tokenizer) for texts in text_batches]
        )
        for out_batch in pa.table({"doc_id": batch["doc_id"], "ids": ids}).to_batches(
            _BATCH_ROWS
        ):
            yield (
                out_batch.append_column("decoded", tokenizer.decode(out_batch["ids"]))
                if decoded
                else out_batch
            )

    schema = "doc_id LONG, ids BINARY" + (", decoded STRING" if decoded else "")
    encoded = docs.mapInArrow(_make_batch_mapper(tokenizer_json, encode_batch), schema)
    return encoded.select(
        "doc_id", expr("length(ids) DIV 4 AS n_tokens"), *encoded.columns[1:]
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's packed `ids`, including special tokens, returning `doc_id` and `decoded`.

    Null or empty ids decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    decode_ids = _make_batch_mapper(
        tokenizer_json, lambda tokenizer, ids: [tokenizer.decode(ids.fill_null(b""))]
    )
    return encoded.select(
        "doc_id", arrow_udf(decode_ids, "string")("ids").alias("decoded")
    )


def find_shared_chunks(
    docs: DataFrame, tokenizer_file: str, max_bytes: int
) -> DataFrame:
    """Return the `digest` and `ids` of the most frequent duplicate chunks, up to `max_bytes` of text."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    chunks = (
        docs.select(
            explode(
                make_text_udf(content_defined_chunks, "array<string>")("text")
            ).alias("chunk")
        )
        .select(
            unhex(F.md5("chunk")).alias("digest"),
            octet_length("chunk").alias("bytes"),
            "chunk",
        )
        .where(col("bytes") >= MIN_CHUNK_BYTES)
    )
    # Hash chunks of similar frequency into finer levels, so that the byte budget can be filled with whole levels.
    level = floor(log2("count")) * 256 + pmod(xxhash64("digest"), lit(256))
    duplicates = materialize(
        chunks.groupBy("digest", "bytes")
        .count()
        .where("count > 1")
        .withColumn("level", level)
    )
    cutoff_level, remaining_bytes = -1, max_bytes
    for level_id, level_bytes in sorted(
        duplicates.groupBy("level").sum("bytes").collect(), reverse=True
    ):
        if (remaining_bytes := remaining_bytes - level_bytes) < 0:
            cutoff_level = level_id
            break

    def encode_batch(tokenizer: BatchTokenizer, texts: pa.Array) -> Iterator[pa.Array]:
        yield pa.concat_arrays(
            [tokenizer.encode(batch) for batch in iter_text_chunks(texts, _PART_BYTES)]
        )

    selected_digests = broadcast(
        duplicates.where(col("level") > cutoff_level).select("digest")
    )
    deduped = chunks.join(selected_digests, "digest", "left_semi").dropDuplicates(
        ["digest"]
    )
    return deduped.select(
        "digest",
        arrow_udf(_make_batch_mapper(tokenizer_json, encode_batch), "binary")(
            "chunk"
        ).alias("ids"),
    )


def splice(
    texts: pa.StringArray, shared_chunks: pa.Table, tokenizer: BatchTokenizer
) -> pa.BinaryArray:
    """Encode each text to packed token ids, reusing the ids precomputed by `find_shared_chunks`."""
    pending = documents = _pieces(texts, shared_chunks)
    while pending:
        _encode_missing(pending, tokenizer)
        doc_contexts = [
            [
                _boundary_context(left, right, tokenizer)
                for (left, _), (right, _) in pairwise(pieces)
            ]
            for pieces in pending
        ]
        unsafe = _find_unsafe_boundaries(
            list({context for contexts in doc_contexts for context in contexts}),
            tokenizer,
        )
        to_merge = [
            (pieces, contexts)
            for pieces, contexts in zip(pending, doc_contexts)
            if not unsafe.isdisjoint(contexts)
        ]
        for pieces, contexts in to_merge:
            pieces[:] = _merge_pieces(
                pieces, [context in unsafe for context in contexts]
            )
        pending = [pieces for pieces, _ in to_merge]
    return pa.array(
        [b"".join(ids for _, ids in pieces) for pieces in documents], pa.binary()
    )


def _make_batch_mapper(
    tokenizer_json: str, batch_fn: Callable[..., Iterable]
) -> Callable[[Iterator], Iterator]:
    """Build a mapper that applies `batch_fn` to each batch. The tokenizer loads lazily, so empty tasks skip it."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or BatchTokenizer(tokenizer_json)
            release_free_memory()
            yield from batch_fn(tokenizer, batch)
        del tokenizer
        release_free_memory()

    return map_batches


def _pieces(texts: pa.StringArray, shared_chunks: pa.Table) -> list[list[Piece]]:
    """Split each text into pieces: shared chunks with their cached ids, and unencoded runs of the other chunks."""
    chunked = [
        chunks
        for batch in iter_text_chunks(texts)
        for chunks in content_defined_chunks(batch).to_pylist()
    ]
    digests = [
        md5(chunk.encode(), usedforsecurity=False).digest()
        for chunks in chunked
        for chunk in chunks
    ]
    indices = pc.index_in(
        pa.array(digests, pa.binary()), shared_chunks["digest"]
    ).to_pylist()
    ids = shared_chunks["ids"]
    cached_ids = (None if index is None else ids[index].as_py() for index in indices)
    documents = [list(zip(chunks, cached_ids)) for chunks in chunked]
    return [
        _merge_pieces(
            pieces, [a is None and b is None for (_, a), (_, b) in pairwise(pieces)]
        )
        for pieces in documents
    ]


def _merge_pieces(pieces: list[Piece], merge_mask: list[bool]) -> list[Piece]:
    """Merge adjacent pieces across the boundaries flagged in `merge_mask`. Merged pieces are left unencoded."""
    runs = [[piece] for piece in pieces[:1]]
    for piece, should_merge in zip(pieces[1:], merge_mask):
        if should_merge:
            runs[-1].append(piece)
        else:
            runs.append([piece])
    return [
        run[0] if len(run) == 1 else ("".join(text for text, _ in run), None)
        for run in runs
    ]


def _encode_missing(documents: list[list[Piece]], tokenizer: BatchTokenizer) -> None:
    """Encode the pieces that have no token ids yet, in place."""
    missing = [text for pieces in documents for text, ids in pieces if ids is None]
    encoded = iter(tokenizer.encode(pa.array(missing, pa.string())).to_pylist())
    for pieces in documents:
        pieces[:] = [
            (text, next(encoded) if ids is None else ids) for text, ids in pieces
        ]


def _boundary_context(
    left: str, right: str, tokenizer: BatchTokenizer
) -> tuple[str, str]:
    """Return the text a boundary can affect: one word on each side, or both pieces if tokens may span spaces."""
    if not tokenizer.splits_at_spaces:
        return left, right
    left_match = _LAST_WORD_END.match(left)
    right_match = _WORD_END.search(right)
    return left[left_match.end() :] if left_match else left, (
        right[: right_match.end()] if right_match else right
    )


def _find_unsafe_boundaries(
    contexts: list[tuple[str, str]], tokenizer: BatchTokenizer
) -> set[tuple[str, str]]:
    """Return the boundary contexts whose two sides produce different ids when encoded together and separately."""
    joint_ids = tokenizer.encode_afresh(["".join(context) for context in contexts])
    side_ids = tokenizer.encode(
        pa.array([side for context in contexts for side in context], pa.string())
    ).to_pylist()
    return {
        context
        for context, joint, left, right in zip(
            contexts, joint_ids, side_ids[::2], side_ids[1::2]
        )
        if joint != left + right
    }
