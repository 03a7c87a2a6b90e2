"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names the operators use internally. Every test table includes them to expose name collisions.
CONFLICTING_COLUMNS = """
    block bucket buckets bytes chunk class_id copies copy count cut decoded digest doc dropped epochs features group
    hash id ids insult keep kept key labels line lines merit n_links offset p place position range score size slice
    spans target text_hash vector weight words
""".split()

_STOP_WORDS = "the of and to in is that it for was on are as with at".split()
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def words(seed: int, count: int) -> list[str]:
    """Generate random words, about a third of which are stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.33
            else "".join(rng.sample(_SYLLABLES, 2))
        )
        for _ in range(count)
    ]


def prose(seed: int, count: int = 120) -> str:
    """Generate `count` random words grouped into eight-word sentences."""
    tokens = words(seed, count)
    return " ".join(
        " ".join(tokens[start : start + 8]).capitalize() + "."
        for start in range(0, count, 8)
    )


def edge_case_documents(first_id: int) -> list[tuple]:
    """Return rows with null, empty, blank, very long and Unicode text, a duplicate row, a reused ID and a null ID."""
    texts = [
        None,
        "",
        " \t\n\n",
        prose(-1, 60_000),
        "x" * 200_000,
        "İ\0 ß 😀 中文́\r\n",
        "twice the same",
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-1],
        (first_id + 7, "one text"),
        (first_id + 7, "and another"),
        (None, "without an id"),
    ]


def table(
    spark: SparkSession, fields: Mapping[str, pa.DataType], rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from tuples, append `CONFLICTING_COLUMNS` and coalesce to three partitions."""
    records = [
        dict(zip(fields, row)) | dict.fromkeys(CONFLICTING_COLUMNS, "unrelated")
        for row in rows
    ]
    schema = pa.schema({**fields, **dict.fromkeys(CONFLICTING_COLUMNS, pa.string())})
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text[, source])` tuples."""
    fields = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
    return table(spark, fields | {"n_chars": pa.int64()}, rows)


def labels(
    spark: SparkSession, rows: Iterable[tuple], *label_columns: str
) -> DataFrame:
    """Build a labels DataFrame from `(doc_id, *labels)` tuples."""
    return table(
        spark, {"doc_id": pa.int64(), **dict.fromkeys(label_columns, pa.int32())}, rows
    )


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build an embeddings DataFrame from `(vec_id, embedding)` tuples."""
    return table(
        spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}, rows
    )


def expected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node to `(minimum ID in its connected component, degree)` using union-find."""
    parent = {node: node for node in ids}
    degree = dict.fromkeys(ids, 0)

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
        degree[src] += 1
        degree[dst] += 1
    return {node: (find_root(node), degree[node]) for node in parent}
