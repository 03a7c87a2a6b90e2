"""Remove lines duplicated across many documents, such as menus and footers. No Python runs on the executors.

Only line hashes are sorted. They are range-partitioned, ordered by document and position, and scanned in a
single pass: the first document for each hash keeps its lines. The result for each document is a run-length
encoded bitmap, small enough to store alongside the corpus and apply the next time the text is read.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    flatten,
    length,
    lit,
    lower,
    md5,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from wattlake.operators.joins import broadcast_if_small
from wattlake.session import materialize

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Lines sampled per slice to detect skewed hashes. This affects only partitioning, not the results.
_SAMPLES_PER_SLICE = 100


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Build a bitmap of the lines to keep for each document.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. If a key has at
    least `min_length` code points and appears in at least `min_documents` documents, its lines are dropped
    from every document except the one with the largest `doc_id`.

    Returns one row per distinct id and text: `doc_id`, `text_hash`, `n_lines`, `n_dropped` and `keep`, the
    run-length encoded bitmap, with the zero-based `start` and the `length` of each run of kept lines.

    A null or empty text is one empty line. Rows that share an id count as one document, though each
    distinct text has its own bitmap; a null id sorts lowest. Text length is unlimited, and empty input
    produces empty output.
    """
    lines = materialize(_hash_lines(docs, min_length))
    hash_window = Window.partitionBy("hash", "slice")
    dropped_lines = (
        _split_skewed_hashes(lines.where(col("hash").isNotNull()), min_documents)
        .repartitionByRange("hash", "slice")
        .sortWithinPartitions("hash", "slice", desc("doc_id"), "position")
        .withColumn("place", dense_rank().over(hash_window.orderBy(desc("doc_id"))))
        .withColumn("documents", F.max("place").over(hash_window))
        .where((col("place") > 1) & (col("documents") >= min_documents))
    )
    doc_key_cols = ["doc_id", "text_hash", "n_lines"]
    return (
        dropped_lines.select(*doc_key_cols, "position")
        .unionByName(
            lines.where("position = 0").select(*doc_key_cols), allowMissingColumns=True
        )
        .groupBy(*doc_key_cols)
        .agg(sort_array(collect_set("position")).alias("zeros"))
        .select(
            *doc_key_cols,
            size("zeros").cast("long").alias("n_dropped"),
            _runs_of_ones().alias("keep")
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter the text of each row in `docs` to the lines its bitmap keeps. Null text becomes an empty string.

    Adds `n_lines` and `n_dropped`, replacing any existing columns with those names. Other columns are preserved.
    """
    join_condition = col("doc.doc_id").eqNullSafe(col("doc_id")) & (
        xxhash64("doc.text") == col("text_hash")
    )
    filtered_doc = col("doc").withField("text", _filter_lines(col("keep"), "doc.text"))
    return (
        docs.select(struct("*").alias("doc"))
        # A shuffle hash join avoids sorting the texts, which are a hundred times larger than the bitmaps.
        .join(bitmaps.hint("shuffle_hash"), join_condition)
        .select(
            filtered_doc.withField("n_lines", col("n_lines"))
            .withField("n_dropped", col("n_dropped"))
            .alias("doc")
        )
        .select("doc.*")
    )


def _filter_lines(keep_runs: Column, text_col: str) -> Column:
    def select_kept_lines(lines: Column) -> Column:
        return flatten(
            transform(
                keep_runs, lambda run: F.slice(lines, run["start"] + 1, run["length"])
            )
        )

    # Pass the lines as a lambda argument to split the text once. A column would be inlined and split again for every run.
    return array_join(
        transform(array(_split_lines(text_col)), select_kept_lines)[0], "\n"
    )


def _split_lines(text_col: str) -> Column:
    return split(coalesce(text_col, lit("")), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Hash lines that may reach `min_length`, plus each document's first line. `hash` is null if the key is too short."""
    line = col("line")
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    is_ascii = octet_length(line) == col("length")
    key = when(is_ascii, lower(line)).otherwise(
        translate(line, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )
    return (
        docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            _split_lines("text").alias("lines"),
        )
        .withColumn("n_lines", size("lines").cast("long"))
        .select(
            "doc_id",
            "text_hash",
            "n_lines",
            posexplode_outer("lines").alias("position", "line"),
        )
        .where((octet_length(line) >= min_length) | (col("position") == 0))
        .withColumn("line", btrim(line, lit(_ASCII_WHITESPACE)))
        .withColumn("length", length(line))
        .withColumn("hash", when(col("length") >= min_length, unhex(md5(key))))
        .drop("line", "length")
    )


def _split_skewed_hashes(lines: DataFrame, min_documents: int) -> DataFrame:
    """Add a salt column, `slice`, that splits any hash whose rows would fill more than half a partition.

    One line from each of the hash's top `min_documents` documents is replicated to every slice, so slices can
    be processed independently and still give the same result as the unsplit group.
    """
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_slice = max(lines.count() // (2 * n_partitions), _SAMPLES_PER_SLICE)
    stride = rows_per_slice // _SAMPLES_PER_SLICE
    row_hash = xxhash64("doc_id", "text_hash", "position")
    skewed_hashes = materialize(
        lines.where(pmod(row_hash, lit(stride)) == 0)
        .groupBy("hash")
        .agg(ceil(count("*") * stride / rows_per_slice).alias("slices"))
        .where("slices > 1")
    )
    with_slice_counts = lines.join(broadcast_if_small(skewed_hashes), "hash", "left")
    # Spark also applies the rank limit before the shuffle, so each task sends only a few documents per hash.
    replicated_lines = (
        with_slice_counts.where(col("slices").isNotNull())
        .withColumn(
            "place",
            dense_rank().over(Window.partitionBy("hash").orderBy(desc("doc_id"))),
        )
        .where(col("place") <= min_documents)
        .dropDuplicates(["hash", "place"])
        .select(
            *lines.columns, explode(sequence(lit(0), col("slices") - 1)).alias("slice")
        )
    )
    salted_lines = with_slice_counts.select(
        *lines.columns, pmod(row_hash, coalesce("slices", lit(1))).alias("slice")
    )
    return salted_lines.unionByName(replicated_lines)


def _runs_of_ones() -> Column:
    """Return the runs of ones in a bitmap of `n_lines` bits, given the sorted positions of its `zeros`."""
    runs = zip_with(
        array_prepend("zeros", -1),
        array_append("zeros", col("n_lines").cast("int")),
        lambda prev_zero, next_zero: struct(
            (prev_zero + 1).alias("start"), (next_zero - prev_zero - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)
