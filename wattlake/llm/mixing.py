"""Mix sources by target weight with exact word budgets. No Python runs on the executors.

Each source's documents are sorted in a deterministic pseudo-random order. The mix includes as many full epochs
of a source as fit its budget, plus a partial epoch that ends where the cumulative word count reaches the budget.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    count,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wattlake.operators.joins import broadcast_if_small
from wattlake.operators.ordering import add_global_row_number
from wattlake.session import materialize

# Key ranges per source and shuffle partition; enough to balance tasks even when there is only one source.
_RANGES_PER_PARTITION = 4


def cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sources = docs.select(col("source").isNull().alias("unnamed"), "source").distinct()
    cycle_index = ((col("row_no") - 1) % len(weight_cycle)).cast("int")
    weight = array(*(lit(float(value)) for value in weight_cycle))[cycle_index]
    return add_global_row_number(sources, ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def allocate_word_budget(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words each document contributes to the mix.

    The total budget is `scale` times the corpus word count, split across sources by their `weight` in
    `weights`. Each target is capped at `max_epochs` times the source's size, and the excess is redistributed
    to the other sources. Words are delimited by ASCII whitespace.

    Returns one row per row of `docs`: `doc_id`, `source`, `key` (pseudo-random sort key), `size` (word count),
    `offset` (preceding words in an epoch), `source_size`, `target`, `epochs` (full epochs of the source) and
    `taken` (words allocated across all epochs). Per source, `taken` sums to the rounded target.

    Null or empty text has size 0. Null sources and ids are treated as regular values. A source without a
    positive weight contributes nothing; if it has several weights, the maximum is used. Rows with the same id
    and text are all counted and sort together; if the cutoff falls among them, the remaining words are split
    equally, rounded down. Empty input produces empty output.
    """
    word_count = coalesce(regexp_count("text", lit(r"\S+")), lit(0)).cast("long")
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            _key("doc_id", "text", seed).alias("key"),
            word_count.alias("size"),
        )
    )
    n_ranges = _RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    doc_sizes = doc_sizes.withColumn(
        "range", shiftright("key", 64 - n_ranges.bit_length())
    )

    source_window = Window.partitionBy("source").orderBy("range")
    range_sums = materialize(
        doc_sizes.groupBy("source", "range")
        .agg(F.sum("size").alias("range_size"))
        .withColumn(
            "range_offset", F.sum("range_size").over(source_window) - col("range_size")
        )
    )
    sources = range_sums.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    budgets = materialize(
        _null_safe_join(
            range_sums,
            _compute_source_targets(sources, weights, scale, max_epochs),
            "source",
        )
    )

    range_window = Window.partitionBy("source", "range").orderBy("key")
    same_key_window = range_window.rangeBetween(Window.currentRow, Window.currentRow)
    doc_offsets = doc_sizes.repartitionByRange("source", "range").withColumns(
        {
            "before": F.sum("size").over(range_window)
            - F.sum("size").over(same_key_window),
            "copies": count("*").over(same_key_window),
        }
    )
    return _null_safe_join(doc_offsets, budgets, "source", "range").selectExpr(
        *(
            "doc_id",
            "source",
            "key",
            "size",
            "range_offset + before AS offset",
            "source_size",
            "target",
            "epochs",
        ),
        "epochs * size + least(size, greatest(rest - range_offset - before, 0) DIV copies) AS taken",
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Build the mix from `allocate_word_budget`, emitting each row of `docs` once per epoch it contributes to.

    The document at a source's cutoff is truncated after its last allocated word. `epoch` is zero-based and
    overwrites any existing column of that name; other columns are preserved. Documents are joined to one
    cutoff row per source, which avoids shuffling the text.
    """
    partial_epoch_words = col("taken") - col("epochs") * col("size")
    cutoff_candidate = when(
        partial_epoch_words > 0,
        struct(
            "key",
            partial_epoch_words.alias("words"),
            (partial_epoch_words < col("size")).alias("partly"),
        ),
    )
    cutoffs = materialize(
        allocate_word_budget(docs, weights, scale, max_epochs, seed)
        .groupBy("source", "epochs")
        .agg(F.max(cutoff_candidate).alias("cut"))
    )
    sort_key = _key("doc.doc_id", "doc.text", seed)
    n_copies = col("epochs") + when(sort_key <= col("cut.key"), 1).otherwise(0)
    needs_truncation = (
        (col("epoch") == col("epochs"))
        & col("cut.partly")
        & (sort_key == col("cut.key"))
    )
    first_words = F.slice(
        split("doc.text", r"(?<=\S)(?=\s)"), 1, col("cut.words").cast("int")
    )
    text = when(needs_truncation, array_join(first_words, "")).otherwise(
        col("doc.text")
    )
    return (
        _null_safe_join(
            docs.where(col("text").rlike(r"\S")).select(
                "source", struct("*").alias("doc")
            ),
            cutoffs,
            "source",
        )
        .select(
            "*",
            posexplode(array_repeat(lit(True), n_copies.cast("int"))).alias(
                "epoch", "copy"
            ),
        )
        .select(
            col("doc")
            .withField("text", text)
            .withField("epoch", col("epoch"))
            .alias("doc")
        )
        .select("doc.*")
    )


def _key(id_col: str, text_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), id_col, text_col)


def _null_safe_join(df: DataFrame, lookup_df: DataFrame, *join_keys: str) -> DataFrame:
    """Left join `lookup_df`, which must be unique on `join_keys`, using null-safe equality."""
    renamed_lookup = broadcast_if_small(
        lookup_df.withColumnsRenamed({key: f"its_{key}" for key in join_keys})
    )
    join_conditions = [col(key).eqNullSafe(col(f"its_{key}")) for key in join_keys]
    return df.join(renamed_lookup, join_conditions, "left").drop(
        *(f"its_{key}" for key in join_keys)
    )


def _compute_source_targets(
    sources: DataFrame, weights: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Compute each source's `target` word count, split into full `epochs` and a remainder (`rest`).

    Uses water-filling: the words per unit of weight increase until the uncapped sources absorb the excess
    from the capped ones.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    positive_weights = (
        weights.where(weight > 0)
        .groupBy("source")
        .agg(F.max(weight.cast("double")).alias("weight"))
    )
    sources = materialize(
        _null_safe_join(sources, positive_weights, "source").fillna(0.0, ["weight"])
    )
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * float(scale) - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_words_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return sources.withColumn(
        "target", least(cap, weight * words_per_weight)
    ).selectExpr(
        *("source", "source_size", "target"),
        "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )
