"""Mix corpus sources to target weights with exact word counts, without Python UDFs.

Each document gets a hash as a pseudorandom sort key. Each source is read in key order, over
multiple epochs if needed, and truncated at its word budget. The keys are uniformly distributed, so
equal-width key ranges partition a source of any size evenly. Cumulative word counts are computed
within each range and across the range totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from simmerpot.functions.columns import integer_divide
from simmerpot.llm.ordering import exclusive_prefix_sum, with_prefix_sums
from simmerpot.llm.rows import pack_row, text_or_empty, unpack_row
from simmerpot.session import shuffle_partitions
from simmerpot.sources.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]++"
_WORD_WITH_BLANKS = rf"\G[\x20\x09-\x0D]*+{_WORD}"


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add per-document `size` and `taken`, and per-source `source_size` and `target` columns.

    All four are word counts. The total budget is `fraction` times the corpus word count, allocated
    in proportion to `weights` (columns `source` and `weight`). Each target is capped at
    `max_epochs` times its source's size, and the excess is redistributed to the other sources by
    weight. `taken` is the number of words sampled from a document across all epochs. Per source,
    it sums to the target rounded to a whole word.

    Null or blank texts have size 0 and are never sampled. A null source is treated like any other.
    Sources without a positive weight have target 0, and multiple weights for a source are summed.
    Duplicate rows are counted separately. Other columns are preserved unless they share a name
    with an output column. Empty input produces empty output.
    """
    sort_key = xxhash64(lit(seed), "doc_id", "text")
    range_bits = shuffle_partitions(docs.sparkSession).bit_length() + 1
    sized_df = docs.select(
        pack_row(docs),
        _source_join_key(),
        regexp_count(text_or_empty(), lit(_WORD)).cast("long").alias("size"),
        sort_key.alias("key"),
    ).withColumn("range", shiftright("key", 64 - range_bits))

    ranges_df = sized_df.groupBy("source", "range").agg(
        F.sum("size").alias("range_size")
    )
    source_window = Window.partitionBy("source")
    ranges_df = materialize(
        ranges_df.select(
            "source",
            "range",
            exclusive_prefix_sum("range_size", source_window.orderBy("range")).alias(
                "range_start"
            ),
            F.sum("range_size").over(source_window).alias("source_size"),
        ),
        "source-ranges",
    )
    sources = ranges_df.select("source", "source_size").distinct()
    targets_df = ranges_df.join(
        _compute_targets(sources, weights, fraction, max_epochs), "source", "left"
    )

    size = col("size")
    source_size = greatest("source_size", lit(1))
    target = coalesce("target", lit(0.0))
    budget = F.round(target).cast("long")
    range_window = Window.partitionBy("source", "range").orderBy("key")
    remaining = (
        budget % source_size
        - col("range_start")
        - exclusive_prefix_sum("size", range_window)
    )
    num_sampled = integer_divide(budget, source_size) * size + greatest(
        least(remaining, size), lit(0)
    )
    joined_df = sized_df.join(targets_df, ["source", "range"])
    return unpack_row(
        joined_df,
        size=size,
        source_size=col("source_size"),
        target=target,
        taken=num_sampled,
    )


def expand_epochs(mixed_df: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per sampled document and 0-based `epoch`.

    The document that exhausts a source's budget is truncated after its last sampled word.
    """
    epochs = sequence(lit(0), integer_divide(col("taken") - 1, col("size")).cast("int"))
    remaining = col("taken") - col("epoch") * col("size")
    tokens = regexp_extract_all("text", lit(_WORD_WITH_BLANKS), 0)
    truncated = when(
        remaining < col("size"),
        array_join(F.slice(tokens, 1, remaining.cast("int")), ""),
    )
    exploded_df = mixed_df.withColumn("epoch", explode(when(col("taken") > 0, epochs)))
    return exploded_df.withColumn("text", truncated.otherwise(col("text")))


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to sources sorted by code point, with nulls last."""
    sources = docs.select("source").distinct().withColumn("sources", lit(1))
    ranked_df = with_prefix_sums(sources, [asc_nulls_last("source")], "sources")
    weight_idx = (col("sources_before") % len(weights)).cast("int")
    return ranked_df.select(
        "source", get(lit(list(weights)), weight_idx).alias("weight")
    )


def _source_join_key() -> Column:
    """Encode `source` as a null-safe join key."""
    return coalesce(concat(lit("="), col("source")), lit("")).alias("source")


def _compute_targets(
    sources: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each weighted source's `target`: its weight times a shared scale, up to its cap.

    Sources reach their caps in order of cap-to-weight ratio. Capping too few or too many of them
    underestimates the scale for the rest, so the correct scale is the maximum over all prefixes.
    """
    totals_df = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted_df = sources.join(totals_df.filter(col("weight") > 0), "source", "left")
    capped_df = weighted_df.withColumn("cap", col("source_size") * max_epochs)
    sort_cols = [(col("cap") / col("weight")).asc_nulls_last(), col("source")]
    cumulative_df = with_prefix_sums(capped_df, sort_cols, "cap", "weight")

    total_words, total_weight = cumulative_df.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cumulative_df = cumulative_df.filter(isnotnull("weight"))
    remaining_words = lit(total_words) * fraction - col("cap_before")
    (scale,) = cumulative_df.agg(
        F.max(try_divide(remaining_words, lit(total_weight) - col("weight_before")))
    ).first()
    return cumulative_df.select(
        "source", least("cap", col("weight") * scale).alias("target")
    )
