"""Compute term co-occurrence across recipes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, contains, lit, lower, size

from simmerpot.operators.gram import gram_matrix
from simmerpot.operators.terms import with_term_ids
from simmerpot.sources.scratch import materialize


def term_pairs(
    recipes: DataFrame,
    terms: DataFrame,
    min_count: int = 5,
    *,
    whole_words: bool = False,
) -> DataFrame:
    """Return counts and lift for term pairs that co-occur in at least `min_count` recipes.

    Lift is the ratio of observed co-occurrences to those expected by chance. Pairs where one term
    is a substring of the other are excluded, since they co-occur by construction.
    """
    counts = _count_cooccurrences(
        with_term_ids(recipes, terms, whole_words=whole_words)
    )
    is_self_pair = col("term_id_a") == col("term_id_b")
    term_counts = counts.filter(is_self_pair).join(
        terms, col("term_id_a") == col("term_id")
    )

    pairs = counts.filter(~is_self_pair & (col("pair_count") >= min_count))
    for side in "ab":
        side_counts = term_counts.select(
            col("term_id").alias(f"term_id_{side}"),
            col("pair_count").alias(f"count_{side}"),
            lower("term").alias(f"text_{side}"),
        )
        pairs = pairs.join(side_counts, f"term_id_{side}")
    is_substring = contains("text_a", "text_b") | contains("text_b", "text_a")
    pair_count, count_a = (
        col(name).cast("double") for name in ("pair_count", "count_a")
    )
    lift = pair_count * recipes.count() / (count_a * col("count_b"))
    return pairs.filter(~is_substring).select(
        "term_id_a", "term_id_b", "pair_count", "count_a", "count_b", lift.alias("lift")
    )


def _count_cooccurrences(tagged: DataFrame) -> DataFrame:
    """Count recipes per pair of term IDs a <= b. A self-pair holds the term's own recipe count."""
    products = gram_matrix(tagged, "term_ids", array_repeat(lit(1), size("term_ids")))
    counts = products.withColumn("product", col("product").cast("long"))
    return materialize(
        counts.toDF("term_id_a", "term_id_b", "pair_count"), "term-pairs"
    )
