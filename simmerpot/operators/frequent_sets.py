"""Level-wise frequent itemset mining (Agrawal and Shafer, 1996; Han et al., 1997).

Itemsets grow by one term per pass. Recipes and candidates are hash-partitioned into bounded blocks.
Each task counts one candidate block against one recipe block, and the partial counts are summed.
MLlib's FP-growth would instead collect all recipes containing a term into one tree in one task.
"""

import math
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    element_at,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from simmerpot.operators.terms import with_term_ids
from simmerpot.sources.scratch import Workspace, materialize

_RECIPES_PER_BLOCK = 1_000_000
_CANDIDATES_PER_STEP = 1_024


def frequent_term_sets(
    recipes: DataFrame,
    terms: DataFrame,
    min_count: int = 50,
    min_support: Fraction = Fraction(1, 100),
    candidates_per_block: int = 250_000,
) -> DataFrame:
    """Find term sets used by at least `min_count` recipes and `min_support` of all recipes.

    Returns the `term_ids`, sorted ascending, and the `recipe_count` of each set.
    """
    with Workspace(recipes.sparkSession, "frequent-sets") as workspace:
        tagged = with_term_ids(recipes, terms)
        baskets = workspace.store(
            tagged.select("term_ids", xxhash64("recipe_id").alias("draw"))
        )
        num_baskets = baskets.count()
        threshold = max(min_count, math.ceil(min_support * num_baskets))
        parallelism = recipes.sparkSession.sparkContext.defaultParallelism
        num_basket_blocks = max(
            math.ceil(num_baskets / _RECIPES_PER_BLOCK), parallelism
        )

        def store_frequent_sets(counts: DataFrame) -> DataFrame:
            totals = counts.groupBy("term_ids").agg(
                F.sum("recipe_count").alias("recipe_count")
            )
            return workspace.store(totals.filter(col("recipe_count") >= threshold))

        occurrences = baskets.select(
            explode("term_ids").alias("id"), lit(1).alias("recipe_count")
        )
        levels = [store_frequent_sets(occurrences.withColumn("term_ids", array("id")))]
        while num_candidates := (
            candidates := _generate_candidates(levels[-1])
        ).count():
            block_counts = num_basket_blocks, math.ceil(
                num_candidates / candidates_per_block
            )
            eligible = baskets.filter(size("term_ids") > len(levels))
            levels.append(
                store_frequent_sets(
                    _count_in_blocks(eligible, candidates, *block_counts)
                )
            )
        return materialize(reduce(DataFrame.union, levels), "frequent-sets")


def _generate_candidates(itemsets: DataFrame) -> DataFrame:
    """Generate candidates by merging pairs of itemsets that differ only in their last term."""
    prefix = F.slice("term_ids", 1, size("term_ids") - 1)
    suffixes = itemsets.select(
        prefix.alias("stem"), element_at("term_ids", -1).alias("last")
    )
    pairs = suffixes.join(suffixes.toDF("stem", "added"), "stem").filter(
        col("last") < col("added")
    )
    return pairs.select(concat("stem", array("last", "added")).alias("term_ids"))


def _count_in_blocks(
    baskets: DataFrame,
    candidates: DataFrame,
    num_basket_blocks: int,
    num_candidate_blocks: int,
) -> DataFrame:
    def explode_block_ids(num_blocks: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))

    def group_by_block(df: DataFrame, *block_ids: Column):
        keys = ("basket_block", "candidate_block")
        return df.select(*block_ids, "term_ids").toDF(*keys, "term_ids").groupBy(*keys)

    candidate_block = pmod(xxhash64("term_ids"), num_candidate_blocks)
    return (
        group_by_block(
            baskets,
            pmod("draw", num_basket_blocks),
            explode_block_ids(num_candidate_blocks),
        )
        .cogroup(
            group_by_block(
                candidates, explode_block_ids(num_basket_blocks), candidate_block
            )
        )
        .applyInArrow(_count_candidates, "term_ids array<bigint>, recipe_count bigint")
    )


def _count_candidates(baskets: pa.Table, candidates: pa.Table) -> pa.Table:
    """Count the baskets containing each candidate itemset, omitting zero counts."""
    itemsets = candidates["term_ids"].combine_chunks().cast(pa.list_(pa.int64()))
    term_ids, term_indices = np.unique(
        itemsets.flatten().to_numpy(), return_inverse=True
    )
    counts = np.zeros(len(itemsets), np.int64)
    for batch in baskets.to_batches(10_000):
        bitmaps = _build_bitmaps(batch["term_ids"], term_ids)
        for start in range(0, len(itemsets), _CANDIDATES_PER_STEP):
            chunk = slice(start, start + _CANDIDATES_PER_STEP)
            matches = np.bitwise_and.reduce(
                bitmaps[term_indices.reshape(len(itemsets), -1)[chunk].T]
            )
            counts[chunk] += np.bitwise_count(matches).sum(axis=1, dtype=np.int64)
    return pa.table({"term_ids": itemsets, "recipe_count": counts}).filter(counts > 0)


def _build_bitmaps(baskets: pa.ListArray, term_ids: np.ndarray) -> np.ndarray:
    """Build a basket membership bitmap of 64-bit words for each of the ascending `term_ids`."""
    basket_terms = baskets.flatten().to_numpy()
    basket_indices = baskets.value_parent_indices().to_numpy()
    mask = np.isin(basket_terms, term_ids)
    bits = np.zeros((len(term_ids), math.ceil(len(baskets) / 64) * 64), bool)
    bits[np.searchsorted(term_ids, basket_terms[mask]), basket_indices[mask]] = True
    return np.packbits(bits, axis=1).view(np.uint64)
