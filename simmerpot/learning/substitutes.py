"""Learn ingredient substitutes from co-occurrence statistics.

A substitute appears in similar contexts to the ingredient it replaces but rarely co-occurs with it:
cod and haddock both appear with lemon and dill, but a recipe uses one or the other.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    collect_list,
    collect_set,
    contains,
    desc,
    isnotnull,
    least,
    lit,
    log,
    lower,
    size,
    sqrt,
    stack,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from simmerpot.operators.gram import gram_matrix
from simmerpot.operators.pairs import term_pairs
from simmerpot.operators.ranking import top_per_group
from simmerpot.operators.term_reports import family_members
from simmerpot.sources.scratch import materialize

# A pair seen n times is weighted by n / (n + _SHRINKAGE), since lift is noisy for rare pairs.
_SHRINKAGE = 5
# Context alone cannot rank stout above bacon as a red wine substitute: all three occur in stews.
_TAXONOMY_WEIGHT = 0.3


def learn_substitutes(
    recipes: DataFrame, terms: DataFrame, count: int = 5, min_evidence: float = 0.8
) -> DataFrame:
    """Return the top `count` substitutes per term whose evidence is at least `min_evidence`.

    `context_similarity` is the cosine similarity of the two terms' context vectors: their positive
    pointwise mutual information (PPMI) with every other term. `together_share` is the fraction of
    the rarer term's recipes that contain both. Evidence is the similarity times
    `1 - together_share`. `score` is the evidence discounted by taxonomy distance, which `kinship`
    summarises. Pairs are excluded if both terms have ancestors but share none. Terms with no
    qualifying substitute are omitted.

    Duplicate terms use their lowest id. The ingredients are scanned once to count pairs; the size
    of all downstream data depends only on the term list.
    """
    unique_terms = terms.groupBy(lower("term").alias("term")).agg(
        F.min("term_id").alias("term_id")
    )
    associations = materialize(
        _compute_associations(term_pairs(recipes, unique_terms, 1, whole_words=True)),
        "company",
    )
    cooccurrences = associations.select(
        "term_id", col("other_id").alias("substitute_id"), "together_share"
    )
    taxonomy = _with_ancestors(terms)
    candidates = (
        _context_similarity(associations)
        .join(cooccurrences, ["term_id", "substitute_id"], "left")
        .fillna(0.0, ["together_share"])
        .join(taxonomy, "term_id")
        .join(taxonomy.toDF("substitute_id", "substitute", "other"), "substitute_id")
    )
    evidence = col("context_similarity") * (1 - col("together_share"))
    ancestor_sets = col("own.families"), col("other.families")
    ancestor_jaccard = try_divide(
        size(array_intersect(*ancestor_sets)), size(array_union(*ancestor_sets))
    )
    relationship = (
        when(col("own.parent_id") == col("other.parent_id"), "sibling")
        .when(ancestor_jaccard > 0, "relative")
        .when(least(*map(size, ancestor_sets)) == 0, "none")
    )
    score = evidence * (1 - _TAXONOMY_WEIGHT * (1 - zeroifnull(ancestor_jaccard)))
    term = lower("term")
    substitute = lower("substitute")
    is_different_food = ~contains(term, substitute) & ~contains(substitute, term)
    valid_candidates = candidates.withColumns(
        {"kinship": relationship, "score": score}
    ).filter(is_different_food & (evidence >= min_evidence) & isnotnull("kinship"))
    order = [desc("score"), "substitute_id"]
    return top_per_group(
        valid_candidates, ["term_id"], order, count, "substitute_rank"
    ).select(
        "term_id",
        "term",
        "substitute_rank",
        "substitute_id",
        "substitute",
        "score",
        "context_similarity",
        "together_share",
        "kinship",
    )


def _with_ancestors(terms: DataFrame) -> DataFrame:
    """Return each term with an `own` struct of its `parent_id` and ancestor ids (`families`)."""
    parents = terms.select("term_id", "parent_id").toDF("family_id", "above")
    ancestors_by_term = (
        family_members(terms).join(parents, "family_id").groupBy("term_id")
    )
    taxonomy = terms.join(
        ancestors_by_term.agg(collect_set("above").alias("families")), "term_id"
    )
    ancestry = struct("parent_id", "families").alias("own")
    return materialize(taxonomy.select("term_id", "term", ancestry), "lineages")


def _compute_associations(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions, with its shrinkage-weighted PMI as `tie`."""
    pair_count = col("pair_count")
    return pairs.select(
        _stack_both_directions("term_id_a", "term_id_b").alias("term_id", "other_id"),
        (log("lift") * pair_count / (pair_count + _SHRINKAGE)).alias("tie"),
        (pair_count / least("count_a", "count_b")).alias("together_share"),
    )


def _context_similarity(associations: DataFrame) -> DataFrame:
    """Compute the cosine similarity of PPMI vectors for term pairs that share a context term."""
    l2_norm = sqrt(F.sum(col("tie") ** 2).over(Window.partitionBy("term_id")))
    contexts = (
        associations.filter(col("tie") > 0)
        .withColumn("weight", col("tie") / l2_norm)
        .groupBy("other_id")
        .agg(collect_list(struct("term_id", "weight")).alias("ties"))
    )
    # Round away floating-point noise from summation order so equal scores rank deterministically.
    return gram_matrix(contexts, "ties.term_id", "ties.weight").select(
        _stack_both_directions("a", "b").alias("term_id", "substitute_id"),
        F.round("product", 6).alias("context_similarity"),
    )


def _stack_both_directions(left_column: str, right_column: str) -> Column:
    return stack(lit(2), left_column, right_column, right_column, left_column)
