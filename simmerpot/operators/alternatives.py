"""Suggest easy recipes as alternatives to hard ones."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, size, when

from simmerpot.functions.columns import with_column_no_pushdown
from simmerpot.functions.difficulty import HARD, MEDIUM
from simmerpot.operators.enrich import filter_valid_durations
from simmerpot.operators.similar_sets import find_similar
from simmerpot.operators.skew import salted_join
from simmerpot.operators.terms import with_term_ids
from simmerpot.sources.scratch import Workspace, materialize


def suggest_alternatives(
    recipes: DataFrame, terms: DataFrame, min_similarity: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Match each hard recipe to an easy recipe with a similar term set, if one exists.

    Only recipes with valid cook and prep times are considered. `similarity` is the Jaccard
    similarity of the two term sets. Identical term sets are deduplicated before the search.
    """
    difficulty = col("difficulty")
    flagged = with_column_no_pushdown(
        filter_valid_durations(recipes),
        "seeks",
        when(difficulty != MEDIUM, difficulty == HARD),
    )
    term_sets = with_term_ids(flagged.filter(isnotnull("seeks")), terms, output="items")
    with Workspace(recipes.sparkSession, "baskets") as workspace:
        term_sets = workspace.store(
            term_sets.filter(size("items") > 0).select("recipe_id", "seeks", "items")
        )
        grouped = term_sets.groupBy("seeks", "items")
        distinct_sets = workspace.store(
            grouped.agg(F.min("recipe_id").alias("id"), count("*").alias("uses"))
        )
        matches = find_similar(distinct_sets.drop("uses"), min_similarity)
        matched_sets = distinct_sets.filter("seeks").join(matches, "id").drop("seeks")
        hard_recipes = term_sets.filter("seeks")
        hard_recipes = salted_join(
            hard_recipes, matched_sets, ["items"], "recipe_id", counted_in="uses"
        )
        alternative_id = col("match_id").alias("alternative_id")
        return materialize(
            hard_recipes.select("recipe_id", alternative_id, "similarity"),
            "alternatives",
        )
