"""Reports grouped by search term or by term family (a term and its descendants)."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, count, count_if, explode

from simmerpot.operators.enrich import with_elapsed_total, with_times
from simmerpot.operators.ranking import top_per_group
from simmerpot.operators.reports import average_from_totals, recipe_total_aggs
from simmerpot.operators.terms import with_term_ids
from simmerpot.sources.scratch import materialize

# Each term has one parent, so a traversal can only cycle by returning to its starting term.
_FAMILY_MEMBERS_SQL = """
WITH RECURSIVE members(family_id, term_id, term) MAX RECURSION LEVEL 1000000 AS (
    SELECT term_id, term_id, term FROM {terms}
    UNION ALL
    SELECT members.family_id, child.term_id, child.term
    FROM members JOIN {terms} AS child ON child.parent_id = members.term_id
    WHERE child.term_id <> members.family_id
)
SELECT * FROM members LIMIT ALL
"""


def totals_by_term(
    recipes: DataFrame, terms: DataFrame, *, empty_matches_all: bool = False
) -> DataFrame:
    """Compute totals of matching recipes per `term_id` and difficulty in a single scan."""
    tagged = with_term_ids(
        with_times(recipes), terms, empty_matches_all=empty_matches_all
    )
    matches = tagged.select(
        explode("term_ids").alias("term_id"), "difficulty", "total_cook_time"
    )
    return matches.groupBy("term_id", "difficulty").agg(*recipe_total_aggs())


def family_members(terms: DataFrame) -> DataFrame:
    """Return the transitive closure: each term, as `family_id`, with itself and all descendants.

    An unknown parent ends a path, and terms in a cycle belong to each other's families.
    """
    return terms.sparkSession.sql(_FAMILY_MEMBERS_SQL, terms=terms)


def average_by_family(recipes: DataFrame, terms: DataFrame) -> DataFrame:
    """Build the difficulty report for each term, over recipes that match any term in its family."""
    members = family_members(terms).select(col("family_id").alias("term_id"), "term")
    totals = totals_by_term(recipes, materialize(members, "families"))
    return totals.join(terms, "term_id").select(
        "term_id", "difficulty", "term", "recipe_count", average_from_totals()
    )


def quickest_by_term(recipes: DataFrame, terms: DataFrame, limit: int = 5) -> DataFrame:
    """Return the `limit` recipes with the shortest positive elapsed time for each term."""
    sort_cols = ["total_minutes", "recipe_id"]

    def take_top_per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matches = (
                batch.sort_values(sort_cols).explode("term_id").dropna(subset="term_id")
            )
            yield matches.groupby("term_id").head(limit)

    timed = with_elapsed_total(recipes).where(col("total_minutes") > 0)
    tagged = with_term_ids(timed, terms, output="term_id").select(
        "term_id", *sort_cols, "name"
    )
    # A per-batch top-N avoids sorting every match of every term, which would dominate the runtime.
    candidates = tagged.mapInPandas(
        take_top_per_batch,
        "term_id bigint, total_minutes bigint, recipe_id bigint, name string",
    )
    quickest = top_per_group(candidates, ["term_id"], sort_cols, limit, "quick_rank")
    return quickest.select(
        "term_id", "quick_rank", "recipe_id", "name", "total_minutes"
    )


def compare_whole_words(recipes: DataFrame, terms: DataFrame) -> DataFrame:
    """Count the recipes that match each term: in total, as a whole word, and only as a substring."""
    tagged = with_term_ids(
        with_term_ids(recipes, terms), terms, output="words", whole_words=True
    )
    counts = (
        tagged.select(explode("term_ids").alias("term_id"), "words")
        .groupBy("term_id")
        .agg(
            count("*").alias("match_count"),
            count_if(array_contains("words", col("term_id"))).alias("whole_word_count"),
        )
    )
    return (
        terms.select("term_id", "term")
        .join(counts, "term_id", "left")
        .fillna(0, ["match_count", "whole_word_count"])
        .withColumn("inside_only_count", col("match_count") - col("whole_word_count"))
    )
