"""Queries that analyse the exported recipes by search term."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from simmerpot.operators.alternatives import suggest_alternatives
from simmerpot.operators.frequent_sets import frequent_term_sets
from simmerpot.operators.pairs import term_pairs
from simmerpot.operators.term_reports import (
    average_by_family,
    compare_whole_words,
    quickest_by_term,
)
from simmerpot.sources.tables import read_recipes, read_terms


def whole_word_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each term matches only as a substring, such as "beef" in "beefsteak"."""
    return compare_whole_words(
        read_recipes(spark, data_dir), read_terms(spark, data_dir)
    )


def quickest_per_term(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the quickest recipes for each term."""
    return quickest_by_term(
        read_recipes(spark, data_dir), read_terms(spark, data_dir), count
    )


def ingredient_family_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingredient report for each term family, so that beef also matches brisket."""
    return average_by_family(read_recipes(spark, data_dir), read_terms(spark, data_dir))


def ingredient_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring ingredient pairs and their lift."""
    return term_pairs(read_recipes(spark, data_dir), read_terms(spark, data_dir))


def frequent_ingredient_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of terms, with a minimum support of both 50 recipes and 1%."""
    itemsets = frequent_term_sets(
        read_recipes(spark, data_dir), read_terms(spark, data_dir)
    )
    return itemsets.select(
        array_join(col("term_ids").cast("array<string>"), ",").alias("term_ids"),
        size("term_ids").alias("set_size"),
        "recipe_count",
    )


def easy_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an easy recipe with similar ingredients for each hard recipe, if one exists."""
    return suggest_alternatives(
        read_recipes(spark, data_dir), read_terms(spark, data_dir)
    )
