"""Queries that search the exported recipes and parse their ingredient lists."""

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from simmerpot.functions.text import is_heading, split_lines
from simmerpot.operators import filters, lines
from simmerpot.operators.enrich import with_times
from simmerpot.sources.settings import DEFAULT_TERM
from simmerpot.sources.tables import read_recipes


def filter_ingredient(
    spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return recipes that contain `term` in any ingredient line."""
    matches = filters.filter_by_ingredient(read_recipes(spark, data_dir), term)
    return matches.select("recipe_id", "name", "url", "ingredients")


def search_with_exclusions(
    spark: SparkSession,
    data_dir: str,
    required: Iterable[str] = ("beef", "onion"),
    forbidden: Iterable[str] = ("peanut", "milk", "wine"),
    max_minutes: int = 60,
) -> DataFrame:
    """Return recipes within `max_minutes` that have all required and no forbidden ingredients."""
    matches = filters.search(
        read_recipes(spark, data_dir), required, forbidden, max_minutes
    )
    return matches.select("recipe_id", "name", "total_cook_time")


def recipes_with_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipes whose ingredient list contains section headings."""
    recipes = read_recipes(spark, data_dir).withColumn(
        "lines", split_lines("ingredients")
    )
    return filters.where_any(recipes, "lines", is_heading).select("recipe_id", "name")


def recipes_with_unbalanced_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipes with unbalanced parentheses in an ingredient line, a sign of a bad scrape."""
    recipes = read_recipes(spark, data_dir).withColumn(
        "lines", split_lines("ingredients")
    )
    return filters.where_any_python(recipes, "lines", _is_unbalanced).select(
        "recipe_id", "name"
    )


def values_above_limit(
    spark: SparkSession, data_dir: str, limit: float = filters.DEFAULT_LIMIT
) -> DataFrame:
    """Return total times and numeric yields above `limit`, one row per recipe and field."""
    recipes = with_times(read_recipes(spark, data_dir))
    numeric_columns = [
        filters.numeric_value(recipes, name).cast("double").alias(name.lower())
        for name in ("total_cook_time", "recipeYield")
    ]
    unpivoted = recipes.select("recipe_id", *numeric_columns).unpivot(
        "recipe_id", None, "field_name", "field_value"
    )
    return filters.where_above(unpivoted, "field_value", limit)


def split_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode ingredient lists into one numbered row per line, preserving the original text."""
    return lines.explode_ingredient_lines(read_recipes(spark, data_dir), "recipe_id")


def ingredient_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ingredient line's leading quantity as a number, for scaling and shopping lists."""
    return lines.parse_line_amounts(read_recipes(spark, data_dir), "recipe_id")


def common_ingredient_lines(
    spark: SparkSession, data_dir: str, count: int = 50
) -> DataFrame:
    """Return the most frequent ingredient lines for each difficulty level."""
    return lines.most_common_lines(read_recipes(spark, data_dir), count)


def _is_unbalanced(line: str) -> bool:
    if "(" not in line:
        return ")" in line
    depths = list(accumulate(1 if char == "(" else -1 for char in line if char in "()"))
    return min(depths) < 0 or depths[-1] != 0
