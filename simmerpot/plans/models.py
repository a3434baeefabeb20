"""Machine learning queries over the exported recipes."""

from pyspark.sql import DataFrame, SparkSession

from simmerpot.learning.dish_kinds import cluster_by_terms
from simmerpot.learning.food_names import extract_food_names, propose_terms
from simmerpot.learning.from_words import impute_cook_times, predict_difficulties
from simmerpot.learning.substitutes import learn_substitutes
from simmerpot.learning.time_effects import estimate_time_effects
from simmerpot.sources.tables import read_recipes, read_terms


def predict_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict difficulty from title and ingredients for recipes rated easy due to bad durations."""
    return predict_difficulties(read_recipes(spark, data_dir))


def impute_cook_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid cook times from the title and ingredients."""
    return impute_cook_times(read_recipes(spark, data_dir))


def ingredient_time_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minutes each ingredient adds to a recipe, controlling for other ingredients."""
    return estimate_time_effects(
        read_recipes(spark, data_dir), read_terms(spark, data_dir)
    )


def cluster_recipes(spark: SparkSession, data_dir: str, kinds: int = 16) -> DataFrame:
    """Cluster recipes into dish types by their ingredients."""
    return cluster_by_terms(
        read_recipes(spark, data_dir), read_terms(spark, data_dir), kinds
    )


def ingredient_substitutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each term, find substitutes used in similar contexts that rarely co-occur with it."""
    return learn_substitutes(read_recipes(spark, data_dir), read_terms(spark, data_dir))


def discover_ingredient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the food name from each distinct ingredient line, without amount, brand or notes."""
    return extract_food_names(
        read_recipes(spark, data_dir), read_terms(spark, data_dir)
    )


def propose_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent food names that are missing from the search term list."""
    return propose_terms(discover_ingredient_names(spark, data_dir))
