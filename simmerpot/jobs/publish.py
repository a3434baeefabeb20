"""Publish all enriched recipes as a table partitioned by publication year."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from simmerpot.functions.dates import UNKNOWN_YEAR, published_year
from simmerpot.functions.difficulty import difficulty
from simmerpot.operators.enrich import enrich
from simmerpot.operators.reports import average_from_totals, recipe_total_aggs
from simmerpot.sources.files import join_path
from simmerpot.sources.sinks import overwrite_partitions, write_table

YEAR_COLUMN = "published_year"


def publish(recipes: DataFrame, path: str) -> None:
    """Write the full table."""
    write_table(_rebalance_by_year(recipes), path, YEAR_COLUMN)


def rebuild_year(recipes: DataFrame, path: str, year: str) -> None:
    """Overwrite only the given year's partition, even if the new data is empty.

    If the rebuild fails, the existing partition is preserved.
    """
    if not re.fullmatch(f"[0-9]{{4}}|{UNKNOWN_YEAR}", year):
        raise ValueError(f"year must be four digits or {UNKNOWN_YEAR!r}, not {year!r}")
    if year != UNKNOWN_YEAR:
        # Unlike the exact filter below, this predicate can be pushed down to the Parquet scan.
        recipes = recipes.filter(col("datePublished").startswith(year))
    year_recipes = recipes.filter(published_year("datePublished") == year)
    if year_recipes.isEmpty():
        write_table(
            enrich(year_recipes).limit(0), join_path(path, f"{YEAR_COLUMN}={year}")
        )
    else:
        overwrite_partitions(_rebalance_by_year(year_recipes), path, YEAR_COLUMN)


def summarise_published(spark: SparkSession, path: str) -> DataFrame:
    """Return the published recipe count and average total cook time per year and difficulty."""
    published = spark.read.schema(f"total_cook_time int, {YEAR_COLUMN} string").parquet(
        str(path)
    )
    grouped = published.groupBy(
        YEAR_COLUMN, difficulty("total_cook_time").alias("difficulty")
    )
    return grouped.agg(*recipe_total_aggs()).select(
        YEAR_COLUMN, "difficulty", "recipe_count", average_from_totals()
    )


def _rebalance_by_year(recipes: DataFrame) -> DataFrame:
    """Enrich recipes, coalescing small years and splitting large ones to balance file sizes."""
    with_year = recipes.withColumn(YEAR_COLUMN, published_year("datePublished"))
    return enrich(with_year.hint("rebalance", YEAR_COLUMN))
