"""Queries that track page changes using the recipe export and the update feed."""

from pyspark.sql import DataFrame, SparkSession

from simmerpot.jobs.catalog import Catalog
from simmerpot.jobs.history import DifficultyHistory
from simmerpot.operators.catalog import changes_by_page, report_by_day
from simmerpot.operators.enrich import with_times
from simmerpot.operators.feed import lateness_by_day, split_by_arrival
from simmerpot.operators.links import link_groups
from simmerpot.sources.scratch import scratch_folder
from simmerpot.sources.tables import read_recipes, read_updates


def upsert_catalog(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Upsert the feed into a stored catalog and return the current recipe for each URL."""
    catalog = Catalog(spark, scratch_folder(spark, "catalog"))
    catalog.create(read_recipes(spark, data_dir))
    for batch in split_by_arrival(read_updates(spark, data_dir), batches):
        catalog.merge(batch)
    return with_times(catalog.read()).select(
        "url", "recipe_id", "update_id", "name", "total_cook_time", "difficulty"
    )


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change type, changed fields and difficulty change for each page in the feed."""
    return changes_by_page(read_recipes(spark, data_dir), read_updates(spark, data_dir))


def daily_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difficulty report for the live catalog as of the end of each day."""
    return report_by_day(read_recipes(spark, data_dir), read_updates(spark, data_dir))


def difficulty_history(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Build and return a history table of each page's difficulty, with validity periods."""
    history = DifficultyHistory(spark, scratch_folder(spark, "history"))
    for batch in split_by_arrival(read_updates(spark, data_dir), batches):
        history.apply(batch)
    return history.read()


def late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure redelivered, late and out-of-order updates to tell when a daily report is final."""
    return lateness_by_day(read_updates(spark, data_dir))


def linked_recipe_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate records of the same recipe, whether refetched or reposted on other sites."""
    return link_groups(read_recipes(spark, data_dir))
