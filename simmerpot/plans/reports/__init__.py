"""Reports on the total cooking time of the exported recipes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from simmerpot.operators import distributions, reports
from simmerpot.operators.filters import filter_by_ingredient
from simmerpot.sources.scratch import scratch_folder
from simmerpot.sources.settings import DEFAULT_TERM
from simmerpot.sources.sinks import read_report, write_report
from simmerpot.sources.tables import read_recipes


def ingredient_report(
    spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return the average total time by difficulty for recipes containing an ingredient."""
    return reports.average_by_difficulty(
        filter_by_ingredient(read_recipes(spark, data_dir), term)
    )


def difficulty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the average total time by difficulty for all recipes to CSV and read it back."""
    path = scratch_folder(spark, "difficulty-report")
    write_report(reports.average_by_difficulty(read_recipes(spark, data_dir)), path)
    return read_report(spark, path)


def count_matching(
    spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Count the recipes containing an ingredient."""
    matches = filter_by_ingredient(read_recipes(spark, data_dir), term)
    return matches.agg(count("*").alias("match_count"))


def difficulty_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difficulty report by site and publication year, with all subtotals."""
    return reports.cube_by_site_and_year(read_recipes(spark, data_dir))


def ingredient_trend(
    spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return an ingredient's monthly recipe count, cooking time and rolling 12-month share."""
    return reports.monthly_trend(read_recipes(spark, data_dir), term)


def servings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average total time by number of servings, parsed from the recipe yield."""
    return reports.average_by_servings(read_recipes(spark, data_dir))


def distinct_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difficulty report deduplicated by URL, with counts of dropped records."""
    return reports.average_by_distinct_page(read_recipes(spark, data_dir))


def day_wrap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how difficulty levels would change if whole days were not dropped from durations."""
    return reports.effect_of_counting_days(read_recipes(spark, data_dir))


def total_time_percentiles(
    spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Return the exact median and upper percentiles of total time by difficulty.

    These are less sensitive to very long recipes than the mean.
    """
    return distributions.percentiles_by_difficulty(read_recipes(spark, data_dir), term)


def total_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recipes in five-minute bins of total time, to compare with difficulty thresholds."""
    return distributions.time_histogram(read_recipes(spark, data_dir))


def time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipes whose total time parses but is a high outlier for their site."""
    return distributions.unusually_long(read_recipes(spark, data_dir))
