"""Approximate queries using sketches and samples, for datasets too large to aggregate exactly."""

from pyspark.sql import DataFrame, SparkSession

from simmerpot.operators import samples, sketches
from simmerpot.sources.tables import read_recipes, lowercase_recipe_columns


def approx_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, p90 and p99 total cooking time for each site."""
    return sketches.site_quantile_estimates(read_recipes(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URL and ingredient line counts, per difficulty and overall."""
    return sketches.distinct_estimates(read_recipes(spark, data_dir))


def approx_frequent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingredient lines that make up at least 0.1% of all lines, with estimated counts."""
    return sketches.estimate_frequent_lines(read_recipes(spark, data_dir))


def sampled_difficulty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the difficulty report from a deterministic 10% sample of the recipes."""
    return samples.report_from_sample(read_recipes(spark, data_dir))


def error_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to five invalid cook times per site, so large sites do not dominate the sample."""
    return lowercase_recipe_columns(
        samples.sample_errors_by_site(read_recipes(spark, data_dir))
    )
