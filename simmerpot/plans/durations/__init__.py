"""Queries that parse the durations of exported recipes and report parse errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from simmerpot.functions.columns import with_column_no_pushdown
from simmerpot.functions.durations import (
    ERROR,
    minutes_within_hour,
    zero_if_null,
    parse_status,
    wrapped_minutes,
)
from simmerpot.operators import errors, repairs
from simmerpot.operators.enrich import enrich, flatten_enriched, with_times
from simmerpot.sources.tables import read_recipes, lowercase_recipe_columns


def enrich_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe with its ingredient line count, both parsed durations and their total."""
    return flatten_enriched(enrich(read_recipes(spark, data_dir)), "recipe_id", "name")


def classify_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe's total time and difficulty: easy, medium or hard."""
    timed = with_times(read_recipes(spark, data_dir))
    return timed.select("recipe_id", "total_cook_time", "difficulty")


def normalize_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each duration to a status and whole minutes, dropping whole days. Errors become zero."""
    raw_durations = errors.duration_texts(read_recipes(spark, data_dir), "recipe_id")
    return raw_durations.withColumn("minutes", wrapped_minutes("raw_text")).select(
        "recipe_id", "field_name", *_status_and_value("transform_status", "minutes")
    )


def duration_minute_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cook time in minutes modulo 60, including fractional minutes."""
    recipes = read_recipes(spark, data_dir)
    parsed = recipes.withColumn("minute_part", minutes_within_hour("cookTime"))
    return parsed.select(
        "recipe_id", *_status_and_value("transform_status", "minute_part")
    )


def elapsed_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return durations, total and difficulty including whole days, so a two-day recipe is not easy."""
    return with_times(read_recipes(spark, data_dir), wrap_days=False).select(
        "recipe_id",
        *_status_and_value("cook_status", "cook_minutes"),
        *_status_and_value("prep_status", "prep_minutes"),
        col("total_cook_time").alias("total_minutes"),
        "difficulty",
    )


def zero_minute_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strings treated as zero minutes: parse errors and valid values like PT, PT24H and P25M."""
    grouped = errors.duration_texts(read_recipes(spark, data_dir)).groupBy("raw_text")
    counts = grouped.agg(count("*").alias("use_count"))
    parsed = with_column_no_pushdown(counts, "minutes", wrapped_minutes("raw_text"))
    return parsed.filter(zero_if_null("minutes") == 0).select(
        "raw_text", parse_status("minutes").alias("transform_status"), "use_count"
    )


def duration_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cook time and prep time that fails to parse, with its recipe and raw text."""
    failed = errors.failed_durations(read_recipes(spark, data_dir), "recipe_id", "name")
    return failed.select("recipe_id", "field_name", "name", "raw_text").withColumns(
        {"transform_status": lit(ERROR), "minutes": lit(0)}
    )


def cook_time_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, raw text and parse result of enriched recipes with an invalid cook time."""
    return _flat_error_records(read_recipes(spark, data_dir), "cookTime")


def prep_time_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, raw text and parse result of enriched recipes with an invalid prep time."""
    return _flat_error_records(read_recipes(spark, data_dir), "prepTime")


def errors_preview(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the first `limit` invalid cook times, ordered deterministically by recipe name."""
    return lowercase_recipe_columns(
        errors.numbered_preview(read_recipes(spark, data_dir), limit)
    )


def site_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duration error rates per site, and how much treating errors as zero lowers the average."""
    return errors.error_rates_by_site(read_recipes(spark, data_dir))


def duration_error_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid durations by format pattern to help prioritize fixes."""
    return errors.count_error_patterns(read_recipes(spark, data_dir))


def repair_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover minutes from invalid but human-readable durations, and report the rule applied."""
    failed = errors.failed_durations(read_recipes(spark, data_dir), "recipe_id")
    return repairs.with_repair(failed).drop("raw_text")


def repaired_difficulty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the difficulty report, correcting for dropped days and errors counted as zero."""
    return repairs.average_after_repair(read_recipes(spark, data_dir))


def _status_and_value(status_col: str, value_col: str) -> tuple[Column, Column]:
    return parse_status(value_col).alias(status_col), zero_if_null(value_col).alias(
        value_col
    )


def _flat_error_records(recipes: DataFrame, field: str) -> DataFrame:
    failed = errors.error_records(enrich(recipes), field)
    flattened = failed.select("name", field, f"{field}Processed.*")
    return lowercase_recipe_columns(flattened).withColumnRenamed("value", "minutes")
