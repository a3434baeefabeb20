"""List duration parse errors, count them by site, and group them by pattern."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    regexp_replace,
    when,
)

from simmerpot.functions.difficulty import mean_minutes
from simmerpot.functions.durations import ERROR, is_duration
from simmerpot.operators.enrich import DURATION_FIELDS, with_times


def error_records(enriched: DataFrame, field: str = "cookTime") -> DataFrame:
    """Return the name, raw text and parse result of recipes whose `field` failed to parse."""
    result_col = f"{field}Processed"
    errors = enriched.filter(col(result_col)["transform_status"] == ERROR)
    return errors.select("name", field, result_col)


def duration_texts(recipes: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot both durations into rows of `keep_cols`, lowercase `field_name` and `raw_text`."""
    duration_cols = [col(field).alias(field.lower()) for field in DURATION_FIELDS]
    return recipes.unpivot(list(keep_cols), duration_cols, "field_name", "raw_text")


def failed_durations(recipes: DataFrame, *keep_cols: str) -> DataFrame:
    """Return the `duration_texts` rows whose text is null, blank or not ISO 8601."""
    return duration_texts(recipes, *keep_cols).filter(~is_duration("raw_text"))


def first_errors(
    recipes: DataFrame, limit: int, tie_breaker: str, field: str = "cookTime"
) -> DataFrame:
    """Return the first `limit` parse errors in `field`, by name, raw text and `tie_breaker`."""
    errors = recipes.filter(~is_duration(field)).select("name", field, tie_breaker)
    return errors.orderBy(*map(asc_nulls_last, errors.columns)).limit(limit)


def numbered_preview(recipes: DataFrame, limit: int) -> DataFrame:
    """Return the `first_errors` for cook time with a 1-based `preview_rank`."""
    errors = first_errors(recipes, limit, "recipe_id")
    row_number = F.row_number().over(
        Window.orderBy(*map(asc_nulls_last, errors.columns))
    )
    return errors.select(
        row_number.alias("preview_rank"), "recipe_id", "name", "cookTime"
    )


def error_rates_by_site(recipes: DataFrame) -> DataFrame:
    """Compute each site's parse error metrics and mean time with and without invalid recipes."""
    is_valid = isnotnull("cook_minutes") & isnotnull("prep_minutes")
    return (
        with_times(recipes)
        .groupBy("site")
        .agg(
            count("*").alias("recipe_count"),
            count_if(isnull("cook_minutes")).alias("cook_error_count"),
            count_if(isnull("prep_minutes")).alias("prep_error_count"),
            (count_if(~is_valid) / count("*")).alias("error_share"),
            mean_minutes("total_cook_time").alias("avg_total_all"),
            mean_minutes(when(is_valid, col("total_cook_time"))).alias(
                "avg_total_valid"
            ),
        )
    )


def count_error_patterns(recipes: DataFrame) -> DataFrame:
    """Count invalid durations by field and text pattern, masking each number as 9."""
    pattern = regexp_replace("raw_text", r"\d+", "9")
    return (
        failed_durations(recipes, "site")
        .groupBy("field_name", pattern.alias("shape"))
        .agg(
            count("*").alias("error_count"),
            count_distinct("site").alias("site_count"),
            F.min("raw_text").alias("example_text"),
        )
    )
