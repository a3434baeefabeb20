"""Add parsed durations, total time and difficulty to recipes. No row is dropped or merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, isnotnull

from simmerpot.functions.columns import with_column_no_pushdown
from simmerpot.functions.difficulty import (
    DEFAULT_THRESHOLDS,
    DifficultyThresholds,
    difficulty,
)
from simmerpot.functions.durations import (
    elapsed_minutes,
    is_duration,
    zero_if_null,
    parse_result,
    wrapped_minutes,
)
from simmerpot.functions.text import split_lines

DURATION_FIELDS = ("cookTime", "prepTime")
DERIVED_COLUMNS = (
    "ingredientsProcessed",
    "cookTimeProcessed",
    "prepTimeProcessed",
    "total_cook_time",
)


def enrich(recipes: DataFrame, *, wrap_days: bool = True) -> DataFrame:
    """Add the four derived columns included in stored tables.

    These are the ingredient lines, a struct of parse status and minutes for each duration, and the
    total minutes, where an invalid duration counts as zero. Whole days are dropped from each
    duration unless `wrap_days` is false.
    """
    parse_minutes = wrapped_minutes if wrap_days else elapsed_minutes
    lines, cook, prep, total = DERIVED_COLUMNS
    parsed = recipes.withColumns(
        {
            lines: split_lines("ingredients"),
            cook: parse_minutes("cookTime"),
            prep: parse_minutes("prepTime"),
        }
    )
    return parsed.withColumns(
        {
            cook: parse_result(cook),
            prep: parse_result(prep),
            total: _total(cook, prep, wrap_days),
        }
    )


def flatten_enriched(enriched: DataFrame, *keep_cols: str) -> DataFrame:
    """Select `keep_cols` followed by the derived columns flattened to scalars."""
    return enriched.select(
        *keep_cols,
        array_size("ingredientsProcessed").alias("ingredient_count"),
        col("cookTimeProcessed.transform_status").alias("cook_status"),
        col("cookTimeProcessed.value").alias("cook_minutes"),
        col("prepTimeProcessed.transform_status").alias("prep_status"),
        col("prepTimeProcessed.value").alias("prep_minutes"),
        "total_cook_time",
    )


def with_times(
    recipes: DataFrame,
    *,
    wrap_days: bool = True,
    bands: DifficultyThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the time and difficulty columns used by the reports.

    These are `cook_minutes` and `prep_minutes` (null if parsing fails), `total_cook_time` as in
    `enrich`, and `difficulty`.
    """
    parse_minutes = wrapped_minutes if wrap_days else elapsed_minutes
    total = _total("cook_minutes", "prep_minutes", wrap_days)
    return recipes.withColumns(
        {
            "cook_minutes": parse_minutes("cookTime"),
            "prep_minutes": parse_minutes("prepTime"),
        }
    ).withColumns({"total_cook_time": total, "difficulty": difficulty(total, bands)})


def filter_valid_durations(recipes: DataFrame) -> DataFrame:
    """Keep recipes where both durations are valid and add the `with_times` columns."""
    return with_times(recipes.filter(is_duration("cookTime") & is_duration("prepTime")))


def with_elapsed_total(recipes: DataFrame) -> DataFrame:
    """Add elapsed cook plus prep time as `total_minutes`, dropping rows where either is null."""
    total = elapsed_minutes("cookTime").cast("long") + elapsed_minutes("prepTime")
    return with_column_no_pushdown(recipes, "total_minutes", total).filter(
        isnotnull("total_minutes")
    )


def _total(cook_col: str, prep_col: str, wrap_days: bool) -> Column:
    # The sum of two unwrapped durations can overflow an int.
    return zero_if_null(cook_col).cast("int" if wrap_days else "long") + zero_if_null(
        prep_col
    )
