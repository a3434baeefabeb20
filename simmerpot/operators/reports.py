"""Reports of average total cooking time.

Reports are built from totals: a `recipe_count` and a `minute_sum` per group. Unlike averages,
totals are additive across groups, days and batches, so rounding happens only in the final step.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    grouping_id,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    substring,
    substring_index,
    when,
)

from simmerpot.functions.columns import ColumnOrName
from simmerpot.functions.dates import is_valid_date, published_year
from simmerpot.functions.difficulty import (
    DEFAULT_THRESHOLDS,
    DIFFICULTIES,
    DifficultyThresholds,
    difficulty,
    rounded_mean,
)
from simmerpot.functions.numbers import servings
from simmerpot.functions.text import has_term
from simmerpot.operators.enrich import DURATION_FIELDS, with_times

AVERAGE_COLUMN = "avg_total_cooking_time"


def count_by_durations(recipes: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Return `recipe_count` for each combination of `keys` and the two raw duration strings.

    A few thousand distinct pairs cover nearly all recipes. Pre-aggregating and parsing each pair
    once takes half the time of parsing every row, as long as the keys have low cardinality.
    """
    return recipes.groupBy(*keys, *DURATION_FIELDS).agg(
        F.count("*").alias("recipe_count")
    )


def totals_by_difficulty(
    recipes: DataFrame,
    *keys: str,
    wrap_days: bool = True,
    bands: DifficultyThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute `recipe_count` and `minute_sum` grouped by `keys` and difficulty."""
    timed = with_times(
        count_by_durations(recipes, *keys), wrap_days=wrap_days, bands=bands
    )
    weighted = timed.withColumn(
        "minute_sum", col("total_cook_time") * col("recipe_count")
    )
    return weighted.groupBy(*keys, "difficulty").agg(*merge_total_aggs())


def recipe_total_aggs() -> list[Column]:
    """Return aggregate expressions that compute totals from recipe rows with `total_cook_time`."""
    return [
        F.count("*").alias("recipe_count"),
        F.sum("total_cook_time").alias("minute_sum"),
    ]


def merge_total_aggs() -> list[Column]:
    """Return aggregate expressions that merge pre-aggregated totals."""
    return [
        F.sum("recipe_count").alias("recipe_count"),
        F.sum("minute_sum").alias("minute_sum"),
    ]


def average_from_totals() -> Column:
    """Return the rounded average computed from `minute_sum` and `recipe_count`."""
    return rounded_mean("minute_sum", "recipe_count").alias(AVERAGE_COLUMN)


def report_from_totals(totals: DataFrame) -> DataFrame:
    """Roll up totals, which may have additional grouping keys, into the difficulty report."""
    return (
        totals.groupBy("difficulty")
        .agg(*merge_total_aggs())
        .select("difficulty", average_from_totals())
    )


def average_by_difficulty(
    recipes: DataFrame,
    *,
    wrap_days: bool = True,
    bands: DifficultyThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the difficulty report: the mean total time for each difficulty that has recipes."""
    return totals_by_difficulty(recipes, wrap_days=wrap_days, bands=bands).select(
        "difficulty", average_from_totals()
    )


def with_match_flag(recipes: DataFrame, term: str) -> DataFrame:
    """Add an `is_match` column indicating whether the ingredients contain `term`."""
    return recipes.withColumn("is_match", has_term("ingredients", term))


def explode_by_report(totals: DataFrame) -> DataFrame:
    """Emit every row with `report` set to "all", and each matching row again with "filtered"."""
    reports = when(col("is_match"), lit(["all", "filtered"])).otherwise(lit(["all"]))
    return totals.withColumn("report", explode(reports))


def running_totals(deltas: DataFrame, day_col: str) -> DataFrame:
    """Compute cumulative end-of-day totals per difficulty from daily deltas.

    A day without changes needs a placeholder row with a null difficulty. Deltas with a null day
    sort first. `new_count` is that day's net change in count. Rows with no recipes are omitted.
    """
    matches_difficulty = col("difficulty") == col("band")
    count_delta, minutes_delta = (
        F.sum(when(matches_difficulty, col(name)).otherwise(0))
        for name in ("recipe_count", "minute_sum")
    )
    daily = (
        deltas.withColumn("band", explode(lit(list(DIFFICULTIES))))
        .groupBy(day_col, "band")
        .agg(count_delta.alias("new_count"), minutes_delta.alias("new_minutes"))
    )
    cumulative_window = Window.partitionBy("band").orderBy(day_col)
    return daily.select(
        day_col,
        col("band").alias("difficulty"),
        "new_count",
        F.sum("new_count").over(cumulative_window).alias("recipe_count"),
        F.sum("new_minutes").over(cumulative_window).alias("minute_sum"),
    ).filter(isnotnull(day_col) & (col("recipe_count") > 0))


def cube_by_site_and_year(recipes: DataFrame) -> DataFrame:
    """Compute the count and average over a cube of site, publication year and difficulty.

    `rolled_up` is the grouping ID: a bitmask of the rolled-up dimensions (4, 2 and 1 respectively).
    The eight grouping sets are computed from the finest-grained totals, not from the recipe rows.
    """
    keys = ("site", "published_year", "difficulty")
    dated = with_times(recipes).withColumn(
        "published_year", published_year("datePublished")
    )
    base_totals = dated.groupBy(*keys).agg(*recipe_total_aggs())
    cube = base_totals.cube(*keys).agg(
        grouping_id().cast("int").alias("rolled_up"), *merge_total_aggs()
    )
    return cube.select("rolled_up", *keys, "recipe_count", average_from_totals())


def monthly_trend(
    recipes: DataFrame, term: str, trailing_months: int = 12
) -> DataFrame:
    """Count recipes and matches per publication month, with the matches' mean time and trailing share."""
    dated = with_match_flag(recipes.filter(is_valid_date("datePublished")), term)
    # Only matching recipes need their durations parsed.
    match_durations = {
        name: when(col("is_match"), col(name)) for name in DURATION_FIELDS
    }
    timed = with_times(dated.withColumns(match_durations))
    monthly_totals = timed.groupBy(
        substring("datePublished", 1, 7).alias("published_month")
    ).agg(*recipe_total_aggs(), count_if("is_match").alias("match_count"))
    year, month = (
        substring_index("published_month", "-", index).cast("int") for index in (1, -1)
    )
    # An unpartitioned window is safe here because there is only one row per month.
    trailing_window = Window.orderBy(year * 12 + month).rangeBetween(
        1 - trailing_months, 0
    )
    share = F.sum("match_count").over(trailing_window) / F.sum("recipe_count").over(
        trailing_window
    )
    return monthly_totals.select(
        "published_month",
        "recipe_count",
        "match_count",
        rounded_mean("minute_sum", "match_count").alias(AVERAGE_COLUMN),
        share.alias("trailing_share"),
    )


def average_by_servings(recipes: DataFrame) -> DataFrame:
    """Compute the count, average and minutes per serving by number of servings, including null."""
    with_servings = with_times(recipes).withColumn("servings", servings("recipeYield"))
    totals = with_servings.groupBy("servings").agg(*recipe_total_aggs())
    per_serving = col("minute_sum") / col("recipe_count") / col("servings")
    return totals.select(
        "servings",
        "recipe_count",
        average_from_totals(),
        per_serving.alias("minutes_per_serving"),
    )


def effect_of_counting_days(recipes: DataFrame) -> DataFrame:
    """Report how recipes and minutes would shift between difficulties if whole days were counted."""
    reported = with_times(count_by_durations(recipes)).withColumnsRenamed(
        {"total_cook_time": "reported", "difficulty": "reported_difficulty"}
    )
    comparison = with_times(reported, wrap_days=False).withColumnsRenamed(
        {"total_cook_time": "elapsed", "difficulty": "elapsed_difficulty"}
    )
    count = col("recipe_count")
    reported_minutes = col("reported")
    elapsed_minutes = col("elapsed")
    return comparison.groupBy("reported_difficulty", "elapsed_difficulty").agg(
        F.sum(count).alias("recipe_count"),
        F.sum(when(reported_minutes != elapsed_minutes, count).otherwise(0)).alias(
            "changed_count"
        ),
        F.sum(reported_minutes * count).alias("reported_minutes"),
        F.sum(elapsed_minutes * count).alias("elapsed_minutes"),
    )


def average_by_distinct_page(recipes: DataFrame) -> DataFrame:
    """Build the difficulty report from the latest record per URL, and count the dropped duplicates.

    Records without a URL are not deduplicated.
    """
    url = nullif(col("url"), lit(""))
    timed = with_times(recipes)
    # Group by URL, or by total time for records without one. All aggregates are numeric, so
    # partial aggregation reduces a hot URL to one row per task without sorting.
    pages = timed.groupBy(
        url.alias("page"),
        when(url.isNull(), col("total_cook_time")).alias("loose_total"),
    ).agg(
        F.count("*").alias("records"),
        max_by("total_cook_time", "recipe_id").alias("kept_total"),
        *(count_if(col("difficulty") == level).alias(level) for level in DIFFICULTIES),
    )
    by_difficulty = pages.unpivot(
        ["page", "records", "kept_total"],
        list(DIFFICULTIES),
        "difficulty",
        "band_records",
    ).filter(col("band_records") > 0)
    retained_count = (
        when(difficulty("kept_total") != col("difficulty"), 0)
        .when(isnull("page"), col("records"))
        .otherwise(1)
    )
    return by_difficulty.groupBy("difficulty").agg(
        F.sum(retained_count).alias("page_count"),
        F.sum(col("band_records") - retained_count).alias("dropped_count"),
        rounded_mean(
            F.sum(retained_count * col("kept_total")), F.sum(retained_count)
        ).alias(AVERAGE_COLUMN),
    )
