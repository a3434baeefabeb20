"""Distribution of total time: exact quantiles, a histogram and outliers.

All are computed from counts per distinct total. Individual recipes are never sorted, so a skewed
group containing a third of them costs no more than any other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnull,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from simmerpot.operators.enrich import with_elapsed_total, with_times
from simmerpot.operators.reports import (
    count_by_durations,
    explode_by_report,
    with_match_flag,
)
from simmerpot.operators.skew import salted_join
from simmerpot.sources.scratch import materialize


def exact_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute each group's total `recipe_count` and the named nearest-rank percentiles.

    Rows of `counts` are weighted by `recipe_count`. For a group of n recipes, percentile p is the
    value at rank ceil(p * n / 100). Percentile 0 is the minimum.
    """
    histogram = counts.groupBy(*keys, value_col).agg(
        F.sum("recipe_count").alias("recipe_count")
    )
    group_window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("recipe_count").over(group_window.orderBy(value_col)),
            "size": F.sum("recipe_count").over(group_window),
        }
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("recipe_count").alias("recipe_count"),
        *(
            F.min(
                when(col("up_to") * 100 >= col("size") * percentile, col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )


def percentiles_by_difficulty(recipes: DataFrame, term: str) -> DataFrame:
    """Compute total time percentiles per difficulty, for all recipes and those matching `term`."""
    counts = with_times(count_by_durations(with_match_flag(recipes, term), "is_match"))
    percentiles = {"min_total": 0, "p50": 50, "p90": 90, "p99": 99, "max_total": 100}
    return exact_percentiles(
        explode_by_report(counts),
        ["report", "difficulty"],
        "total_cook_time",
        percentiles,
    )


def time_histogram(recipes: DataFrame, step: int = 5) -> DataFrame:
    """Count recipes per `step`-minute bucket from zero to the maximum, including empty buckets."""
    total = col("total_cook_time")
    count = col("recipe_count")
    start = col("start")
    has_error = isnull("cook_minutes") | isnull("prep_minutes")
    nonempty_buckets = (
        with_times(count_by_durations(recipes))
        .groupBy((total - total % step).alias("start"))
        .agg(
            F.sum(count).alias("recipe_count"),
            F.sum(when(has_error, count).otherwise(0)).alias("error_count"),
        )
    )
    # Totals are under two days, which bounds the row count of these unpartitioned windows.
    ordered_window = Window.orderBy(start)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spans = nonempty_buckets.withColumns(
        {
            "since": when(row_number().over(ordered_window) == 1, 0).otherwise(start),
            "until": coalesce(lead(start).over(ordered_window) - step, start),
            "share": F.sum(count).over(ordered_window) / F.sum(count).over(full_window),
        }
    )
    buckets = spans.withColumn(
        "bucket_start", explode(sequence("since", "until", lit(step)))
    )
    is_leading_gap = col("bucket_start") < start
    return buckets.select(
        "bucket_start",
        *(
            when(col("bucket_start") == start, col(name)).otherwise(0).alias(name)
            for name in ("recipe_count", "error_count")
        ),
        when(is_leading_gap, 0.0).otherwise(col("share")).alias("cumulative_share"),
    )


def unusually_long(
    recipes: DataFrame, min_site_size: int = 20, spreads: float = 3
) -> DataFrame:
    """Return outlier recipes whose total time exceeds Q3 + `spreads` * IQR for their site.

    Times are actual elapsed minutes. Sites with fewer than `min_site_size` recipes that have a
    total time are skipped.
    """
    elapsed_totals = materialize(
        with_elapsed_total(recipes).select("recipe_id", "site", "total_minutes"),
        "elapsed-totals",
    )
    quartiles = exact_percentiles(
        elapsed_totals.withColumn("recipe_count", lit(1)),
        ["site"],
        "total_minutes",
        {"q1": 25, "q3": 75},
    ).filter(col("recipe_count") >= min_site_size)
    upper_fence = col("q3") + spreads * (col("q3") - col("q1"))
    return (
        salted_join(elapsed_totals, quartiles, ["site"], "recipe_id")
        .filter(col("total_minutes") > upper_fence)
        .select("recipe_id", "site", "total_minutes", "q1", "q3")
    )
