"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode_outer,
    struct,
    when,
)

from simmerpot.functions.text import clean_lines
from simmerpot.operators.enrich import with_times


def site_quantile_estimates(recipes: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Return each site's exact count and its p50, p90 and p99 total time, within `rank_error` in rank."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "total_cook_time", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        with_times(recipes)
        .groupBy("site")
        .agg(count("*").alias("recipe_count"), estimates.alias("estimates"))
        .withColumns({name: col("estimates")[i] for i, name in enumerate(quantiles)})
        .drop("estimates")
    )


def distinct_estimates(recipes: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct URL and ingredient line counts per difficulty, plus an overall "any" row.

    HyperLogLog with 14 bits typically has an error below 1%. The "any" row merges the
    per-difficulty sketches, so each value is hashed only once.
    """
    lines = with_times(recipes).select(
        "difficulty",
        "url",
        posexplode_outer(clean_lines("ingredients")).alias("index", "line"),
    )
    is_first_line = coalesce("index", lit(0)) == 0
    url = when(is_first_line & (col("url") != ""), col("url"))
    sketches = lines.groupBy("difficulty").agg(
        count_if(is_first_line).alias("recipes"),
        hll_sketch_agg(url.cast("binary"), precision_bits).alias("urls"),
        hll_sketch_agg(col("line").cast("binary"), precision_bits).alias("lines"),
    )

    def build_estimates(
        label: Column, recipe_count: Column, url_sketch: Column, line_sketch: Column
    ) -> Column:
        return struct(
            label.alias("difficulty"),
            coalesce(recipe_count, lit(0)).alias("recipe_count"),
            hll_sketch_estimate(url_sketch).alias("url_estimate"),
            hll_sketch_estimate(line_sketch).alias("line_estimate"),
        )

    per_difficulty = collect_list(build_estimates(*map(col, sketches.columns)))
    overall = build_estimates(
        lit("any"), F.sum("recipes"), hll_union_agg("urls"), hll_union_agg("lines")
    )
    return sketches.agg(array_append(per_difficulty, overall).alias("rows")).select(
        inline("rows")
    )


def estimate_frequent_lines(
    recipes: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Return cleaned lines with a relative frequency of at least `min_support`, with estimated counts.

    Lines below half of `min_support` are never reported. The frequent-items sketch is sized to keep
    its error under a quarter of `min_support`, and the cutoff is the midpoint, 0.75 * `min_support`.
    """
    top_k = math.ceil(2 / min_support)
    max_tracked = math.ceil(12 / min_support)
    heavy_hitters = call_function(
        "approx_top_k", col("line"), lit(top_k), lit(max_tracked)
    )
    summary = recipes.select(explode(clean_lines("ingredients")).alias("line")).agg(
        heavy_hitters.alias("heaviest"), count("*").alias("total_lines")
    )
    return summary.select(
        inline("heaviest").alias("ingredient_line", "count_estimate"), "total_lines"
    ).filter(col("count_estimate") >= 0.75 * min_support * col("total_lines"))
