"""Deterministic random sampling.

Sampling is based on a hash of the recipe ID and a seed. Unlike `rand`, the hash does not depend on
how the input is partitioned, so task retries and reruns produce the same sample.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from simmerpot.functions.durations import is_duration
from simmerpot.operators.ranking import top_per_group
from simmerpot.operators.reports import totals_by_difficulty


def report_from_sample(
    recipes: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the count and mean total time per difficulty from a random `fraction` of recipes."""
    count = col("recipe_count")
    return totals_by_difficulty(recipes.filter(_uniform_draw(seed) < fraction)).select(
        "difficulty",
        count.alias("sample_count"),
        F.round(count / fraction).cast("long").alias("count_estimate"),
        (col("minute_sum") / count).alias("avg_estimate"),
    )


def sample_errors_by_site(
    recipes: DataFrame, per_site: int = 5, seed: int = 0
) -> DataFrame:
    """Sample up to `per_site` recipes with invalid cook times from each site, with its error count."""
    errors = recipes.filter(~is_duration("cookTime"))
    sampled = top_per_group(
        errors, ["site"], [_uniform_draw(seed), "recipe_id"], per_site, "draw"
    )
    error_counts = errors.groupBy(col("site").alias("counted_site")).agg(
        F.count("*").alias("site_error_count")
    )
    return sampled.join(
        error_counts, col("site").eqNullSafe(col("counted_site"))
    ).select("recipe_id", "site", "name", "cookTime", "site_error_count")


def _uniform_draw(seed: int) -> Column:
    """Hash `seed` and `recipe_id` to a value uniformly distributed between 0 and 1."""
    return xxhash64(lit(seed), "recipe_id") / 2.0**64 + 0.5
