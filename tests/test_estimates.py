"""Sketch and sample estimates must stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from statistics import fmean, pstdev

import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from simmerpot.operators.enrich import with_times
from simmerpot.operators.samples import report_from_sample, sample_errors_by_site
from simmerpot.operators.sketches import estimate_frequent_lines
from simmerpot.plans import estimates
from simmerpot.sources.tables import read_recipes
from tests.support import collect_rows


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def recipes(spark, data_dir):
    return with_times(read_recipes(spark, data_dir)).orderBy("recipe_id").collect()


def group_rows(rows, column: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def get_cleaned_lines(recipes) -> list[str]:
    raw_lines = (
        line for row in recipes for line in (row.ingredients or "").lower().split("\n")
    )
    return list(filter(None, (raw_line.strip(" \t\r") for raw_line in raw_lines)))


def test_quantile_rank_error_is_within_one_percent(spark, data_dir, recipes):
    by_site = group_rows(recipes, "site")
    result = estimates.approx_time_quantiles(spark, data_dir).collect()

    assert {row.site: row.recipe_count for row in result} == {
        s: len(r) for s, r in by_site.items()
    }
    for row in result:
        totals = sorted(recipe.total_cook_time for recipe in by_site[row.site])
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = max(math.floor((quantile - 0.01) * len(totals)), 1)
            assert (
                estimate
                in totals[min_rank - 1 : math.ceil((quantile + 0.01) * len(totals))]
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir, recipes):
    by_difficulty = group_rows(recipes, "difficulty") | {"any": recipes}
    result = estimates.approx_distinct_counts(spark, data_dir).collect()

    assert sorted(row.difficulty for row in result) == sorted(by_difficulty)
    for level, recipe_count, *counts in result:
        urls = {row.url for row in by_difficulty[level] if row.url}
        lines = set(get_cleaned_lines(by_difficulty[level]))
        assert recipe_count == len(by_difficulty[level])
        assert counts == pytest.approx([len(urls), len(lines)], rel=0.05, abs=2)


def assert_heavy_hitters(result, exact: Counter) -> None:
    total = exact.total()
    estimated = {line: count for line, count, _ in result}
    assert all(row.total_lines == total for row in result)
    assert {line for line, count in exact.items() if count >= total / 1000} <= set(
        estimated
    )
    for line, count in estimated.items():
        assert exact[line] >= total / 2000 >= abs(count - exact[line])


def test_finds_all_frequent_lines(spark, data_dir, recipes):
    result = estimates.approx_frequent_lines(spark, data_dir).collect()
    assert_heavy_hitters(result, Counter(get_cleaned_lines(recipes)))


def test_finds_frequent_lines_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    line = (
        when(row_id % 4 == 0, floor(sqrt(row_id / 16)))
        .otherwise(-row_id)
        .cast("string")
    )
    recipes = spark.range(300_000).select(line.alias("ingredients"))
    exact = Counter(recipes.toArrow()["ingredients"].to_pylist())

    result = estimate_frequent_lines(recipes).collect()
    assert result
    assert_heavy_hitters(result, exact)


def test_sampled_report_approximates_full_report(spark, data_dir, recipes):
    by_difficulty = group_rows(recipes, "difficulty")
    result = estimates.sampled_difficulty_report(spark, data_dir).collect()

    assert {row.difficulty for row in result} == set(by_difficulty)
    for level, sample_count, count_estimate, mean in result:
        totals = [row.total_cook_time for row in by_difficulty[level]]
        assert count_estimate == 10 * sample_count
        assert abs(sample_count - len(totals) / 10) <= 1.5 * math.sqrt(len(totals))
        assert abs(mean - fmean(totals)) <= 5 * pstdev(totals) / math.sqrt(sample_count)


def test_error_sample_takes_five_per_site_without_bias(spark, data_dir, recipes):
    errors = group_rows((row for row in recipes if row.cook_minutes is None), "site")
    sample = estimates.error_review_sample(spark, data_dir).collect()

    assert len({row.recipe_id for row in sample}) == len(sample)
    assert Counter(row.site for row in sample) == {
        s: min(len(e), 5) for s, e in errors.items()
    }
    relative_ranks = []
    for row in sample:
        ids = [error.recipe_id for error in errors[row.site]]
        assert row.site_error_count == len(ids)
        relative_ranks.append((ids.index(row.recipe_id) + 0.5) / len(ids))
    assert abs(sum(relative_ranks) - len(relative_ranks) / 2) <= 1.5 * math.sqrt(
        len(relative_ranks)
    )


@pytest.mark.parametrize("draw", [report_from_sample, sample_errors_by_site])
def test_samples_depend_on_seed_but_not_partitioning(spark, awkward_dir, draw):
    recipes = read_recipes(spark, awkward_dir)
    assert collect_rows(draw(recipes)) == collect_rows(draw(recipes.repartition(7)))
    assert collect_rows(draw(recipes)) != collect_rows(draw(recipes, seed=1))
