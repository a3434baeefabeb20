"""Tests for physical plan properties that small datasets would not reveal."""

import re

import pytest

from simmerpot.plans import (
    deliveries,
    durations,
    estimates,
    ingredients,
    pages,
    reports,
    terms,
)


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def test_report_prunes_columns_and_avoids_python_udfs(plan_of):
    plan = plan_of(reports.ingredient_report)
    assert (
        "ReadSchema: struct<ingredients:string,cooktime:string,preptime:string>" in plan
    )
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        durations.enrich_recipes,
        durations.normalize_durations,
        durations.repair_durations,
        ingredients.values_above_limit,
        ingredients.ingredient_amounts,
        deliveries.scan_json,
    ],
)
def test_row_level_queries_use_single_scan_and_no_shuffle(plan_of, query):
    plan = plan_of(query)
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        0,
    )
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        durations.enrich_recipes,
        durations.site_error_rates,
        terms.quickest_per_term,
        ingredients.search_with_exclusions,
    ],
)
def test_each_duration_is_parsed_once(plan_of, query):
    assert plan_of(query).count("aggregate(regexp_extract_all") == 2


@pytest.mark.parametrize("query", [deliveries.scan_json, deliveries.file_audit])
def test_json_lines_are_reparsed_only_for_numeric_validation(plan_of, query):
    _, between_parses, _ = plan_of(query).split("from_json(")
    assert "CASE WHEN (greatest(" in between_parses


def test_term_search_udf_is_evaluated_once(plan_of):
    assert count_plan_nodes(plan_of(terms.quickest_per_term), "ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "query",
    [
        terms.quickest_per_term,
        ingredients.common_ingredient_lines,
        estimates.error_review_sample,
        pages.catalog_diff,
        pages.daily_catalog_report,
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))
