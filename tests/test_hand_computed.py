"""Query tests on small synthetic datasets, with hand-computed results and column types."""

import json
from datetime import date

import pytest

from simmerpot.plans import (
    deliveries,
    durations,
    ingredients,
    pages,
    reports,
    streams,
    terms,
)
from tests.support import assert_rows, at, write_tables

BEEF = {"ingredients": "1 lb BEEF"}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given rows, with IDs starting at 0, and check its column types."""

    def run_query(
        query, expected_types: str, recipes=(), updates=(), lines=(), foods=()
    ):
        data_dir = write_tables(
            tmp_path,
            recipes=[{"recipe_id": i, **row} for i, row in enumerate(recipes)],
            recipe_updates=[{"update_id": i, **row} for i, row in enumerate(updates)],
            recipe_jsonl=[
                (i, file, i, at(days=day), text)
                for i, (file, day, text) in enumerate(lines)
            ],
            ingredient_terms=list(enumerate(foods)),
        )
        result = query(spark, data_dir)
        assert [dtype for _, dtype in result.dtypes] == expected_types.split()
        return result

    return run_query


def takes(minutes: int, **more) -> dict:
    return {"cooktime": f"PT{minutes}M", "preptime": "PT0M", **more}


def make_fetch(url: str | None, hour: float, cook: str | None = "PT5M", **more) -> dict:
    timestamps = {"fetched_at": at(hours=hour), "received_at": at(hours=hour)}
    return {"url": url, "cooktime": cook, **timestamps, **more}


def test_histogram_starts_at_zero(run):
    recipes = [takes(17), takes(31, preptime="soon")]
    assert_rows(
        run(reports.total_time_histogram, "int bigint bigint double", recipes),
        *[(0, 0, 0, 0.0), (5, 0, 0, 0.0), (10, 0, 0, 0.0), (15, 1, 0, 0.5)],
        *[(20, 0, 0, 0.5), (25, 0, 0, 0.5), (30, 1, 1, 1.0)],
    )


def test_cube_distinguishes_null_site_from_subtotal(run):
    recipes = [takes(10, datepublished="2023-02-29"), takes(15, site="a")]
    total_stats = (2, 12.5)
    null_site_stats = (1, 10.0)
    site_a_stats = (1, 15.0)
    groups = list(
        enumerate(
            [("unknown", "easy"), ("unknown", None), (None, "easy"), (None, None)]
        )
    )
    assert_rows(
        run(reports.difficulty_cube, "int string string string bigint double", recipes),
        *((grouping_id, None, *keys, *null_site_stats) for grouping_id, keys in groups),
        *((grouping_id, "a", *keys, *site_a_stats) for grouping_id, keys in groups),
        *((grouping_id + 4, None, *keys, *total_stats) for grouping_id, keys in groups),
    )


def test_trend_includes_empty_months_in_twelve_month_window(run):
    days = ["2022-01-31", "2022-12-01", "2023-01-01", "2023-1-1"]
    recipes = [
        takes(10, datepublished=days[0], **BEEF),
        *({"datepublished": d} for d in days[1:]),
    ]
    assert_rows(
        run(reports.ingredient_trend, "string bigint bigint double double", recipes),
        ("2022-01", 1, 1, 10.0, 1.0),
        ("2022-12", 1, 0, None, 0.5),
        ("2023-01", 1, 0, None, 0.0),
    )


def test_servings_are_parsed_from_first_integer_up_to_100(run):
    yields = {
        "Serves 04-6": 10,
        "4": 11,
        "2.5": 30,
        "100": 50,
        "101": 1,
        "0": 1,
        None: 2,
    }
    recipes = [takes(minutes, recipeyield=text) for text, minutes in yields.items()]
    assert_rows(
        run(reports.servings_report, "int bigint double double", recipes),
        *[
            (4, 2, 10.5, 2.625),
            (2, 1, 30.0, 15.0),
            (100, 1, 50.0, 0.5),
            (None, 3, 1.33, None),
        ],
    )


def test_page_report_uses_difficulty_of_latest_record(run):
    recipes = [
        takes(90, url="a"),
        takes(10, url="a"),
        takes(20, url=""),
        takes(21, url=""),
    ]
    assert_rows(
        run(reports.distinct_page_report, "string bigint bigint double", recipes),
        *[("easy", 3, 0, 17.0), ("hard", 0, 1, None)],
    )


def test_day_components_and_negative_durations_change_difficulty(run):
    recipes = [{"cooktime": text} for text in ("P1DT5M", "-PT15M", "PT30M")]
    assert_rows(
        run(
            reports.day_wrap_impact,
            "string string bigint bigint bigint bigint",
            recipes,
        ),
        ("easy", "hard", 1, 1, 5, 1445),
        ("hard", "easy", 1, 1, 1425, 0),
        ("medium", "medium", 1, 0, 30, 30),
    )


def test_percentiles_are_not_interpolated(run):
    recipes = [*map(takes, [1, 2, 2, 2, 2, 6, 7, 8, 9]), takes(29, **BEEF)]
    assert_rows(
        run(
            reports.total_time_percentiles,
            "string string bigint int int int int int",
            recipes,
        ),
        *[
            ("all", "easy", 10, 1, 2, 9, 29, 29),
            ("filtered", "easy", 1, 29, 29, 29, 29, 29),
        ],
    )


def test_outliers_require_twenty_recipes_per_site_and_exceed_iqr_fence(run):
    totals = [*range(1, 19), 45, 46]
    recipes = [
        *map(takes, totals),
        *(takes(total, site="small") for total in [*totals[:18], 900]),
    ]
    result = run(reports.time_outliers, "bigint string bigint bigint bigint", recipes)
    assert_rows(result, (19, None, 46, 5, 15))


def test_error_rate_counts_recipe_with_two_errors_once(run):
    recipes = [{"site": "a"}, takes(25, site="a"), takes(7, preptime=" ")]
    assert_rows(
        run(
            durations.site_error_rates,
            "string" + " bigint" * 3 + " double" * 3,
            recipes,
        ),
        *[("a", 2, 1, 1, 0.5, 12.5, 25.0), (None, 1, 0, 1, 1.0, 7.0, None)],
    )


def test_error_patterns_preserve_case_and_distinguish_null_from_empty(run):
    cases = [
        ("5 mins", "a"),
        ("25 mins", None),
        ("5 Mins", "a"),
        ("", "a"),
        (None, None),
    ]
    recipes = [takes(0, cooktime=text, site=site) for text, site in cases]
    assert_rows(
        run(
            durations.duration_error_shapes,
            "string string bigint bigint string",
            recipes,
        ),
        *[
            ("cooktime", "9 mins", 2, 1, "25 mins"),
            ("cooktime", "9 Mins", 1, 1, "5 Mins"),
        ],
        *[("cooktime", "", 1, 1, ""), ("cooktime", None, 1, 0, None)],
    )


def test_zero_minute_report_includes_valid_and_invalid_durations(run):
    recipes = [{"cooktime": "PT24H", "preptime": "PT59S"}, {"cooktime": "PT60S"}, {}]
    assert_rows(
        run(durations.zero_minute_texts, "string string bigint", recipes),
        *[("PT24H", "SUCCESS", 1), ("PT59S", "SUCCESS", 1), (None, "ERROR", 3)],
    )


def test_repaired_report_counts_days_and_marks_unparseable_as_unknown(run):
    recipes = [
        takes(0, cooktime=text) for text in ("P1D", "1 hr 5 min", "0:30", "soon")
    ]
    assert_rows(
        run(
            durations.repaired_difficulty_report, "string bigint bigint double", recipes
        ),
        *[("hard", 2, 1, 752.5), ("medium", 1, 1, 30.0), ("unknown", 1, 0, None)],
    )


def test_common_lines_count_once_per_recipe_and_break_ties_by_code_point(run):
    recipes = [
        takes(5, ingredients=text) for text in (" Salt\r\nsalt\n\né\nz", "SALT\t")
    ]
    assert_rows(
        run(ingredients.common_ingredient_lines, "string int string bigint", recipes),
        *[("easy", 1, "salt", 2), ("easy", 2, "z", 1), ("easy", 3, "é", 1)],
    )


def test_fields_are_counted_by_name_and_type(run):
    lines = [("a", 2, '{"name": "1", "Name": 1}'), ("b", 1, '{"name": 1, "name": "x"}')]
    lines += [("b", 1, '{"name": null}'), ("c", 0, '{"name": "cut')]
    expected_types = "string string bigint bigint timestamp boolean"
    assert_rows(
        run(deliveries.infer_json_fields, expected_types, lines=lines),
        ("name", "string", 2, 2, at(days=1), True),
        ("name", "null", 1, 1, at(days=1), True),
        ("Name", "number", 1, 1, at(days=2), False),
    )


def test_file_audit_attributes_duplicates_to_later_file(run):
    valid_line = json.dumps({"cookTime": "PT5M"})
    lines = [
        ("late", 5, text) for text in (valid_line, "{}", "{}", " ", "junk", "junk")
    ]
    expected_types = "string timestamp" + " bigint" * 6
    assert_rows(
        run(
            deliveries.file_audit,
            expected_types,
            lines=[*lines, ("early", 1, valid_line)],
        ),
        *[
            ("late", at(days=5), 6, 1, 2, 3, 2, 2),
            ("early", at(days=1), 1, 0, 0, 1, 0, 0),
        ],
    )


def test_profile_counts_code_points_and_distinguishes_blank_from_null(run):
    recipes = [{"name": name} for name in (None, "", " \n", "😋😋😋", "a", "A", "a")]
    result = run(
        deliveries.field_profile, "string bigint bigint bigint bigint int", recipes
    )
    assert result.count() == 10
    name_and_url_df = result.filter("field_name in ('name', 'url')")
    assert_rows(name_and_url_df, ("name", 7, 1, 2, 5, 3), ("url", 7, 7, 0, 0, None))


def test_catalog_diff_detects_every_change_type(run):
    recipes = [{"url": url, "cooktime": "PT5M"} for url in ("same", "edited", "gone")]
    updates = [
        make_fetch("same", 1, "PT9M"),
        make_fetch("same", 1),
        make_fetch("edited", 1, "PT2H", name=""),
    ]
    updates += [
        make_fetch("new", 1),
        *(make_fetch(url, 1, is_deleted=True) for url in ("gone", "never")),
    ]
    assert_rows(
        run(pages.catalog_diff, "string " * 5, recipes, updates),
        ("same", "unchanged", "", "easy", "easy"),
        ("edited", "changed", "cooktime,name", "easy", "hard"),
        ("new", "added", "", None, "easy"),
        ("gone", "removed", "", "easy", None),
        ("never", "absent", "", None, None),
    )


def test_daily_report_skips_days_without_fetches(run):
    recipes = [takes(10, url="a"), takes(21, url="b")]
    updates = [
        make_fetch("a", 23.99, "PT40M"),
        make_fetch("b", 48, is_deleted=True),
        make_fetch("", 24),
    ]
    assert_rows(
        run(pages.daily_catalog_report, "date string bigint double", recipes, updates),
        (date(2024, 3, 1), "easy", 1, 21.0),
        (date(2024, 3, 1), "medium", 1, 40.0),
        (date(2024, 3, 3), "medium", 1, 40.0),
    )


def test_update_is_late_when_delay_exceeds_one_hour(run):
    superseded = make_fetch("a", 1, received_at=at(hours=30), update_id=9)
    updates = [superseded, superseded, make_fetch("b", 2, received_at=at(hours=3))]
    updates.append(make_fetch("a", 25, received_at=at(hours=25, seconds=-0.5)))
    updates.append(make_fetch("a", 0, fetched_at=None))
    assert_rows(
        run(pages.late_updates, "date" + " bigint" * 5, updates=updates),
        (date(2024, 3, 1), 3, 2, 1, 1, 29 * 3600),
        (date(2024, 3, 2), 1, 1, 0, 0, -1),
        (None, 1, 1, 0, 0, None),
    )


def test_top_five_quickest_recipes_break_ties_by_id(run):
    recipes = [takes(minutes, **BEEF) for minutes in (0, 1441, 9, 9, 9, 9, 9, 3)]
    expected_types = "bigint int bigint string bigint"
    assert_rows(
        run(terms.quickest_per_term, expected_types, recipes, foods=["beef", "x"]),
        (0, 1, 7, None, 3),
        *((0, rank, rank, None, 9) for rank in (2, 3, 4, 5)),
    )


def test_pairs_require_five_recipes_and_exclude_substring_terms(run):
    texts = ["eggplant\nrice"] * 5 + ["rice\nham"] * 4 + [None]
    recipes = [{"ingredients": text} for text in texts]
    foods = ["egg", "eggplant", "rice", "ham"]
    result = run(terms.ingredient_pairs, "bigint " * 5 + "double", recipes, foods=foods)
    assert_rows(result, (0, 2, 5, 5, 9, 1.111111111), (1, 2, 5, 5, 9, 1.111111111))


def test_feed_emits_each_non_deleted_match_once(run):
    duplicate = make_fetch(None, 1, "PT1H", update_id=9, **BEEF)
    updates = [
        duplicate,
        duplicate,
        make_fetch("a", 2, is_deleted=True, **BEEF),
        make_fetch("a", 3),
    ]
    expected_types = "bigint string timestamp string int string"
    result = run(streams.stream_ingredient_feed, expected_types, updates=updates)
    assert_rows(result, (9, None, at(hours=1), None, 60, "medium"))


def test_live_report_uses_latest_version_of_each_page(run):
    updates = [
        make_fetch("a", 2, "PT2H"),
        make_fetch("a", 2, "PT10M", **BEEF),
        make_fetch("a", 1, "PT40M"),
    ]
    updates += [
        make_fetch("b", 1),
        make_fetch("c", 1),
        make_fetch("c", 2, is_deleted=True),
        make_fetch("", 1),
    ]
    result = run(
        streams.stream_live_report, "string bigint bigint double", updates=updates
    )
    assert_rows(result, ("easy", 2, 1, 7.5))


def test_error_fix_matches_within_168_hours_inclusive(run):
    updates = [
        make_fetch("a", 0, "junk"),
        make_fetch("b", 0, None),
        make_fetch("a", 0),
        make_fetch("a", 168),
    ]
    updates.append(make_fetch("b", 0, fetched_at=at(hours=168, microseconds=1)))
    result = run(
        streams.stream_error_fixes, "bigint string timestamp timestamp", updates=updates
    )
    assert_rows(result, (0, "a", at(), at(hours=168)), (1, "b", at(), None))


def test_each_fetch_belongs_to_seven_sliding_windows(run):
    updates = [
        make_fetch("a", 0, "PT10M", **BEEF),
        make_fetch("a", 6 * 24, "PT15M", **BEEF),
    ]
    expected_types = "timestamp bigint bigint double"
    assert_rows(
        run(
            streams.stream_term_trends, expected_types, updates=updates, foods=["beef"]
        ),
        *((at(days=day), 0, 1, 10.0) for day in range(-6, 0)),
        (at(), 0, 2, 12.5),
        *((at(days=day), 0, 1, 15.0) for day in range(1, 7)),
    )
