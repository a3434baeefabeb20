from datetime import date

import pytest
from pyspark.sql.functions import lit

from simmerpot.functions.dates import published_year, to_utc_date
from simmerpot.functions.difficulty import (
    DifficultyThresholds,
    difficulty,
    rounded_mean,
)
from simmerpot.functions.numbers import (
    parse_finite_number,
    extract_leading_quantity,
    parse_quantity,
    servings,
)
from simmerpot.functions.text import (
    clean_lines,
    fingerprint,
    has_term,
    is_blank,
    is_heading,
    split_lines,
)
from tests.support import at, evaluate


def assert_maps(spark, column, expected: dict, dtype: str = "string") -> None:
    assert (
        dict(zip(expected, evaluate(spark, column, list(expected), dtype))) == expected
    )


def test_medium_difficulty_includes_both_thresholds(spark):
    expected = {
        0: "easy",
        29: "easy",
        30: "medium",
        60: "medium",
        61: "hard",
        None: None,
    }
    assert_maps(spark, difficulty("x"), expected, "int")


def test_difficulty_thresholds_are_configurable_and_must_be_ordered(spark):
    assert_maps(
        spark,
        difficulty("x", DifficultyThresholds(10, 10)),
        {9: "easy", 10: "medium", 11: "hard"},
        "int",
    )
    with pytest.raises(ValueError):
        DifficultyThresholds(easy_below=61)


def test_means_are_rounded_half_up(spark):
    assert_maps(
        spark, rounded_mean("x", lit(200)), {201: 1.01, 1: 0.01, 0: 0.0}, "bigint"
    )
    assert_maps(spark, rounded_mean(lit(1), "x"), {0: None, 3: 0.33}, "bigint")


def test_split_lines_preserves_empty_lines_and_whitespace(spark):
    expected = {"a\n": ["a", ""], "": [""], " a\r\n\nb": [" a\r", "", "b"], None: None}
    assert_maps(spark, split_lines("x"), expected)


def test_clean_lines_strips_only_spaces_tabs_and_carriage_returns(spark):
    expected = {" A b\t\r\n\r\n C\nd\re": ["a b", " c", "d\re"], " ": [], None: None}
    assert_maps(spark, clean_lines("x"), expected)


@pytest.mark.parametrize(
    ("term", "expected"),
    [
        (
            "Beef",
            {"BEEF stock": True, "Beefsteak": True, "be\nef": False, "ｂｅｅｆ": False},
        ),
        ("b.ef", {"beef": False, "b.ef": True}),
        ("b%f", {"beef": False}),
        ("a\nb", {"a\nb": False}),
        ("", {"": True, None: False}),
        ("ΑΝΗΘΟΣ", {"ανηθος": True, "ΑΝΗΘΟΣ\nΑ": True}),
    ],
)
def test_search_is_literal_and_ignores_case(spark, term, expected):
    assert_maps(spark, has_term("x", term), expected)


def test_blanks_and_headings(spark):
    assert_maps(
        spark, is_blank("x"), {None: True, " \t\r\n": True, " ": False, " a": False}
    )
    assert_maps(
        spark, is_heading("x"), {"Sauce: \t\r": True, ": ": False, "a: b": False}
    )


def test_fingerprints_cover_full_text(spark):
    texts = ["", "a", "a" * 31, "a" * 32, "a" * 90_000 + "b", "a" * 90_000 + "c"]
    fingerprints = evaluate(spark, fingerprint("x"), texts)
    assert len(set(fingerprints)) == len(texts)
    assert max(map(len, fingerprints)) == 32


def test_finite_numbers(spark):
    valid = {"021": 21, " 20.5\n": 20.5, "-.5e1": -5, "3.": 3}
    invalid = dict.fromkeys(
        [None, "", "NaN", "Infinity", "1e999", "1,000", "２４", "5d", "Serves 24"]
    )
    assert_maps(spark, parse_finite_number("x"), valid | invalid)


def test_servings(spark):
    valid = {"Serves 4": 4, "4-6": 4, "2.5": 2, "0" * 30 + "4": 4, "100": 100}
    invalid = dict.fromkeys([None, "a crowd", "0", "101 or 4", "9" * 30])
    assert_maps(spark, servings("x"), valid | invalid)


def test_quantities(spark):
    amounts = {
        "2 eggs": 2,
        "0,5 l": 0.5,
        "1.5kg": 1.5,
        "1/2": 0.5,
        "1 1/2 lb": 1.5,
        "2-3": 2.5,
    }
    unicode_fractions = {"¼": 0.25, "1½ lb": 1.5, "2 ¾": 2.75, "2  ¾": 2}
    edge_cases = {
        "1 2 3": 1,
        "3.": 3,
        "1.5-2": 1.5,
        "1/0": None,
        "1 1/0": None,
        "one": None,
    }
    assert_maps(
        spark,
        parse_quantity(extract_leading_quantity("x")),
        amounts | unicode_fractions | edge_cases,
    )


def test_published_year_is_unknown_for_invalid_dates(spark):
    invalid = [
        None,
        "2023-02-29",
        "2023-13-01",
        "0000-00-00",
        "2018-7-4",
        "2020",
        "2020-01-01\n",
    ]
    expected = {"2024-02-29": "2024", "0001-01-01": "0001"} | dict.fromkeys(
        invalid, "unknown"
    )
    assert_maps(spark, published_year("x"), expected)


def test_date_rolls_over_at_utc_midnight(spark):
    expected = {
        at(): date(2024, 3, 1),
        at(microseconds=-1): date(2024, 2, 29),
        at(days=-19783, microseconds=-1): date(1969, 12, 31),
    }
    assert_maps(spark, to_utc_date("x"), expected, "timestamp")
