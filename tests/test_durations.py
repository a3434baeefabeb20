import math
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from simmerpot.functions.durations import (
    elapsed_minutes,
    is_duration,
    minutes_within_hour,
    wrapped_minutes,
)
from simmerpot.operators.repairs import with_repair
from tests.support import assert_rows, evaluate, make_df

# (input text, minutes modulo one day, total elapsed minutes)
VALID = [
    ("PT6M", 6, 6),
    ("PT1H15M", 75, 75),
    ("PT", 0, 0),
    ("PT90M", 90, 90),
    ("PT59S", 0, 0),
    ("PT90S", 1, 1),
    ("PT23H59M", 1439, 1439),
    ("PT24H", 0, 1440),
    ("P1DT", 0, 1440),
    ("P1DT2H", 120, 1560),
    ("P1W", 0, 10080),
    ("P0.5D", 720, 720),
    ("PT1.5H", 90, 90),
    ("PT1,5H", 90, 90),
    ("PT59.9999994S", 0, 0),
    ("PT59.9999995S", 1, 1),
    ("P0Y0M0DT2H5M0.000S", 125, 125),
    ("P1M", 0, None),
    ("P1YT5M", 5, None),
    ("P0.0000001YT5M", 5, None),
    (f"P{'9' * 40}YT5M", 5, None),
    ("+PT15M", 15, 15),
    ("-PT15M", 1425, None),
    ("-PT0.5S", 1439, None),
    ("-PT0M", 0, 0),
    ("P0000-00-00T01:30:00", 90, 90),
    ("P0000-00-00T99:99:00", 279, 6039),
    ("P0000-00-00T01:30:61", 91, 91),
    ("P0000-0001T0099:00", 99, 1539),
    ("-P00010000T002000", 1420, None),
    ("PT5M\n", 5, 5),
    (f"PT{'0' * 50}7M", 7, 7),
    ("PT2147483647M", 127, 2147483647),
    ("PT2147483648M", 128, None),
    ("P99999999999999.9999994W", 1439, None),
]
INVALID = [
    *(
        None,
        "",
        "    ",
        "bla bla",
        "P",
        "P\n",
        "-P",
        "PT20",
        "PTM",
        "PT.5H",
        "PT5.H",
        "PT5M1H",
    ),
    *(
        "PT5M\r",
        "PT5M\n\n",
        " PT5M",
        "PT5M ",
        "pt5m",
        "PT３M",
        "PT20-25M",
        "P1H",
        "PT1D",
        "--PT1M",
    ),
    *("P0000-00-00T01:30:00\n", "PT100000000000000M", "P99999999999999.9999995W"),
    "PT" + "1H" * 50_000,
]
UNIT_SECONDS = {"W": 604800, "D": 86400, "H": 3600, "M": 60, "S": 1}


def all_parser_results():
    parsers = (is_duration, wrapped_minutes, elapsed_minutes)
    return struct(*(parser("x").alias(parser.__name__) for parser in parsers))


def test_valid_durations(spark):
    results = evaluate(spark, all_parser_results(), [text for text, _, _ in VALID])
    assert results == [(True, wrapped, elapsed) for _, wrapped, elapsed in VALID]


def test_invalid_durations_return_null_without_raising(spark):
    assert evaluate(spark, all_parser_results(), INVALID) == [
        (False, None, None)
    ] * len(INVALID)


def test_minutes_within_hour(spark):
    texts = ["PT1H15M", "PT90S", "PT90.9S", "PT2H", "-PT20M", "P1DT61M", "junk"]
    assert evaluate(spark, minutes_within_hour(col("x")), texts) == [
        15,
        1.5,
        1.5,
        0,
        40,
        1,
        None,
    ]


@st.composite
def durations_with_seconds(draw):
    """Generate a duration string and its length in seconds, computed with exact arithmetic."""
    amounts = st.integers(0, 99).map(str) | st.from_regex(
        r"\A[0-9]{1,13}([.,][0-9]{1,9})?\Z"
    )
    parts = draw(st.dictionaries(st.sampled_from(list(UNIT_SECONDS)), amounts))
    sign = draw(st.sampled_from(["", "", "+", "-"]))
    days, time = (
        "".join(parts[u] + u for u in units if u in parts) for units in ("WD", "HMS")
    )
    micros = sum(
        math.floor(Fraction(amount.replace(",", ".")) * 10**6 + Fraction(1, 2))
        * UNIT_SECONDS[unit]
        for unit, amount in parts.items()
    )
    return f"{sign}P{days}T{time}", Fraction(-micros if sign == "-" else micros, 10**6)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(durations_with_seconds(), min_size=40, max_size=40))
def test_generated_durations_match_exact_arithmetic(spark, cases):
    expected = [
        (
            True,
            seconds % 86400 // 60,
            seconds // 60 if 0 <= seconds < 60 * 2**31 else None,
        )
        for _, seconds in cases
    ]
    assert (
        evaluate(spark, all_parser_results(), [text for text, _ in cases]) == expected
    )


@pytest.mark.parametrize(
    ("rule", "minutes_by_text"),
    [
        ("iso", {" pt20m\r\n": 20, "p1dt2h": 1560}),
        (
            "words",
            {"20 mins": 20, "1 Hour 5 Minutes": 65, "1h5m": 65, "2  hrs": 120, "0m": 0},
        ),
        ("clock", {"1:15": 75, "100:00": 6000}),
        (
            "none",
            dict.fromkeys(
                [None, "", "20", "20-25 mins", "1:60", "5m 1h", "12345m", "5 mın"]
            ),
        ),
    ],
)
def test_repair_rules(spark, rule, minutes_by_text):
    unparsed_df = make_df(
        spark, [(text,) for text in minutes_by_text], "raw_text string"
    )
    assert_rows(
        with_repair(unparsed_df), *((t, rule, m) for t, m in minutes_by_text.items())
    )
