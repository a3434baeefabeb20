"""Tests for preference formatting. All chat turns are synthetic."""

import pytest
from pyspark.sql.functions import lit

from simmerpot.llm.preferences import ChatTemplate, format_preferences
from tests.llm.corpus import runs_python
from tests.support import assert_rows, make_df

TEMPLATE = ChatTemplate("<", ">", ";", trained_role="a")
SCHEMA = "conv_id bigint, turn int, role string, text string"
LONG = "é" * 200_000

# conv_id -> (chosen turns, rejected turns, expected prompt, expected chosen, expected rejected)
CASES = {
    1: (["u:hi", "a:yes"], ["u:hi", "a:no"], "<u>hi;", "<a>yes;", "<a>no;"),
    2: (
        ["s:be", "u:q", "a:😀", "u:r", "a:good", "u:same", "a:end"],
        ["s:be", "u:q", "a:😀", "u:r", "a:bad", "u:same", "a:end"],
        "<s>be;<u>q;<a>😀;<u>r;",
        "<a>good;<u>same;<a>end;",
        "<a>bad;<u>same;<a>end;",
    ),
    3: (["u:q", "a:x"], ["u:q", "a:x"], "<u>q;<a>x;", "", ""),
    4: (["u:q"], ["u:q", "a:x", "u:y"], "<u>q;", "", "<a>x;<u>y;"),
    5: (["u:q", "a:x"], [], "", "<u>q;<a>x;", ""),
    6: (["u:x"], ["a:x"], "", "<u>x;", "<a>x;"),
    None: ([":", f"a:{LONG}"], [":", "a:"], "<>;", f"<a>{LONG};", "<a>;"),
}


def make_turns(spark, side: int):
    rows = [
        (conv_id, turn_number, *(part or None for part in turn.split(":")))
        for conv_id, case in CASES.items()
        for turn_number, turn in enumerate(case[side])
    ]
    df = make_df(spark, rows[::-1] + rows[:3], SCHEMA)
    return df.withColumns({name: lit("extra") for name in ("side", "part", "chosen")})


@pytest.mark.parametrize("turns_per_row", [1_024, 2])
def test_common_prefix_is_rendered_once(spark, turns_per_row):
    result = format_preferences(
        make_turns(spark, 0), make_turns(spark, 1), TEMPLATE, turns_per_row
    )
    assert not runs_python(result)
    rows = result.orderBy("part").collect()
    assert (len(rows) == len(CASES)) == (turns_per_row > 2)
    for conv_id, (_, _, *expected) in CASES.items():
        parts = [row for row in rows if row.conv_id == conv_id]
        columns = ("prompt", "chosen", "rejected")
        assert ["".join(row[name] for row in parts) for name in columns] == expected
        assert sum(row.prompt_turns for row in parts) == expected[0].count(";")
    for row in rows:
        for side in ("chosen", "rejected"):
            answers = [
                turn[2:] for turn in row[side].split("<") if turn.startswith("a>")
            ]
            assert [
                row[side][start:end] for start, end in row[f"{side}_mask"]
            ] == answers
        assert row.trainable == ("<a>" in row.chosen and "<a>" in row.rejected)


def test_all_rows_of_split_conversation_are_flagged(spark):
    turn_numbers = {
        1: [0, 1_023],
        2: [0, 1_024],
        3: [1_024, 1_025],
        4: [1_024, 3_072],
        None: [0, 2_048],
    }
    rows = [
        (conv_id, turn, "a", "yes")
        for conv_id, turns in turn_numbers.items()
        for turn in turns
    ]
    rows.append((5, 0, "u", "q"))
    chosen = make_df(spark, rows, SCHEMA)
    rejected = make_df(spark, [(5, 1_024, "a", "no")], SCHEMA)
    assert_rows(
        format_preferences(chosen, chosen.union(rejected)).select(
            "conv_id", "part", "is_split"
        ),
        *[
            (1, 0, False),
            (2, 0, True),
            (2, 1, True),
            (3, 1, False),
            (4, 1, True),
            (4, 3, True),
        ],
        *[(5, 0, True), (5, 1, True), (None, 0, True), (None, 2, True)],
    )


def test_handles_null_and_tied_turn_numbers_and_empty_input(spark):
    rows = [(1, 0, "u", "b"), (1, 0, "u", "a"), (1, None, "s", "first")]
    chat = make_df(spark, rows, SCHEMA)
    assert (
        format_preferences(chat, chat, TEMPLATE).first().prompt == "<s>first;<u>a;<u>b;"
    )
    assert format_preferences(chat.limit(0), chat.limit(0)).isEmpty()
