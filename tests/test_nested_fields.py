"""Tests for the typed archive, salvage job and rating report. Malformed lines are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from simmerpot.functions.cut_json import repair_truncated_json
from simmerpot.plans.deliveries import rating_report
from simmerpot.plans.loads import salvage_job, typed_archive_job
from tests.support import assert_rows, at, write_tables

SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e30, 1e30)
    | st.text(max_size=4)
)
NAMES = st.text(max_size=3)
VALUES = st.recursive(
    SCALARS, lambda inner: st.lists(inner) | st.dictionaries(NAMES, inner), max_leaves=5
)


def write_delivered_lines(folder, *lines: dict | str) -> str:
    texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    rows = [(i, "a.json", i + 1, at(), text) for i, text in enumerate(texts)]
    return write_tables(folder, recipe_jsonl=rows)


@settings(deadline=None)
@given(st.dictionaries(NAMES, VALUES, max_size=4), st.booleans())
def test_repair_preserves_complete_fields_for_every_prefix(record, ensure_ascii):
    fields = list(record.items())
    text = json.dumps(record, ensure_ascii=ensure_ascii)
    # A number is only known to be complete once a delimiter follows it.
    end_offsets = [
        len(json.dumps(dict(fields[: n + 1]), ensure_ascii=ensure_ascii))
        - (type(v) not in (int, float))
        for n, (_, v) in enumerate(fields)
    ]
    for length in range(1, len(text)):
        complete_fields = dict(fields[: sum(end <= length for end in end_offsets)])
        assert json.loads(repair_truncated_json(text[:length])) == complete_fields
        assert repair_truncated_json(text[:length] + "\1") is None


def test_repair_accepts_only_truncated_json_objects():
    texts = ["", " ", "{}", "{} ", "{}{", "[", '"a', "{a", '{"a"1']
    texts += ['{"a":01', '{"a":1.e', '{"a":tx', '{"a":' + "[" * 2_000 + "}"]
    texts += [
        '{"a":"\\x',
        '{"a":"\\u12g',
        '{"a":[1,]',
        '{"a":[1}',
        '{"a":1,}',
        '{"a":1 2',
        "{,",
    ]
    assert [text for text in texts if repair_truncated_json(text)] == []
    assert repair_truncated_json('{"a": 12 ') == '{"a": 12 }'
    assert repair_truncated_json('{"a": 1, "b": "' + "long\\n" * 50_000) == '{"a": 1}'
    assert repair_truncated_json('{"a": [' + '"long", ' * 5_000 + "]") is None


def test_salvage_recovers_only_complete_values(spark, tmp_path):
    prefix = '{"name": "Pie", "x": [1], "x": 2, "ingredients": null, "cookTime": "PT1H", "prepTime"'
    lines = [
        f'{prefix}: 2.50, "url": "ht',
        f"{prefix}: 25",
        '{"name": "a" "url"',
        "{",
        "{}",
        "",
    ]
    result = salvage_job(spark, write_delivered_lines(tmp_path, *lines))
    dtypes = [dtype for _, dtype in result.dtypes]
    assert dtypes == ["bigint", "string", "int", *["string"] * 5, "int"]
    assert_rows(
        result,
        (0, "usable", 5, "Pie", None, None, "PT1H", "2.50", 60),
        (1, "partial", 4, "Pie", None, None, "PT1H", None, None),
        (2, "not_cut", 0, *[None] * 6),
        (3, "partial", 0, *[None] * 6),
    )


def test_archive_and_extracts_have_same_schema(spark, tmp_path):
    beef = {"ingredients": "Beef"}
    data_dir = write_delivered_lines(
        tmp_path,
        beef | {"rating": {"stars": 4, "votes": 2}, "steps": [{"at": [1, 2]}, None]},
        {
            "rating": {"stars": 0.5},
            "steps": [{"at": [None, 4]}, {}],
            "drift": {"a": 1},
            "no": None,
        },
        {"drift": 1, "steps": []},
        "not JSON",
    )
    result = typed_archive_job(spark, data_dir)
    assert_rows(
        result.filter(
            "dataset = 'all' and (value_count > 0 or field_path = 'no')"
        ).drop("dataset"),
        ("ingredients", "string", 1, None),
        ("drift", "string", 2, None),
        ("no", "string", 0, None),
        ("rating", "struct", 2, None),
        ("rating.stars", "double", 2, 4.5),
        ("rating.votes", "bigint", 1, 2.0),
        ("steps", "array", 3, None),
        ("steps[]", "struct", 3, None),
        ("steps[].at", "array", 2, None),
        ("steps[].at[]", "bigint", 3, 7.0),
    )
    rows = result.collect()
    assert (
        len(rows)
        == 3 * len({(row.field_path, row.stored_type) for row in rows})
        == 3 * 18
    )
    leaf_stats = {
        row.dataset: row[3:] for row in rows if row.field_path == "steps[].at[]"
    }
    assert leaf_stats == {"all": (3, 7.0), "beef": (2, 3.0), "moon cheese": (0, None)}


def test_empty_input_still_reports_declared_fields(spark, empty_dir):
    profile_df = typed_archive_job(spark, empty_dir).select(
        "stored_type", "value_count"
    )
    assert_rows(profile_df, *[("string", 0)] * 27)
    assert salvage_job(spark, empty_dir).isEmpty()


def test_rating_report_ignores_ratings_and_keywords_with_invalid_types(spark, tmp_path):
    def make_soup(stars, votes, **extra) -> dict:
        return {
            "recipeCategory": "Soup",
            "rating": {"stars": stars, "votes": votes},
            **extra,
        }

    data_dir = write_delivered_lines(
        tmp_path,
        make_soup(5, 3, keywords=["b", "b", "b", 1], sponsored=True),
        make_soup(1.0, 1, keywords=["é", "z", 1], sponsored="true"),
        make_soup("5", 9, keywords=["z", "é", ["b"], 1, None]),
        make_soup(5, 0, keywords='["b"]'),
        make_soup(5, 2.5, cookTime="PT2H"),
        {"recipeCategory": ["Soup"], "rating": [{"stars": 5, "votes": 1}]},
        "not JSON",
    )
    assert_rows(
        rating_report(spark, data_dir),
        ("Soup", "easy", 4, 1, 2, 4, 4.0, "z"),
        ("Soup", "hard", 1, 0, 0, 0, None, None),
        (None, "easy", 1, 0, 0, 0, None, None),
    )
