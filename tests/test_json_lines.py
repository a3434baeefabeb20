import gzip

from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnull

from simmerpot.functions.json_text import extract_typed_fields
from simmerpot.plans.deliveries import scan_json, scan_malformed
from simmerpot.sources.json_lines import (
    RECIPE_FIELDS,
    field_as_text,
    malformed_lines,
    parse_lines,
    read_json_recipes,
    read_lines,
)
from simmerpot.sources.scratch import materialize
from tests.support import assert_rows, at, evaluate, write_lines, write_tables

# Synthetic lines, intentionally malformed.
MALFORMED = [
    *(
        '{"name": "cut',
        '{"name": [1',
        "plain text",
        "12",
        '"text"',
        "null",
        "[]",
        "[{}]",
    ),
    *(
        "{'name': 'a'}",
        '{"name": NaN}',
        '{"name": "a"} b',
        '{"name": "a"}{}',
        '{"name": "a"},{}',
    ),
    *('{"name": "a"}]}', '{"name": "a",}', '{"other": "\\q"}', '{"other": "\t"}'),
    *(
        '],"values":[{"name":"forged"}',
        '{"name": "a"}],"more":[{}',
        '{"name": "\\q"}',
        "{},null",
    ),
]


def test_lines_are_classified_as_recipe_malformed_or_blank(spark, tmp_path):
    path = tmp_path / "deep" / "export.json"
    write_lines(
        path, {"name": "Stew"}, "", *MALFORMED, " \t\r", "{}", ' {"name":\r"Soup"}\r'
    )

    assert_rows(
        read_json_recipes(spark, tmp_path).select("name"), ("Stew",), (None,), ("Soup",)
    )
    malformed_df = malformed_lines(parse_lines(read_lines(spark, tmp_path)))
    assert_rows(malformed_df, *((f"file:{path}", text) for text in MALFORMED))


def test_values_of_any_type_are_read_as_strings(spark, tmp_path):
    values = [
        '"\\u00bd\\n"',
        '""',
        "null",
        '"[2.50]"',
        "8",
        "2.5",
        "true",
        '["a"]',
        '{"b":1}',
    ]
    write_lines(
        tmp_path / "a.json", *(f'{{"Name": 0, "name": {value}}}' for value in values)
    )
    expected = ["½\n", "", None, "[2.50]", *values[4:]]
    assert_rows(read_json_recipes(spark, tmp_path).select("name"), *zip(expected))


def test_numeric_literals_preserve_original_formatting(spark, tmp_path):
    values = [
        "4",
        "-0",
        "2.5",
        "2.50",
        "1e3",
        "1E999",
        "0.0001",
        "12345678.5",
        '{"name":1.50}',
    ]
    values += [
        "[2.50,1e3,0.12345678901234567890123,1E999]",
        r'{"1\"":[-0,true,"2.50",null]}',
    ]
    invalid_values = ["01.50", "1.", "2.50x"]
    lines = (
        f'{{"image": 2.5, "recipeYield" : {value}}}'
        for value in values + invalid_values
    )
    (tmp_path / "a.json.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    recipes = read_json_recipes(spark, tmp_path).select("image", "recipeYield")
    assert_rows(recipes, *(("2.5", value) for value in values))


def test_byte_order_mark_is_handled_consistently_on_every_line(spark, tmp_path):
    texts = ['\ufeff{"name": "first"}', '\ufeff{"name": "second"}', "\ufeffjunk", ""]
    lines = [(i, "a.json", i, at(), text) for i, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, recipe_jsonl=lines)
    assert_rows(scan_json(spark, data_dir).select("name"), ("first",), ("second",))
    assert_rows(scan_malformed(spark, data_dir).select("line_text"), ("\ufeffjunk",))


def test_json_field_types_are_detected(spark):
    line = r'{"a": 1, "b": "1", "c": "{", "d": {"x": 1, "x": 2}, "e\"": [], "f": false, "a": null}'
    (fields,) = evaluate(spark, extract_typed_fields("x"), [line])
    assert sorted(fields) == [
        ("a", "null", None),
        ("b", "string", "1"),
        ("c", "string", "{"),
        ("d", "object", None),
        ('e"', "array", None),
        ("f", "boolean", None),
    ]


def test_long_string_with_many_escapes_is_not_truncated(spark):
    line = '{"a": "' + 'x\\"' * 100_000 + '"}'
    length = F.length(extract_typed_fields("x")[0]["string_value"])
    assert evaluate(spark, length, [line, line.removesuffix('"}')]) == [200_000, None]


def test_undeclared_fields_keep_their_types(spark, tmp_path):
    write_lines(
        tmp_path / "a.json",
        '{"rating": {"stars": 4, "by": 1.50}, "keywords": ["a", null], "sponsored": true, "x": 1}',
        '{"rating": {"stars": 4.5, "by": "me"}, "keywords": [], "drift": [1e3]}',
        '{"rating": null, "drift": "text", "name": 7, "x": ""}',
        '{"only_in_a_malformed_line": 1} and more',
    )
    recipes = read_json_recipes(spark, tmp_path, all_fields=True)

    assert recipes.dtypes == [
        *((name, "string") for name in RECIPE_FIELDS),
        ("drift", "string"),
        ("keywords", "array<string>"),
        ("rating", "struct<by:string,stars:double>"),
        ("sponsored", "boolean"),
        ("x", "string"),
    ]
    assert_rows(
        recipes.select("drift", "keywords", "rating.*", "sponsored", isnull("rating")),
        (None, ("a", None), "1.50", 4.0, True, False),
        ("[1e3]", (), "me", 4.5, None, False),
        ("text", None, None, None, None, True),
    )
    text_df = recipes.select(
        *(field_as_text(recipes, name) for name in ("absent", "keywords"))
    )
    assert_rows(text_df, (None, '["a",null]'), (None, "[]"), (None, None))


def test_wide_schema_with_colliding_field_names_is_materialized(spark, tmp_path):
    wide_fields = {f"field{i}": i for i in range(250)}
    edge_cases = {
        "name": "Stew",
        "Name": "cased",
        "a.b`": "signs",
        "": "empty",
        "in": {"a": 1, "A": 2},
    }
    write_lines(
        tmp_path / "a.json", wide_fields | edge_cases, '{"twice": 1, "twice": [2]}'
    )
    recipes = materialize(
        read_json_recipes(spark, tmp_path, all_fields=True), "recipes"
    )

    stew, other = (row.asDict(True) for row in recipes.orderBy(desc("name")).collect())
    renamed = {"Name_": "cased", "a.b`": "signs", "_": "empty", "in": {"A": 2, "a_": 1}}
    assert {name: stew[name] for name in wide_fields | renamed} == wide_fields | renamed
    assert (stew["name"], other["twice"]) == ("Stew", "[2]")
