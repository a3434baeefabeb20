"""Tests for the archive job's handling of edge-case lines and its number of file scans."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, struct

from simmerpot.functions.json_text import blank_string_values
from simmerpot.jobs import archive
from simmerpot.operators.enrich import DERIVED_COLUMNS
from simmerpot.operators.profiling import profile_datasets
from simmerpot.sources.json_lines import read_json_recipes
from tests.support import assert_rows, evaluate, collect_rows, write_lines

# Synthetic records that are intentionally malformed.
MALFORMED = [
    '{"cut": "off',
    '{"cut": "off',
    '{"glued": 1},{"on": 2}',
    '{"escape": "\\q"}',
    "[{}]",
]
# Synthetic edge-case records that are still valid.
RECIPES = [
    *[
        '{"name": "Stew", "ingredients": "Beef\\nleek", "rating": {"stars": 4, "name": "x"}}'
    ]
    * 2,
    '\ufeff{"ingredients": null, "rating": {"stars": 1.0}, "day": "2024-03-01", "digits": "12"}',
    r'{"ingredients": ["leek"], "a\"": "\": 1, \"b", "c\\" : "\\", "": "", "list": [":", 1]}',
    ' {"twice": 1, "twice": "2", "Name": 2.50, "drift": "", "big": 123456789012345678901}\r',
    '{"ingredients": "tofu", "drift": {"a": ""}, "steps": [{"do": "stir"}, {"at": [1e3]}, null]}',
    "{}",
]


@pytest.fixture
def scans(monkeypatch) -> list[str]:
    """Record the file format of each scan triggered by the job's writes and schema inference."""
    formats, seen_plan_ids = [], []

    def record_scans(plan) -> None:
        leaves = plan.collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName().startswith("Scan "):
                formats.append(leaf.nodeName().split()[1])
            elif leaf.nodeName() == "InMemoryTableScan":
                cached_plan = leaf.relation().cachedPlan()
                if cached_plan.id() not in seen_plan_ids:
                    seen_plan_ids.append(cached_plan.id())
                    record_scans(cached_plan)

    def spy_on(action):
        def wrapper(df, *args, **kwargs):
            record_scans(df._jdf.queryExecution().sparkPlan())
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("write_table", "infer_fields"):
        monkeypatch.setattr(archive, name, spy_on(getattr(archive, name)))
    return formats


def run_archive_job(spark, folder: Path, *terms: str) -> Path:
    write_lines(folder / "in" / "a.json", "", *RECIPES, " \t", *MALFORMED)
    archive.run_archive(spark, str(folder / "in"), str(folder / "out"), terms)
    return folder / "out"


def test_input_files_are_scanned_twice(spark, tmp_path, scans):
    run_archive_job(spark, tmp_path)
    assert scans == ["text", "text"]


def test_archive_is_scanned_only_for_terms_with_matches(spark, tmp_path, scans):
    expected_counts = {"quince": 0, "BEEF": 2, "beef\nleek": 0, "leek": 3}
    out = run_archive_job(spark, tmp_path, *expected_counts)

    assert scans.count("parquet") == 2
    schema = spark.read.parquet(str(out / "archive")).schema
    for term, count in expected_counts.items():
        extract_df = spark.read.parquet(archive.extract_path(str(out), term))
        assert (extract_df.schema, extract_df.count()) == (schema, count)


def test_rerun_without_matches_empties_extract(spark, tmp_path):
    out = run_archive_job(spark, tmp_path, "beef")
    write_lines(tmp_path / "in" / "a.json", {"ingredients": None})
    archive.run_archive(spark, str(tmp_path / "in"), str(out), ["beef"])

    subdirs = ("archive", "with-beef", "malformed")
    assert [spark.read.parquet(str(out / name)).count() for name in subdirs] == [
        1,
        0,
        0,
    ]


def test_archived_edge_cases_match_reader_output(spark, tmp_path):
    out = run_archive_job(spark, tmp_path)

    archive_df = spark.read.parquet(str(out / "archive")).drop(*DERIVED_COLUMNS)
    source_df = read_json_recipes(spark, tmp_path / "in", all_fields=True)
    assert (archive_df.dtypes, collect_rows(archive_df)) == (
        source_df.dtypes,
        collect_rows(source_df),
    )
    assert archive_df.count() == len(RECIPES)
    source_uri = f"file:{tmp_path}/in/a.json"
    assert_rows(
        spark.read.parquet(str(out / "malformed")),
        *((source_uri, text) for text in MALFORMED),
    )


def test_only_string_values_are_blanked(spark):
    def make_record(key: str, text: str) -> dict:
        return {key: text, "list": [text, 1.5, {key: [text, text]}, None], "last": True}

    texts = ["", ":", '"', "\\", '": "', '\\": {', "\u2028½😀", 'x"' * 100_000]
    json_options = [{}, {"separators": (",", ":")}, {"separators": (" ,\t", "\r : ")}]
    cases = [
        (text, opts | {"ensure_ascii": not opts})
        for text in texts
        for opts in json_options
    ]
    lines = [json.dumps(make_record(text, text), **opts) for text, opts in cases]
    expected = [json.dumps(make_record(text, ""), **opts) for text, opts in cases]
    assert evaluate(spark, blank_string_values("x"), [*lines, None]) == [
        *expected,
        None,
    ]


def profile_lines(spark, folder: Path, *lines: dict):
    write_lines(folder / "a.json", *lines)
    recipes = read_json_recipes(spark, folder, all_fields=True)
    datasets = recipes.select(lit("all").alias("dataset"), struct("*").alias("recipe"))
    return profile_datasets(datasets, ["all", "none"])


def test_profile_explodes_paths_only_after_aggregation(spark, tmp_path, capsys):
    profile_lines(spark, tmp_path, {"keywords": ["a"]}).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Generate inline") < plan.index("HashAggregate")


def test_profile_handles_nulls_nested_arrays_and_colliding_paths(spark, tmp_path):
    full = {"a": {"b": 1}, "a.b": 2, "grid": [[1, None], None, [], [2.5]]}
    sparse = [{"a": {"b": None}, "a.b": 4, "grid": []}, {"a": None, "grid": None}, {}]
    result = profile_lines(spark, tmp_path, full, full, *sparse).filter(
        "stored_type != 'string'"
    )
    path_stats = [
        ("a", "struct", 3, None),
        ("a.b", "bigint", 5, 10.0),
        ("grid", "array", 3, None),
        ("grid[]", "array", 6, None),
        ("grid[][]", "double", 4, 7.0),
    ]
    empty_dataset_rows = (
        ("none", path, dtype, 0, None) for path, dtype, _, _ in path_stats
    )
    assert_rows(result, *(("all", *stats) for stats in path_stats), *empty_dataset_rows)
