import csv
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from simmerpot.jobs.analysis import run_analysis
from simmerpot.jobs.etl import run_etl, write_extract
from simmerpot.jobs.multi_config import run_all_configs
from simmerpot.jobs.publish import publish, rebuild_year, summarise_published
from simmerpot.jobs.validated import ACCEPTED, QUARANTINE, run_validated_etl
from simmerpot.operators.enrich import DERIVED_COLUMNS
from simmerpot.sources.json_lines import RECIPE_FIELDS
from simmerpot.sources.settings import SettingsError
from tests.support import assert_rows, make_recipes_df, make_table_df, write_lines

HEADER = ["difficulty", "avg_total_cooking_time"]
LONG_INVALID_DURATION = "until it is done " * 40
# Synthetic record, intentionally truncated.
MALFORMED_LINE = '{"name": "Pie", "ingredients": "beef'


def recipe(name, ingredients, cook, prep, **extra) -> dict:
    return {
        "name": name,
        "ingredients": ingredients,
        "cookTime": cook,
        "prepTime": prep,
        **extra,
    }


def read_csv(folder: Path) -> list[list[str]]:
    """Return the header and sorted rows of the single CSV file in a report directory."""
    (csv_path,) = folder.glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        header, *rows = csv.reader(csv_file)
    return [header, *sorted(rows)]


def count_cached_rdds(spark) -> int:
    return len(spark.sparkContext._jsc.getPersistentRDDs())


@pytest.fixture
def landing(tmp_path) -> Path:
    write_lines(
        tmp_path / "in" / "a.json",
        recipe("Stew", "1 lb BEEF\nsalt", "PT2H", "PT10M", rating={"stars": 5}),
        recipe("Toast", "bread", LONG_INVALID_DURATION, "PT5M"),
        MALFORMED_LINE,
        "",
    )
    write_lines(
        tmp_path / "in" / "b.json",
        recipe("Salad", "beefsteak tomato", "PT", "PT10M"),
        recipe(" ", None, "PT30M", "soon"),
    )
    return tmp_path / "in"


def write_settings_file(term, folder: Path) -> Path:
    path = folder / "settings.json"
    path.write_text(json.dumps({"filter_ingredients": term, "team": "menus"}))
    return path


def test_etl_writes_all_outputs(spark, landing, tmp_path, caplog):
    out_dir = tmp_path / "out"
    cached_before = count_cached_rdds(spark)
    run_etl(spark, landing, out_dir, write_settings_file("Beef", tmp_path))

    expected_rows = [["easy", "7.5"], ["hard", "130.0"], ["medium", "30.0"]]
    assert read_csv(out_dir / "report.csv") == [HEADER, *expected_rows]
    assert read_csv(out_dir / "reportFiltered.csv") == [
        HEADER,
        ["easy", "10.0"],
        ["hard", "130.0"],
    ]
    extract_df = spark.read.parquet(str(out_dir / "ingredientsFiltered"))
    assert extract_df.columns == [*RECIPE_FIELDS, "rating", *DERIVED_COLUMNS]
    assert_rows(
        extract_df.select(
            "name", "rating.stars", "ingredientsProcessed", "cookTimeProcessed.value"
        ),
        ("Stew", 5, ("1 lb BEEF", "salt"), 120),
        ("Salad", None, ("beefsteak tomato",), 0),
    )
    assert_rows(
        spark.read.parquet(str(out_dir / "malformed")).select("line_text"),
        (MALFORMED_LINE,),
    )
    (log_message,) = caplog.messages
    assert "Toast" in log_message and LONG_INVALID_DURATION in log_message
    assert count_cached_rdds(spark) <= cached_before


def test_rerun_overwrites_all_outputs(spark, landing, tmp_path):
    out_dir = tmp_path / "out"
    run_etl(spark, landing, out_dir, write_settings_file("beef", tmp_path))
    # Simulate a temporary file left by an interrupted write.
    write_lines(
        out_dir / "report.csv" / "_temporary" / "0" / "part-00000-stale.csv", "easy,1.0"
    )
    run_etl(spark, landing / "b.json", out_dir, write_settings_file("tofu", tmp_path))

    assert read_csv(out_dir / "report.csv") == [
        HEADER,
        ["easy", "10.0"],
        ["medium", "30.0"],
    ]
    assert read_csv(out_dir / "reportFiltered.csv") == [HEADER]
    assert spark.read.parquet(str(out_dir / "ingredientsFiltered")).isEmpty()
    assert spark.read.parquet(str(out_dir / "malformed")).isEmpty()


def test_publish_does_not_overwrite_non_output_directory(spark, landing):
    with pytest.raises(FileExistsError, match="a.json"):
        publish(make_recipes_df(spark), landing)
    assert (landing / "a.json").exists()


@pytest.mark.parametrize(
    "text",
    [None, "", "[]", "{}", '{"filter_ingredients": 3}', '{"filter_ingredients": "be'],
)
def test_invalid_settings_are_rejected_before_reading_data(spark, tmp_path, text):
    settings_path = tmp_path / "settings.json"
    if text is not None:
        settings_path.write_text(text)
    with pytest.raises(SettingsError):
        run_etl(spark, tmp_path / "no-such-input", tmp_path / "out", settings_path)
    assert not (tmp_path / "out").exists()


def test_analysis_prints_errors_count_and_report(spark, landing, tmp_path, capsys):
    assert run_analysis(spark, landing, tmp_path / "out", "SALT") == 1

    stdout = capsys.readouterr().out
    assert all(part in stdout for part in ["Toast", "Recipes with 'SALT': 1", "130.0"])
    assert read_csv(tmp_path / "out" / "reportFiltered.csv") == [
        HEADER,
        ["hard", "130.0"],
    ]


def test_validated_etl_quarantines_with_first_failure_reason(spark, landing, tmp_path):
    out_dir = tmp_path / "out"
    for _ in range(2):
        run_validated_etl(spark, landing, out_dir)

    quarantine_df = spark.read.parquet(str(out_dir / QUARANTINE))
    assert_rows(
        quarantine_df.select("reason"), ("malformed",), ("no_name",), ("bad_cook_time",)
    )
    assert (
        quarantine_df.filter("reason = 'malformed'").first().line_text == MALFORMED_LINE
    )
    accepted_df = spark.read.parquet(str(out_dir / ACCEPTED))
    assert_rows(
        accepted_df.select("name", "total_cook_time"), ("Stew", 130), ("Salad", 10)
    )
    assert read_csv(out_dir / "report.csv") == [
        HEADER,
        ["easy", "10.0"],
        ["hard", "130.0"],
    ]


def test_each_config_gets_its_own_report(spark, tmp_path):
    recipes = make_recipes_df(
        spark, {"ingredients": 'a "big", egg', "cooktime": "PT5M"}
    )
    texts = {1: json.dumps({"filter_ingredients": ' "big",'}), 2: "not JSON", 3: "{}"}
    configs = make_table_df(
        spark, "filter_configs", [(i, "c.json", text) for i, text in texts.items()]
    )
    run_all_configs(recipes, configs, tmp_path)
    run_all_configs(recipes, configs.filter("config_id < 3"), tmp_path)

    assert read_csv(tmp_path / "config_id=1")[1:] == [
        ["easy", "ok", ' "big",', "1", "5.0"]
    ]
    assert read_csv(tmp_path / "config_id=2")[1:] == [["none", "invalid", "", "0", ""]]
    assert not (tmp_path / "config_id=3").exists()


def test_rebuild_year_overwrites_only_target_partition(spark, tmp_path):
    def make_dated_df(*days, cook):
        return make_recipes_df(
            spark, *({"datepublished": day, "cooktime": cook} for day in days)
        )

    publish(
        make_dated_df(
            "2021-01-01", "2022-01-01", "2023-01-01", "2023-02-30", cook="PT5M"
        ),
        tmp_path,
    )
    files_before = set((tmp_path / "published_year=2022").iterdir())
    corrected_df = make_dated_df(
        "2022-01-01", "2023-01-01", "2023-06-01", "2023-02-30", cook="PT2H"
    )
    rebuild_year(corrected_df, tmp_path, "2023")
    rebuild_year(corrected_df, tmp_path, "2021")

    assert_rows(
        summarise_published(spark, tmp_path),
        ("2022", "easy", 1, 5.0),
        ("2023", "hard", 2, 120.0),
        ("unknown", "easy", 1, 5.0),
    )
    assert set((tmp_path / "published_year=2022").iterdir()) == files_before
    published_df = spark.read.parquet(str(tmp_path))
    assert published_df.columns == [
        *corrected_df.columns,
        *DERIVED_COLUMNS,
        "published_year",
    ]
    with pytest.raises(ValueError):
        rebuild_year(corrected_df, tmp_path, "2023/..")


def test_small_partitions_have_one_file_and_survive_failed_rebuild(spark, tmp_path):
    records = ({"datepublished": f"{2020 + i % 4}-01-01"} for i in range(80))
    recipes = make_recipes_df(spark, *records).repartition(8)
    publish(recipes, tmp_path)
    files = set(tmp_path.glob("*/*.parquet"))
    assert len(files) == 4

    failing_df = recipes.withColumn("name", raise_error("datePublished").cast("string"))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        rebuild_year(failing_df, tmp_path, "2023")
    assert set(tmp_path.glob("*/*.parquet")) == files


def test_extract_schema_does_not_depend_on_filter_term(spark, landing, tmp_path):
    for term in ("beef", "bread"):
        write_extract(spark, landing, tmp_path / term, term)
        assert ("rating", "struct<stars:bigint>") in spark.read.parquet(
            str(tmp_path / term)
        ).dtypes
