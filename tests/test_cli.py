import pytest

from simmerpot.cli import main
from simmerpot.sources.sinks import read_report
from tests.support import assert_rows, write_lines


@pytest.fixture
def paths(tmp_path) -> list[str]:
    recipe = {
        "name": "Stew",
        "ingredients": "beef",
        "cookTime": "PT1H",
        "prepTime": "PT5M",
    }
    write_lines(tmp_path / "in" / "a.json", recipe)
    return ["-i", str(tmp_path / "in"), "-o", str(tmp_path / "out")]


@pytest.mark.parametrize("job", ["etl", "analysis", "validate", "load"])
def test_each_file_job_writes_report(spark, paths, tmp_path, job):
    write_lines(tmp_path / "settings.json", {"filter_ingredients": "beef"})
    config_args = ["-c", str(tmp_path / "settings.json")] if job == "etl" else []
    main([job, *paths, *config_args], spark)
    assert_rows(read_report(spark, tmp_path / "out" / "report.csv"), ("hard", 65.0))


def test_salvage_recovers_lines_quarantined_by_archive(spark, paths, tmp_path):
    # Synthetic record that is intentionally truncated.
    truncated = '{"name": "Pie", "ingredients": "", "cookTime": "PT5M", "prepTime": null, "url": "ht'
    write_lines(tmp_path / "in" / "b.json", truncated)
    out = tmp_path / "out"
    for _ in range(2):
        main(["archive", *paths, "-t", "Beef"], spark)
        main(["salvage", "-i", str(out / "malformed"), "-o", str(out)], spark)
    assert_rows(spark.read.parquet(str(out / "with-beef")).select("name"), ("Stew",))
    assert_rows(
        spark.read.parquet(str(out / "salvaged")).select("total_cook_time"), (5,)
    )


def test_query_is_resolved_by_name(spark, empty_dir, capsys):
    main(["query", "reports.count_matching", "-i", empty_dir], spark)
    assert "match_count" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["watch", "-c", "missing.json"], "no settings file"),
        (["query", "reports"], "no query"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    spark, paths, capsys, arguments, message
):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, *paths], spark)
    assert exc_info.value.code != 0
    assert message in capsys.readouterr().err
