"""Main ETL job: read JSON Lines recipes, write an ingredient extract and two difficulty reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from simmerpot.jobs.steps import (
    EXTRACT,
    MALFORMED,
    filter_lines_by_kind,
    aggregate_match_totals,
    classify_lines,
    write_reports,
)
from simmerpot.operators.enrich import DERIVED_COLUMNS, enrich
from simmerpot.operators.errors import first_errors
from simmerpot.sources.files import join_path
from simmerpot.sources.json_lines import infer_fields, read_lines, parse_typed_records
from simmerpot.sources.scratch import cached
from simmerpot.sources.settings import load_settings
from simmerpot.sources.sinks import write_table

MAX_LOGGED_ERRORS = 100

_log = logging.getLogger(__name__)


def run_etl(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    settings_path: str,
    logged_fields: Sequence[str] = ("cookTime",),
) -> None:
    """Run the main ETL job for the search term in the settings file.

    Logs the first duration parse errors for each of `logged_fields` and writes under `output_path`:

    - `malformed`: lines that are not JSON objects, with their source files;
    - `ingredientsFiltered`: enriched matching recipes, with the schema of the full input;
    - `report.csv` and `reportFiltered.csv`: reports for all recipes and for matching recipes.

    A rerun overwrites all four. Invalid settings raise `SettingsError` before any data is accessed.
    """
    settings = load_settings(spark, settings_path)
    all_lines = read_lines(spark, input_path)
    with cached(classify_lines(all_lines, settings.term)) as lines:
        write_table(
            filter_lines_by_kind(lines, "is_malformed"),
            join_path(output_path, MALFORMED),
        )
        for field in logged_fields:
            _log_errors(lines.filter("is_recipe"), field)
        _write_matches(lines, all_lines, join_path(output_path, EXTRACT))
        with cached(aggregate_match_totals(lines)) as totals:
            write_reports(totals, output_path)


def write_extract(
    spark: SparkSession, input_path: str, extract_path: str, term: str
) -> None:
    """Write only the ETL job's extract: recipes that contain `term`, with all fields preserved."""
    lines = read_lines(spark, input_path)
    _write_matches(classify_lines(lines, term), lines, extract_path)


def _write_matches(
    classified_lines: DataFrame, all_lines: DataFrame, path: str
) -> None:
    matches = filter_lines_by_kind(classified_lines, "is_match")
    write_table(
        enrich(parse_typed_records(matches, infer_fields(all_lines), DERIVED_COLUMNS)),
        path,
    )


def _log_errors(recipes: DataFrame, field: str) -> None:
    for error in first_errors(recipes, MAX_LOGGED_ERRORS, "file_name", field).collect():
        _log.warning(
            "bad %s %r in %r (%s)", field, error[field], error["name"], error.file_name
        )
