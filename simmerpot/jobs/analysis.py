"""Ad hoc analysis job that prints a summary for one ingredient to the console."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from simmerpot.jobs.steps import (
    MALFORMED,
    filter_lines_by_kind,
    aggregate_match_totals,
    classify_lines,
    write_reports,
)
from simmerpot.operators.errors import first_errors
from simmerpot.operators.reports import AVERAGE_COLUMN, report_from_totals
from simmerpot.sources.files import join_path
from simmerpot.sources.json_lines import read_lines
from simmerpot.sources.scratch import cached
from simmerpot.sources.settings import DEFAULT_TERM
from simmerpot.sources.sinks import write_table

MAX_SHOWN_ERRORS = 20


def run_analysis(
    spark: SparkSession, input_path: str, output_path: str, term: str = DEFAULT_TERM
) -> int:
    """Print invalid cook times, the match count and the full report, and return the match count.

    Writes `malformed`, `report.csv` and `reportFiltered.csv` like the main ETL job, but needs no
    settings file and writes no extract.
    """
    with (
        cached(
            classify_lines(read_lines(spark, input_path), term, keep_matches=False)
        ) as lines,
        cached(aggregate_match_totals(lines)) as totals,
    ):
        write_table(
            filter_lines_by_kind(lines, "is_malformed"),
            join_path(output_path, MALFORMED),
        )
        errors = first_errors(lines.filter("is_recipe"), MAX_SHOWN_ERRORS, "file_name")
        errors.select("name", "cookTime").show(MAX_SHOWN_ERRORS, truncate=60)

        match_count = (
            totals.filter("is_match").agg(F.sum("recipe_count")).first()[0] or 0
        )
        print(f"Recipes with {term!r}: {match_count}")
        report_from_totals(totals).orderBy(AVERAGE_COLUMN).show()
        write_reports(totals, output_path)
    return match_count
