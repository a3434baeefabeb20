"""Processing steps and output layout shared by the JSON Lines jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from simmerpot.functions.text import has_term
from simmerpot.operators.reports import totals_by_difficulty, report_from_totals
from simmerpot.sources.files import join_path
from simmerpot.sources.json_lines import parse_lines
from simmerpot.sources.sinks import read_report, write_report

# Output directories, relative to a job's output path.
EXTRACT = "ingredientsFiltered"
REPORT = "report.csv"
FILTERED_REPORT = "reportFiltered.csv"
MALFORMED = "malformed"


def classify_lines(
    lines: DataFrame, term: str, *, keep_matches: bool = True
) -> DataFrame:
    """Parse and classify each line once, pruning columns so the result is small enough to cache.

    Each row has its file name, flags (`is_recipe`, `is_malformed`, `is_match`), title and
    durations. Raw text is retained only for malformed lines and, with `keep_matches`, for matches.
    """
    parsed = parse_lines(lines, ["name", "ingredients", "cookTime", "prepTime"])
    needs_text = col("is_malformed") | (col("is_match") & lit(keep_matches))
    return parsed.withColumn("is_match", has_term("record.ingredients", term)).select(
        "file_name",
        when(needs_text, col("line_text")).alias("line_text"),
        isnotnull("record").alias("is_recipe"),
        "is_malformed",
        "is_match",
        "record.name",
        "record.cookTime",
        "record.prepTime",
    )


def filter_lines_by_kind(classified_lines: DataFrame, flag_column: str) -> DataFrame:
    """Return the file name and text of lines flagged by "is_malformed" or "is_match"."""
    return classified_lines.filter(flag_column).select("file_name", "line_text")


def aggregate_match_totals(classified_lines: DataFrame) -> DataFrame:
    """Aggregate totals by `is_match` and difficulty; the (at most six) rows feed both reports."""
    return totals_by_difficulty(
        classified_lines.filter("is_recipe"), "is_match"
    ).coalesce(1)


def write_reports(totals: DataFrame, output_path: str) -> None:
    """Write the difficulty reports for all recipes and for matching recipes."""
    write_report(report_from_totals(totals), join_path(output_path, REPORT))
    write_report(
        report_from_totals(totals.filter("is_match")),
        join_path(output_path, FILTERED_REPORT),
    )


def read_reports(spark: SparkSession, output_path: str) -> DataFrame:
    """Read and union both reports, with a `report` column set to "all" or "filtered"."""
    full_report, filtered_report = (
        read_report(spark, join_path(output_path, directory)).select(
            lit(name).alias("report"), "*"
        )
        for name, directory in (("all", REPORT), ("filtered", FILTERED_REPORT))
    )
    return full_report.union(filtered_report)
