"""Streaming version of the main ETL job, reading from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from simmerpot.functions.durations import is_duration
from simmerpot.jobs.steps import (
    EXTRACT,
    MALFORMED,
    filter_lines_by_kind,
    aggregate_match_totals,
    classify_lines,
    write_reports,
)
from simmerpot.operators.enrich import enrich
from simmerpot.operators.reports import (
    merge_total_aggs,
    average_from_totals,
    explode_by_report,
)
from simmerpot.sources.batch_tables import BatchTable, append_batch
from simmerpot.sources.files import join_path
from simmerpot.sources.json_lines import parse_lines, records
from simmerpot.sources.scratch import cached
from simmerpot.sources.settings import DEFAULT_TERM
from simmerpot.streaming.runner import start

COOK_TIME_ERRORS_DIR = "cookTimeErrors"

_TOTALS_SCHEMA = (
    "is_match boolean, difficulty string, recipe_count bigint, minute_sum bigint"
)


def start_etl(
    lines: DataFrame, folder: str, term: str = DEFAULT_TERM, every: str | None = None
) -> StreamingQuery:
    """Append malformed lines, cook time errors and enriched matches, and refresh both CSV reports.

    The reports are derived from six running totals, so a batch never rescans earlier recipes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table = _totals_table(batch_df.sparkSession, folder)
        with cached(classify_lines(batch_df, term)) as classified:
            errors = classified.filter("is_recipe").filter(~is_duration("cookTime"))
            outputs = {
                MALFORMED: filter_lines_by_kind(classified, "is_malformed"),
                COOK_TIME_ERRORS_DIR: errors.select("file_name", "name", "cookTime"),
                EXTRACT: enrich(
                    records(parse_lines(filter_lines_by_kind(classified, "is_match")))
                ),
            }
            for name, df in outputs.items():
                append_batch(df, join_path(folder, name), batch_id)
            partial_totals = totals_table.read_version(before=batch_id).unionByName(
                aggregate_match_totals(classified)
            )
            merged_totals = partial_totals.groupBy("is_match", "difficulty").agg(
                *merge_total_aggs()
            )
            write_reports(totals_table.write(batch_id, merged_totals), folder)

    return start(
        lines.sparkSession, lines.writeStream.foreachBatch(process_batch), folder, every
    )


def read_etl_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return both current reports, including the recipe count for each average."""
    totals = explode_by_report(_totals_table(spark, folder).read_version())
    return (
        totals.groupBy("report", "difficulty")
        .agg(*merge_total_aggs())
        .select("report", "difficulty", "recipe_count", average_from_totals())
    )


def _totals_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, join_path(folder, "totals"), _TOTALS_SCHEMA)
