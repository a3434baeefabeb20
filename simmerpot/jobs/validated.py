"""Strict ETL job: quarantine invalid records with a reason instead of defaulting to zero minutes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, when

from simmerpot.functions.difficulty import difficulty
from simmerpot.functions.durations import is_duration
from simmerpot.functions.text import is_blank
from simmerpot.jobs.steps import REPORT
from simmerpot.operators.enrich import enrich
from simmerpot.operators.reports import (
    AVERAGE_COLUMN,
    average_from_totals,
    recipe_total_aggs,
)
from simmerpot.sources.files import join_path
from simmerpot.sources.json_lines import parse_lines, read_lines
from simmerpot.sources.sinks import write_report, write_table

LINES = "lines"
ACCEPTED = f"{LINES}/verdict=accepted"
QUARANTINE = f"{LINES}/verdict=quarantine"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines and add the first applicable rejection `reason`, or null if valid."""
    reason = (
        when(col("is_malformed"), "malformed")
        .when(is_blank("record.name"), "no_name")
        .when(is_blank("record.ingredients"), "no_ingredients")
        .when(~is_duration("record.cookTime"), "bad_cook_time")
        .when(~is_duration("record.prepTime"), "bad_prep_time")
    )
    return parse_lines(lines.filter(~is_blank("line_text"))).withColumn(
        "reason", reason
    )


def run_validated_etl(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write enriched recipes to `ACCEPTED` and rejected lines to `QUARANTINE`, then `report.csv`.

    The two directories are partitions of one table, so each line is parsed and written once
    without caching. A rerun overwrites all three outputs.
    """
    is_rejected = isnotnull("reason")
    # Store only the raw text for rejected lines and only the parsed fields for accepted ones.
    validated = validate_lines(read_lines(spark, input_path)).select(
        when(is_rejected, "quarantine").otherwise("accepted").alias("verdict"),
        "reason",
        "file_name",
        when(is_rejected, col("line_text")).alias("line_text"),
        when(~is_rejected, col("record")).alias("record"),
    )
    lines = enrich(validated.select("*", "record.*").drop("record"))
    write_table(lines, join_path(output_path, LINES), partition_by="verdict")
    accepted = _read_stored_lines(spark, output_path).filter(
        col("verdict") == "accepted"
    )
    totals = accepted.groupBy(difficulty("total_cook_time").alias("difficulty")).agg(
        *recipe_total_aggs()
    )
    write_report(
        totals.select("difficulty", average_from_totals()),
        join_path(output_path, REPORT),
    )


def read_outcomes(spark: SparkSession, output_path: str) -> DataFrame:
    """Aggregate stored lines by `outcome`: the rejection reason, or the difficulty if accepted."""
    outcome = coalesce("reason", difficulty("total_cook_time")).alias("outcome")
    totals = (
        _read_stored_lines(spark, output_path)
        .groupBy(outcome, "verdict")
        .agg(*recipe_total_aggs())
    )
    return totals.select(
        "outcome",
        col("recipe_count").alias("line_count"),
        when(col("verdict") == "accepted", average_from_totals()).alias(AVERAGE_COLUMN),
    )


def _read_stored_lines(spark: SparkSession, output_path: str) -> DataFrame:
    reader = spark.read.schema("reason string, total_cook_time int, verdict string")
    return reader.parquet(join_path(output_path, LINES))
