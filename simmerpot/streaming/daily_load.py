"""Incremental load: each run ingests only the files that landed since the previous run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from simmerpot.functions.difficulty import difficulty
from simmerpot.jobs.steps import REPORT
from simmerpot.operators.enrich import enrich
from simmerpot.operators.reports import (
    average_from_totals,
    report_from_totals,
    recipe_total_aggs,
    running_totals,
)
from simmerpot.sources.batch_tables import BatchTable
from simmerpot.sources.files import join_path
from simmerpot.sources.json_lines import parse_lines
from simmerpot.sources.sinks import write_report
from simmerpot.streaming.runner import start

LINES_DIR = "lines"

_LEDGER_SCHEMA = "file_name string, load_date date, difficulty string, recipe_count bigint, minute_sum bigint"


def start_load(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append the lines of new files to the `lines` table and refresh `report.csv`.

    Each batch is partitioned by `kind`: "recipe" (enriched fields), "malformed" (raw text) and
    "blank". Each line is therefore parsed and written once, and a backlog needs no caching.

    The checkpoint determines which files are new. The `loadedFiles` table is an audit log that also
    stores per-file totals, so the report never rescans the stored recipes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger = _ledger_table(batch_df.sparkSession, folder)
        is_malformed = col("is_malformed")
        kind = when(isnotnull("record"), "recipe").when(is_malformed, "malformed")
        parsed = parse_lines(batch_df).select(
            "file_name",
            "load_date",
            kind.otherwise("blank").alias("kind"),
            when(is_malformed, col("line_text")).alias("line_text"),
            "record.*",
        )
        enriched = enrich(parsed)
        lines_table = BatchTable(
            batch_df.sparkSession, join_path(folder, LINES_DIR), enriched.schema, "kind"
        )
        ledger.write(batch_id, _totals_by_file(lines_table.write(batch_id, enriched)))
        totals = ledger.read().filter(isnotnull("difficulty"))
        write_report(report_from_totals(totals), join_path(folder, REPORT))

    return start(
        lines.sparkSession, lines.writeStream.foreachBatch(process_batch), folder, every
    )


def read_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return every loaded file with its `load_date` and `recipe_count`."""
    by_file = _ledger_table(spark, folder).read().groupBy("file_name", "load_date")
    return by_file.agg(F.sum("recipe_count").alias("recipe_count"))


def read_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cumulative difficulty report as of each date on which a file landed."""
    return running_totals(_ledger_table(spark, folder).read(), "load_date").select(
        "load_date", "difficulty", "new_count", "recipe_count", average_from_totals()
    )


def _totals_by_file(lines: DataFrame) -> DataFrame:
    """Aggregate by file and difficulty. Non-recipe lines get a null difficulty and a zero count."""
    difficulty_col = when(col("kind") == "recipe", difficulty("total_cook_time")).alias(
        "difficulty"
    )
    totals = lines.groupBy("file_name", "load_date", difficulty_col).agg(
        *recipe_total_aggs()
    )
    recipe_count = when(isnotnull("difficulty"), col("recipe_count")).otherwise(0)
    return totals.withColumn("recipe_count", recipe_count)


def _ledger_table(spark: SparkSession, folder: str) -> BatchTable:
    return BatchTable(spark, join_path(folder, "loadedFiles"), _LEDGER_SCHEMA)
