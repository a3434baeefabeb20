"""Ingestion and data quality queries for delivered files."""

from pyspark.sql import DataFrame, SparkSession

from simmerpot.operators.profiling import (
    audit_files,
    profile_json_fields,
    profile_fields,
)
from simmerpot.operators.ratings import ratings_by_category
from simmerpot.sources.json_lines import malformed_lines, parse_lines, read_json_recipes
from simmerpot.sources.scratch import scratch_folder
from simmerpot.sources.sinks import write_table
from simmerpot.sources.tables import (
    read_archived_lines,
    read_recipes,
    restore_landing_folder,
    lowercase_recipe_columns,
)


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nine schema fields of every recipe from the delivered JSON Lines files."""
    return lowercase_recipe_columns(
        read_json_recipes(spark, restore_landing_folder(spark, data_dir))
    )


def scan_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the lines that are not JSON objects, with their file and position."""
    lines = read_archived_lines(spark, data_dir).drop("landed_at")
    malformed = malformed_lines(parse_lines(lines, ["name"]))
    quarantine_dir = scratch_folder(spark, "quarantine")
    write_table(malformed, quarantine_dir)
    return spark.read.schema(malformed.schema).parquet(quarantine_dir)


def infer_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields in the delivered files, with their JSON types and when they first appeared."""
    return profile_json_fields(read_archived_lines(spark, data_dir))


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the lines of each delivered file to detect corrupt or redelivered exports."""
    return audit_files(read_archived_lines(spark, data_dir))


def rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reader ratings of the delivered recipes by category and difficulty."""
    return ratings_by_category(read_archived_lines(spark, data_dir))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, cardinality and length of every raw field in the export."""
    fields = lowercase_recipe_columns(read_recipes(spark, data_dir)).drop("recipe_id")
    return profile_fields(fields, fields.columns)
