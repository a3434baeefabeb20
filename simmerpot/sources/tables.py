"""Readers for the five tables of a recipe dataset, stored as `<name>.parquet` in one directory.

The tables use lowercase recipe column names. The readers restore the casing used in the JSON
files, so that operators see the same columns regardless of the source.
"""

from pyspark.sql import DataFrame, SparkSession

from simmerpot.functions.dates import to_utc_date
from simmerpot.sources.files import join_path, file_stream, is_file
from simmerpot.sources.json_lines import RECIPE_FIELDS
from simmerpot.sources.scratch import scratch_folder

_PAGE_SCHEMA = ", ".join(f"{name.lower()} string" for name in ("site", *RECIPE_FIELDS))
_JSON_FIELD_NAMES = {
    name.lower(): name for name in RECIPE_FIELDS if name != name.lower()
}

SCHEMAS = {
    "recipes": f"recipe_id bigint, {_PAGE_SCHEMA}",
    "recipe_updates": (
        "update_id bigint, fetched_at timestamp, received_at timestamp, is_deleted boolean, "
        + _PAGE_SCHEMA
    ),
    "recipe_jsonl": (
        "line_id bigint, file_name string, line_no int, landed_at timestamp, line_text string"
    ),
    "filter_configs": "config_id bigint, file_name string, config_text string",
    "ingredient_terms": "term_id bigint, term string, parent_id bigint",
}


def read_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full export, one row per raw record."""
    return _read_table(spark, data_dir, "recipes").withColumnsRenamed(_JSON_FIELD_NAMES)


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages fetched after the export, one row per delivery, including redeliveries."""
    return _read_table(spark, data_dir, "recipe_updates").withColumnsRenamed(
        _JSON_FIELD_NAMES
    )


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered JSON Lines files, one row per line."""
    return _read_table(spark, data_dir, "recipe_jsonl")


def read_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the filter configs, one row per config file."""
    return _read_table(spark, data_dir, "filter_configs")


def read_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the search terms, each with the ID of its parent term."""
    return _read_table(spark, data_dir, "ingredient_terms")


def stream_updates(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the update feed as a stream that picks up each Parquet file added to the table."""
    path = join_path(data_dir, "recipe_updates.parquet")
    if is_file(spark, path):
        # The file stream source accepts a directory or a glob, but not a plain file path.
        path = join_path(data_dir, "{recipe_updates.parquet}")
    stream = (
        file_stream(spark, files_per_batch)
        .schema(SCHEMAS["recipe_updates"])
        .parquet(path)
    )
    return stream.withColumnsRenamed(_JSON_FIELD_NAMES)


def restore_landing_folder(
    spark: SparkSession, data_dir: str, *, by_day: bool = False
) -> str:
    """Write the archived lines unchanged as JSON Lines files, for reprocessing past deliveries.

    Returns the new directory. With `by_day`, it is partitioned by `load_date` (UTC landing date).
    """
    landing_dir = scratch_folder(spark, "landing")
    lines = read_archived_lines(spark, data_dir).withColumn(
        "load_date", to_utc_date("landed_at")
    )
    partition_cols = ["load_date"] if by_day else []
    lines.select(*partition_cols, "line_text").write.partitionBy(partition_cols).text(
        landing_dir
    )
    return landing_dir


def lowercase_recipe_columns(df: DataFrame) -> DataFrame:
    """Rename the recipe columns to lowercase to match the table schemas."""
    return df.withColumnsRenamed(
        {name: lower for lower, name in _JSON_FIELD_NAMES.items()}
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        join_path(data_dir, f"{name}.parquet")
    )
