"""Queries that run a batch job on the stored tables and return its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from simmerpot.jobs.analysis import run_analysis
from simmerpot.jobs.archive import read_datasets, run_archive
from simmerpot.jobs.etl import run_etl, write_extract
from simmerpot.jobs.multi_config import run_all_configs
from simmerpot.jobs.publish import publish, rebuild_year, summarise_published
from simmerpot.jobs.salvage import read_salvage, run_salvage
from simmerpot.jobs.steps import read_reports
from simmerpot.jobs.validated import read_outcomes, run_validated_etl
from simmerpot.operators.enrich import DERIVED_COLUMNS, flatten_enriched
from simmerpot.operators.profiling import profile_datasets
from simmerpot.sources.files import join_path
from simmerpot.sources.json_lines import (
    field_as_text,
    malformed_lines,
    parse_lines,
    stream_lines,
)
from simmerpot.sources.scratch import scratch_folder
from simmerpot.sources.settings import DEFAULT_TERM, Settings, save_settings
from simmerpot.sources.tables import (
    read_archived_lines,
    read_configs,
    read_recipes,
    restore_landing_folder,
    lowercase_recipe_columns,
)
from simmerpot.streaming.daily_load import read_load_report, start_load


def etl_job(spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Run the main ETL job on all landing files using a settings file and return both reports."""
    output_dir = scratch_folder(spark, "etl")
    settings_path = join_path(output_dir, "settings.json")
    save_settings(spark, settings_path, Settings(term))
    run_etl(spark, restore_landing_folder(spark, data_dir), output_dir, settings_path)
    return read_reports(spark, output_dir)


def analysis_job(
    spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Run the ad hoc job on all landing files and return both reports plus a match count row."""
    output_dir = scratch_folder(spark, "analysis")
    match_count = run_analysis(
        spark, restore_landing_folder(spark, data_dir), output_dir, term
    )
    count_row = spark.range(1, numPartitions=1).select(
        lit("count").alias("report"),
        lit("any").alias("difficulty"),
        lit(match_count).cast("long").alias("match_count"),
    )
    return read_reports(spark, output_dir).unionByName(
        count_row, allowMissingColumns=True
    )


def ingredient_extract(
    spark: SparkSession, data_dir: str, term: str = DEFAULT_TERM
) -> DataFrame:
    """Extract recipes with an ingredient from the landing files to Parquet and read them back."""
    path = scratch_folder(spark, "extract")
    write_extract(spark, restore_landing_folder(spark, data_dir), path, term)
    extract = spark.read.parquet(path)
    extract = extract.withColumn(
        "recipe_category", field_as_text(extract, "recipeCategory")
    )
    return flatten_enriched(extract, "name", "url", "ingredients", "recipe_category")


def typed_archive_job(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = (DEFAULT_TERM, "moon cheese"),
) -> DataFrame:
    """Archive all landing files with an inferred schema, then profile the archive and extracts."""
    output_dir = scratch_folder(spark, "archive")
    run_archive(spark, restore_landing_folder(spark, data_dir), output_dir, terms)
    raw_fields = col("recipe").dropFields(*DERIVED_COLUMNS)
    datasets = read_datasets(spark, output_dir, terms).withColumn("recipe", raw_fields)
    return profile_datasets(datasets, ["all", *terms])


def salvage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields recovered from each malformed line in the landing files."""
    output_dir = scratch_folder(spark, "salvage")
    parsed = parse_lines(read_archived_lines(spark, data_dir), ["name"])
    run_salvage(malformed_lines(parsed), output_dir)
    fields = ("name", "ingredients", "url", "cooktime", "preptime")
    lines = lowercase_recipe_columns(read_salvage(spark, output_dir))
    return lines.select("line_id", "outcome", "field_count", *fields, "total_cook_time")


def validated_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validated ETL on all landing files and return its report and rejects by reason."""
    output_dir = scratch_folder(spark, "validated")
    run_validated_etl(spark, restore_landing_folder(spark, data_dir), output_dir)
    return read_outcomes(spark, output_dir)


def incremental_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing files incrementally and return the report as of each load date."""
    output_dir = scratch_folder(spark, "load")
    lines = stream_lines(spark, restore_landing_folder(spark, data_dir, by_day=True))
    start_load(lines, output_dir).awaitTermination()
    return read_load_report(spark, output_dir)


def multi_config_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ingredient report for each settings file, continuing past invalid files."""
    recipes = read_recipes(spark, data_dir)
    configs = read_configs(spark, data_dir)
    return run_all_configs(recipes, configs, scratch_folder(spark, "config-reports"))


def publish_by_year(
    spark: SparkSession, data_dir: str, rebuilt_year: str = "2023"
) -> DataFrame:
    """Publish the export partitioned by year, rebuild one year, and summarise the table."""
    recipes = read_recipes(spark, data_dir)
    path = scratch_folder(spark, "published")
    publish(recipes, path)
    rebuild_year(recipes, path, rebuilt_year)
    return summarise_published(spark, path)
