"""Build the ingredient report for multiple config files in a single scan of the recipes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, isnull, lit, when

from simmerpot.functions.json_text import extract_typed_fields
from simmerpot.operators.reports import average_from_totals
from simmerpot.operators.term_reports import totals_by_term
from simmerpot.sources.scratch import materialize
from simmerpot.sources.settings import TERM_FIELD
from simmerpot.sources.sinks import write_partitioned_reports


def parse_config_terms(configs: DataFrame) -> DataFrame:
    """Return each `config_id` with the `term` parsed from `config_text`, or null if invalid."""
    term_fields = F.filter(
        extract_typed_fields("config_text"),
        lambda field: field["field_name"] == TERM_FIELD,
    )
    return configs.select(
        "config_id", get(term_fields, 0)["string_value"].alias("term")
    )


def report_by_config(recipes: DataFrame, configs: DataFrame) -> DataFrame:
    """Build the ingredient report for each config, with `config_status` set to "ok".

    A config with status "invalid" or "no_match" gets a single row with difficulty "none" instead.
    """
    terms = parse_config_terms(configs).withColumnRenamed("config_id", "term_id")
    totals = totals_by_term(recipes, terms, empty_matches_all=True)
    status = (
        when(isnull("term"), "invalid")
        .when(isnull("difficulty"), "no_match")
        .otherwise("ok")
    )
    return terms.join(totals, "term_id", "left").select(
        col("term_id").alias("config_id"),
        coalesce("difficulty", lit("none")).alias("difficulty"),
        status.alias("config_status"),
        "term",
        coalesce("recipe_count", lit(0)).alias("recipe_count"),
        average_from_totals(),
    )


def run_all_configs(
    recipes: DataFrame, configs: DataFrame, output_path: str
) -> DataFrame:
    """Write each config's report to a `config_id=<id>` partition and return all report rows."""
    reports = materialize(report_by_config(recipes, configs), "config-reports")
    write_partitioned_reports(reports, output_path, "config_id")
    return reports
