"""Salvage job: recover recipes from records truncated by a failed export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    isnull,
    json_object_keys,
    lit,
    size,
    when,
)

from simmerpot.functions.columns import with_column_no_pushdown
from simmerpot.functions.cut_json import repair_truncated_json_column
from simmerpot.functions.json_text import build_string_schema, with_parsed_json
from simmerpot.operators.enrich import enrich
from simmerpot.sources.files import join_path
from simmerpot.sources.json_lines import RECIPE_FIELDS
from simmerpot.sources.scratch import Workspace
from simmerpot.sources.sinks import write_table

SALVAGED = "salvaged"
QUARANTINE = "quarantine"

REQUIRED_FIELDS = ("name", "ingredients", "cookTime", "prepTime")


def salvage_lines(malformed: DataFrame) -> DataFrame:
    """Parse each malformed line's complete fields into `record`; add `field_count` and `outcome`.

    The outcome is "not_cut" if the line is not a truncated JSON object. Otherwise it is "usable"
    if all `REQUIRED_FIELDS` are complete (explicit nulls count), and "partial" if not. Values are
    never truncated or inferred.
    """
    repaired = with_column_no_pushdown(
        malformed, "_object", repair_truncated_json_column("line_text")
    )
    with_field_names = repaired.withColumn(
        "_names", array_distinct(json_object_keys("_object"))
    )
    missing_fields = array_except(lit(list(REQUIRED_FIELDS)), "_names")
    outcome = when(isnull("_object"), "not_cut").when(
        size(missing_fields) == 0, "usable"
    )
    field_count = coalesce(array_size("_names"), lit(0))
    return (
        with_parsed_json(
            with_field_names, "record", "_object", build_string_schema(*RECIPE_FIELDS)
        )
        .withColumns(
            {"outcome": outcome.otherwise("partial"), "field_count": field_count}
        )
        .drop("_object", "_names")
    )


def run_salvage(malformed: DataFrame, output_path: str) -> None:
    """Enrich and write usable recipes to `salvaged`, and write all other lines to `quarantine`.

    Both outputs retain the source metadata columns and are overwritten on rerun.
    """
    is_usable = col("outcome") == "usable"
    with Workspace(malformed.sparkSession, "salvage") as workspace:
        lines = workspace.store(salvage_lines(malformed))
        recipes = (
            lines.filter(is_usable).select("*", "record.*").drop("record", "line_text")
        )
        write_table(enrich(recipes), join_path(output_path, SALVAGED))
        write_table(lines.filter(~is_usable), join_path(output_path, QUARANTINE))


def read_salvage(spark: SparkSession, output_path: str) -> DataFrame:
    """Read and union the salvaged and quarantined rows, with a column per recovered field."""
    quarantined = (
        spark.read.parquet(join_path(output_path, QUARANTINE))
        .select("*", "record.*")
        .drop("record")
    )
    salvaged = spark.read.parquet(join_path(output_path, SALVAGED))
    return salvaged.unionByName(quarantined, allowMissingColumns=True)
