"""Archive all input recipes as typed Parquet, with per-term extracts that share the schema."""

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, count_if, lit, struct

from simmerpot.functions.text import has_term
from simmerpot.jobs.steps import MALFORMED
from simmerpot.operators.enrich import DERIVED_COLUMNS, enrich
from simmerpot.operators.filters import filter_by_ingredient
from simmerpot.sources.files import join_path
from simmerpot.sources.json_lines import (
    infer_fields,
    malformed_lines,
    reduce_for_inference,
    parse_lines,
    read_lines,
    parse_typed_records,
)
from simmerpot.sources.scratch import cached
from simmerpot.sources.sinks import write_table

ARCHIVE = "archive"


def run_archive(
    spark: SparkSession, input_path: str, output_path: str, terms: Sequence[str] = ()
) -> None:
    """Write `archive`, `malformed`, and one extract per term at `extract_path`. Reruns overwrite.

    The schema is inferred from all recipes, so every extract has the archive's schema, even when
    empty. The input is read twice: once for malformed lines and schema inference, and once for the
    values. Extracts are filtered from the written archive, without rereading the JSON. Matches are
    counted during the archive write, so the scan is skipped for terms with no matches.
    """
    lines = read_lines(spark, input_path)
    with cached(
        reduce_for_inference(parse_lines(lines, ["name"])), StorageLevel.DISK_ONLY
    ) as inference_df:
        write_table(malformed_lines(inference_df), join_path(output_path, MALFORMED))
        schema = infer_fields(
            inference_df.filter(~col("is_malformed")), all_recipes=True
        )
    recipes = enrich(parse_typed_records(lines, schema, reserved=DERIVED_COLUMNS))
    observation = Observation()
    match_counts = array(*(count_if(has_term("ingredients", term)) for term in terms))
    write_table(
        recipes.observe(observation, match_counts.alias("matches")),
        join_path(output_path, ARCHIVE),
    )
    archive_df = spark.read.schema(recipes.schema).parquet(
        join_path(output_path, ARCHIVE)
    )
    for term, match_count in zip(terms, observation.get["matches"], strict=True):
        extract_df = (
            filter_by_ingredient(archive_df, term)
            if match_count
            else archive_df.limit(0)
        )
        write_table(extract_df, extract_path(output_path, term))


def extract_path(output_path: str, term: str) -> str:
    """Return a term's extract directory, lowercased with non a-z characters as code points."""
    escaped_term = "".join(
        char if "a" <= char <= "z" else f"-{ord(char)}-" for char in term.lower()
    )
    return join_path(output_path, f"with-{escaped_term}")


def read_datasets(
    spark: SparkSession, output_path: str, terms: Sequence[str]
) -> DataFrame:
    """Union the archive and its extracts, setting `dataset` to "all" or the extract's term."""
    archive_df = spark.read.parquet(join_path(output_path, ARCHIVE))
    recipe = struct("*").alias("recipe")
    combined_df = archive_df.select(lit("all").alias("dataset"), recipe)
    for term in terms:
        extract_df = spark.read.parquet(extract_path(output_path, term))
        combined_df = combined_df.union(extract_df.select(lit(term), recipe))
    return combined_df
