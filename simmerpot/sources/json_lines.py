"""Read and parse recipes from JSON Lines files.

Files are read as text and parsed line by line, so a malformed line never fails a job and can be
quarantined with its source file and raw text.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    ltrim,
    replace,
    substring,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from simmerpot.functions.dates import to_utc_date
from simmerpot.functions.json_text import (
    BYTE_ORDER_MARK,
    build_string_schema,
    blank_string_values,
    with_parsed_json,
)
from simmerpot.functions.text import is_blank
from simmerpot.sources.files import file_stream

# The declared recipe fields, as spelled in the source files. All of them are strings.
RECIPE_FIELDS = (
    "name",
    "ingredients",
    "url",
    "image",
    "cookTime",
    "recipeYield",
    "datePublished",
    "prepTime",
    "description",
)

# Temporary placeholder for empty field names and empty strings, which schema inference ignores.
_FILLING = "\uffff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory tree into one `file_name`, `line_text` row per line."""
    lines = spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        col("_metadata.file_path").alias("file_name"), col("value").alias("line_text")
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that land in `folder`, with the `read_lines` columns plus `load_date`.

    The load date comes from an enclosing `load_date=yyyy-MM-dd` partition directory, falling back
    to the file's modification date in UTC.
    """
    reader = file_stream(spark, files_per_batch)
    lines = reader.text(str(folder), lineSep="\n", recursiveFileLookup=True)
    path = col("_metadata.file_path")
    partition_date = substring(
        substring_index(path, "/load_date=", -1), 1, 10
    ).try_cast("date")
    load_date = coalesce(
        when(path.contains("/load_date="), partition_date),
        to_utc_date("_metadata.file_modification_time"),
    )
    return lines.select(
        path.alias("file_name"),
        load_date.alias("load_date"),
        col("value").alias("line_text"),
    )


def parse_lines(lines: DataFrame, fields: Sequence[str] = RECIPE_FIELDS) -> DataFrame:
    """Parse each line into a `record` struct of `fields` and add an `is_malformed` flag.

    `record` is null for blank and malformed lines. A non-blank line is malformed unless it is
    exactly one JSON object.
    """
    parsed = with_parsed_json(
        lines, "record", "line_text", build_string_schema(*fields)
    )
    return parsed.withColumn("is_malformed", isnull("record") & ~is_blank("line_text"))


def records(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return successfully parsed recipes as `extra_columns` followed by one column per field."""
    return parsed.filter(isnotnull("record")).select(*extra_columns, "record.*")


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines with the columns they had before parsing."""
    return parsed.filter("is_malformed").drop("record", "is_malformed")


def reduce_for_inference(parsed: DataFrame) -> DataFrame:
    """Prune parsed lines to the data needed by `malformed_lines` and `infer_fields`.

    Malformed lines are unchanged. Recipes keep their field names and types, but their string
    values are blanked.
    """
    is_malformed = col("is_malformed")
    text = col("line_text")
    return parsed.filter(is_malformed | isnotnull("record")).select(
        when(is_malformed, col("file_name")).alias("file_name"),
        when(is_malformed, text)
        .otherwise(blank_string_values(text))
        .alias("line_text"),
        is_malformed,
    )


def infer_fields(lines: DataFrame, *, all_recipes: bool = False) -> StructType:
    """Return a schema of the declared fields as strings, then other fields with inferred types.

    Uses Spark's JSON schema inference in one pass over all recipes. Mixed integers and fractions
    widen to double, and any other type conflict falls back to string. Set `all_recipes` to skip
    the initial validation parse when every line is known to be a recipe.
    """
    spark = lines.sparkSession
    json_df = (
        lines
        if all_recipes
        else parse_lines(lines, ["name"]).filter(isnotnull("record"))
    )
    text = ltrim("line_text", lit(BYTE_ORDER_MARK))
    json_df = json_df.select(replace(text, lit('""'), lit(f'"{_FILLING}"')))
    # Use the JVM API: PySpark infers schemas only from files, where malformed lines would add
    # fields, and from RDDs, which would serialize every line through Python.
    dataset = getattr(json_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    schema = _deduplicate_fields(
        DataFrame(spark._jsparkSession.read().json(dataset), spark).schema
    )
    undeclared_fields = (field for field in schema if field.name not in RECIPE_FIELDS)
    return StructType([*build_string_schema(*RECIPE_FIELDS), *undeclared_fields])


def parse_typed_records(
    lines: DataFrame, schema: StructType, reserved: Collection[str] = ()
) -> DataFrame:
    """Parse the recipes in `lines` into one column per field, regardless of the schema's width.

    Output columns never use a `reserved` name; see `with_parsed_json`.
    """
    return records(with_parsed_json(lines, "record", "line_text", schema, reserved))


def field_as_text(recipes: DataFrame, name: str) -> Column:
    """Return a `parse_typed_records` column of any type as a string, or null if it is missing."""
    if name not in recipes.columns:
        return lit(None).cast("string")
    is_nested = isinstance(recipes.schema[name].dataType, ArrayType | StructType)
    return to_json(name) if is_nested else col(name).cast("string")


def read_json_recipes(
    spark: SparkSession, path: str, *, all_fields: bool = False
) -> DataFrame:
    """Read JSON Lines recipes with the declared fields, plus inferred ones if `all_fields`."""
    lines = read_lines(spark, path)
    return (
        parse_typed_records(lines, infer_fields(lines))
        if all_fields
        else records(parse_lines(lines))
    )


def _deduplicate_fields(data_type: DataType) -> DataType:
    """Deduplicate fields inferred from repeated JSON keys, using string when types conflict."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_fields(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    types = {}
    for field in data_type:
        name, field_type = field.name.removesuffix(_FILLING), _deduplicate_fields(
            field.dataType
        )
        types[name] = (
            field_type if types.get(name, field_type) == field_type else StringType()
        )
    return StructType(
        [StructField(name, field_type) for name, field_type in types.items()]
    )
