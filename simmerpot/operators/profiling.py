"""Profile the values, JSON fields and files of incoming data to check its quality."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from simmerpot.functions.durations import is_duration
from simmerpot.functions.json_text import extract_typed_fields
from simmerpot.functions.text import fingerprint, is_blank
from simmerpot.sources.json_lines import RECIPE_FIELDS, parse_lines


def profile_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute null, blank and exact distinct counts and max length per string field in one scan."""
    unpivoted = df.unpivot([], list(fields), "field_name", "text")
    value_stats = unpivoted.groupBy(
        "field_name", fingerprint("text").alias("value")
    ).agg(
        F.count("*").alias("rows"),
        bool_or(is_blank("text")).alias("is_blank"),
        F.max(length("text")).alias("length"),
    )
    # Add a zero-count row per field so that an empty table still gets a profile.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(fields))).alias("field_name"), lit(0).alias("rows")
    )
    row_count = col("rows")
    is_null = isnull("value")
    return (
        value_stats.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(when(is_null, row_count).otherwise(0)).alias("null_count"),
            F.sum(when(~is_null & col("is_blank"), row_count).otherwise(0)).alias(
                "blank_count"
            ),
            F.count("value").alias("distinct_count"),
            F.max("length").alias("max_length"),
        )
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Compute line count, file count and first-seen time per top-level field and JSON type."""
    fields = lines.select(
        "file_name", "landed_at", inline(extract_typed_fields("line_text"))
    )
    return (
        fields.groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("line_count"),
            count_distinct("file_name").alias("file_count"),
            F.min("landed_at").alias("first_landed_at"),
        )
        .withColumn("is_declared", col("field_name").isin(*RECIPE_FIELDS))
    )


def profile_datasets(datasets: DataFrame, names: Sequence[str]) -> DataFrame:
    """Profile every nested field path of the `recipe` struct for each named `dataset`.

    Each path has its `stored_type`, its non-null `value_count` and, if numeric, its `number_sum`.
    The elements of an array `x` have the path `x[]`.
    """
    recipe_schema = datasets.schema["recipe"].dataType
    metrics = {}
    for path, type_name, count, total in _walk_nested_fields(
        col("recipe"), recipe_schema, ""
    ):
        # A field named "a.b" has the same path as field b of struct a.
        if (path, type_name) in metrics:
            other_count, other_total = metrics[path, type_name]
            count = count + other_count
            total = coalesce(total + other_total, total, other_total)
        metrics[path, type_name] = count, total

    row_exprs, agg_exprs = [], []
    for i, ((path, type_name), (count, total)) in enumerate(metrics.items()):
        row_exprs += [count.alias(f"count{i}"), total.alias(f"total{i}")]
        agg_exprs.append(
            struct(lit(path), lit(type_name), F.sum(f"count{i}"), F.sum(f"total{i}"))
        )
    # Add a placeholder row per dataset so that an empty dataset still gets a profile.
    placeholders = datasets.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(names))).alias("dataset")
    )
    output_cols = ("field_path", "stored_type", "value_count", "number_sum")
    return (
        datasets.unionByName(placeholders, allowMissingColumns=True)
        .select("dataset", *row_exprs)
        .groupBy("dataset")
        .agg(array(*agg_exprs).alias("paths"))
        .select("dataset", inline("paths").alias(*output_cols))
    )


def _walk_nested_fields(
    value: Column, data_type: DataType, path: str, in_array: bool = False
) -> Iterator[tuple[str, str, Column, Column]]:
    """Yield each path under `path` with its type name and per-row count and sum expressions.

    `value` is the row's value at `path`, or an array of all such values if `in_array` is true.
    """
    if isinstance(data_type, StructType):
        prefix = path and f"{path}."
        children = [
            (value[field.name], field.dataType, prefix + field.name)
            for field in data_type
        ]
    elif isinstance(data_type, ArrayType):
        elements = flatten(array_compact(value)) if in_array else value
        children = [(elements, data_type.elementType, f"{path}[]")]
        in_array = True
    else:
        return
    for child, child_type, child_path in children:
        yield child_path, child_type.simpleString().partition("<")[0], *_count_and_sum(
            child, child_type, in_array
        )
        yield from _walk_nested_fields(child, child_type, child_path, in_array)


def _count_and_sum(
    value: Column, data_type: DataType, in_array: bool
) -> tuple[Column, Column]:
    """Return per-row expressions for the count of non-null values and their sum, if numeric."""
    is_numeric = isinstance(data_type, NumericType)
    total = lit(None).cast("double")
    if not in_array:
        return value.isNotNull().cast("int"), (
            value.cast("double") if is_numeric else total
        )
    non_null_values = array_compact(value)
    if is_numeric:
        total = aggregate(non_null_values, total, lambda acc, x: zeroifnull(acc) + x)
    return zeroifnull(array_size(non_null_values)), total


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's lines by type, invalid cook times and previously delivered recipes.

    A file's duplicate count is its recipe count minus the recipe texts first seen in it. First
    occurrences are found by aggregation, so even a text with millions of duplicates is shuffled
    only once per task.
    """
    is_recipe = isnotnull("record")
    flagged = parse_lines(lines, ["cookTime"]).select(
        "file_name",
        "is_malformed",
        struct("landed_at", "line_id", "file_name").alias("origin"),
        is_recipe.alias("is_recipe"),
        (is_recipe & ~is_duration("record.cookTime")).alias("is_cook_error"),
        when(is_recipe, fingerprint("line_text")).alias("text"),
    )
    # Grouping sets give one row per file and one per recipe text while parsing the lines only once.
    group_stats = flagged.groupingSets(
        [["file_name"], ["text"]], "file_name", "text"
    ).agg(
        F.min("origin").alias("first"),
        F.count("*").alias("line_count"),
        count_if(~col("is_recipe") & ~col("is_malformed")).alias("blank_count"),
        count_if("is_malformed").alias("malformed_count"),
        count_if("is_recipe").alias("recipe_count"),
        count_if("is_cook_error").alias("cook_error_count"),
    )
    is_file_row = isnotnull("file_name")
    count_cols = (
        "line_count",
        "blank_count",
        "malformed_count",
        "recipe_count",
        "cook_error_count",
    )
    file_stats = group_stats.groupBy(col("first.file_name").alias("file")).agg(
        F.min("first.landed_at").alias("landed_at"),
        *(F.sum(when(is_file_row, col(name))).alias(name) for name in count_cols),
        F.count("text").alias("first_deliveries"),
    )
    duplicate_count = col("recipe_count") - col("first_deliveries")
    return file_stats.select(
        col("file").alias("file_name"),
        "landed_at",
        *count_cols,
        duplicate_count.alias("repeated_count"),
    )
