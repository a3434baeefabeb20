"""Strict parsing of text that should contain exactly one JSON object.

Every job validates objects through `_unwrap_single_object`, so the counts of recipes, malformed
lines and blank lines always reconcile with the input. Spark's JSON file source cannot guarantee
this: it drops trailing content after an object and expands an array into any number of rows.
"""

import json
import secrets
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    exists,
    from_json,
    get,
    greatest,
    lit,
    ltrim,
    map_entries,
    octet_length,
    regexp_replace,
    reverse,
    right,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from simmerpot.functions.columns import ColumnOrName, as_column, with_column_no_pushdown

BYTE_ORDER_MARK = "\ufeff"
STRING_MARKER = "s"

# A random token, so that input data cannot collide with the markers this module inserts.
_SENTINEL = f"x{secrets.token_hex(6)}x"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_STRING_MAP_TYPE = MapType(StringType(), StringType())
# The closing quote is optional, so that a truncated string is not rescanned from every quote.
_STRING_LITERAL = r'"([^"\\]*(?:\\.[^"\\]*)*+"?)'
_UP_TO_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-+.\deE]++)'
_WHOLE_STRING = r'"(?>[^"\\]*(?:\\.[^"\\]*)*+)"'
_UP_TO_STRING_VALUE = rf'\G((?:[^"]+|{_WHOLE_STRING}\s*+:)*+){_WHOLE_STRING}'
_TAGGED_NUMBER = rf'"?{_SENTINEL}([-+.\deE]++)"?'
_MAX_DOUBLE_CHARS = 25
# Stable numbers round-trip through Spark unchanged; any other numeric value may be reformatted.
_STABLE_NUMBER = r"\d++|\d{1,7}\.(?:0|\d{0,2}[1-9])"
_UNSTABLE_VALUE = (
    rf"[:,\[]\s*+(?!(?:{_STABLE_NUMBER})\s*+[,\]}}])-?\d[-+.\deE]*+\s*+[,\]}}]"
)


def with_parsed_json(
    df: DataFrame,
    name: str,
    text: ColumnOrName,
    schema: StructType,
    reserved: Collection[str] = (),
) -> DataFrame:
    """Parse `text` into the struct column `name`; null unless it is exactly one JSON object.

    Keys are case-sensitive. Missing fields and JSON nulls become null. A string field accepts any
    value: strings are unescaped, and other values are kept as JSON text with their original number
    formatting, so type drift loses no data. The first field of `schema` must be a string field.
    Leading byte-order marks are ignored.

    Spark column names are case-insensitive, so underscores are appended to any field name that is
    empty, is `reserved`, or differs from another only by case.
    """
    output_schema = _with_distinct_names(schema, reserved)
    sentinel_field = output_schema.names[0]
    wrapped = col(name)
    parsed_df = df.withColumn(name, _parse_with_sentinel(text, schema, schema.names[0]))
    values = wrapped[_SENTINEL].cast(ArrayType(output_schema))
    parsed_df = parsed_df.withColumn(
        name, _unwrap_single_object(wrapped, values, sentinel_field)
    )

    # Spark formats numbers via a double, which turns 2.50 into 2.5. Reparse the few lines that may
    # be affected with their numbers quoted.
    quoted = regexp_replace(_strip_marker(text), _UP_TO_NUMBER, f'$1"{_SENTINEL}$2"')
    reparsed = from_json(quoted, _to_string_type(schema)).cast(
        _to_string_type(output_schema)
    )
    needs_reparse = _may_have_reformatted_number(col(name), output_schema) & as_column(
        text
    ).rlike(_UNSTABLE_VALUE)
    restored = when(
        needs_reparse,
        _let(reparsed, lambda record: _restore_numbers(record, output_schema)).cast(
            output_schema
        ),
    )
    return with_column_no_pushdown(parsed_df, name, restored.otherwise(col(name)))


def build_string_schema(*names: str) -> StructType:
    """Build a schema of string fields, which accept JSON values of any type as text."""
    return StructType([StructField(name, StringType()) for name in names])


def blank_string_values(text: ColumnOrName) -> Column:
    """Replace every string value in valid JSON with "", preserving keys, nesting and types."""
    return regexp_replace(text, _UP_TO_STRING_VALUE, '$1""')


def mark_strings(text: ColumnOrName) -> Column:
    """Prefix every key and string value with `STRING_MARKER`, which no other value starts with.

    Without the marker, "12" and 12 are indistinguishable when parsed as text.
    """
    return regexp_replace(text, _STRING_LITERAL, f'"{STRING_MARKER}$1')


def marked_string(value: Column) -> Column:
    """Strip the marker added by `mark_strings`. Return null for non-string values."""
    return when(value.startswith(STRING_MARKER), substr(value, lit(2)))


def extract_typed_fields(text: ColumnOrName) -> Column:
    """Return a JSON object's fields as an array of (`field_name`, `json_type`, `string_value`).

    Duplicate keys appear once, with their last value.
    """
    parsed = _parse_with_sentinel(mark_strings(text), _STRING_MAP_TYPE, "end")
    fields = _let(
        parsed,
        lambda wrapped: _unwrap_single_object(wrapped, wrapped[_SENTINEL], "end"),
    )
    return transform(
        _let(reverse(map_entries(fields)), _deduplicate_entries), _describe_entry
    )


def _strip_marker(text: ColumnOrName) -> Column:
    text = as_column(text)
    bom = lit(BYTE_ORDER_MARK)
    return when(text.startswith(bom), ltrim(text, bom)).otherwise(text)


def _parse_with_sentinel(
    text: ColumnOrName, dtype: DataType, sentinel_field: str
) -> Column:
    # `from_json` stops after the first value. Wrapping the text in an array makes it parse trailing
    # content too, so two concatenated recipes are reported instead of silently losing the second.
    prefix = lit(f'{{"{_SENTINEL}":[')
    suffix = lit(f",{json.dumps({sentinel_field: _SENTINEL})}]}}")
    schema = StructType().add(_SENTINEL, ArrayType(dtype)).add("unreadable", "string")
    # Failed parses are far slower than successful ones, and most are caused by truncation.
    may_be_complete = as_column(text).endswith("}") | (right(text, lit(1)) <= " ")
    wrapped_json = when(may_be_complete, concat(prefix, _strip_marker(text), suffix))
    return from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)


def _unwrap_single_object(
    wrapped: Column, values: Column, sentinel_field: str
) -> Column:
    """Return the first object if parsing succeeded and the sentinel follows it; otherwise null."""
    is_valid = wrapped["unreadable"].isNull() & (
        get(values, 1)[sentinel_field] == _SENTINEL
    )
    return when(is_valid, get(values, 0))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), func)[0]


def _with_distinct_names(dtype: DataType, reserved: Collection[str] = ()) -> DataType:
    if isinstance(dtype, ArrayType):
        return ArrayType(_with_distinct_names(dtype.elementType))
    if not isinstance(dtype, StructType):
        return dtype
    used_names = {"", *map(str.lower, reserved)}
    renamed_schema = StructType()
    for field in dtype:
        name = field.name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        renamed_schema.add(name, _with_distinct_names(field.dataType))
    return renamed_schema


def _to_string_type(dtype: DataType) -> DataType:
    if isinstance(dtype, StructType):
        return StructType(
            [
                StructField(field.name, _to_string_type(field.dataType))
                for field in dtype
            ]
        )
    return (
        ArrayType(_to_string_type(dtype.elementType))
        if isinstance(dtype, ArrayType)
        else StringType()
    )


def _may_have_reformatted_number(value: Column, dtype: DataType) -> Column:
    """Return whether any string within `value` may contain a number that Spark reformatted."""
    if isinstance(dtype, StructType):
        checks = (
            _may_have_reformatted_number(value[field.name], field.dataType)
            for field in dtype
        )
        return greatest(lit(False), *checks)
    if isinstance(dtype, ArrayType):
        return exists(
            value,
            lambda element: _may_have_reformatted_number(element, dtype.elementType),
        )
    if isinstance(dtype, StringType):
        is_short = octet_length(value) <= _MAX_DOUBLE_CHARS
        is_double = is_short & (
            value.contains(".") | value.isin("0", '"Infinity"', '"-Infinity"')
        )
        return is_double | value.startswith("[") | value.startswith("{")
    return lit(False)


def _restore_numbers(value: Column, dtype: DataType) -> Column:
    """Recursively strip the sentinel and quotes from tagged numbers, and cast to `dtype`."""
    if isinstance(dtype, StructType):
        fields = (
            _restore_numbers(value[field.name], field.dataType) for field in dtype
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(dtype, ArrayType):
        return transform(
            value, lambda element: _restore_numbers(element, dtype.elementType)
        )
    return regexp_replace(value, _TAGGED_NUMBER, "$1").cast(dtype)


def _deduplicate_entries(entries: Column) -> Column:
    keys = entries["key"]
    deduplicated = F.filter(
        entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
    )
    return when(size(array_distinct(keys)) == size(entries), entries).otherwise(
        deduplicated
    )


def _describe_entry(entry: Column) -> Column:
    value = entry["value"]
    first_char = substring(value, 1, 1)
    json_type = (
        when(first_char == STRING_MARKER, "string")
        .when(value.isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return struct(
        marked_string(entry["key"]).alias("field_name"),
        json_type.alias("json_type"),
        marked_string(value).alias("string_value"),
    )
