"""Filter rows by ingredient, array element predicate or numeric threshold."""

from collections.abc import Callable, Iterable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, exists, isnotnull
from pyspark.sql.types import StringType

from simmerpot.functions.columns import with_column_no_pushdown
from simmerpot.functions.numbers import parse_finite_number
from simmerpot.functions.text import has_term
from simmerpot.operators.enrich import with_times

DEFAULT_LIMIT = 20


def filter_by_ingredient(recipes: DataFrame, term: str) -> DataFrame:
    """Keep recipes with `term` in any ingredient line, using a case-insensitive literal match."""
    return recipes.filter(has_term("ingredients", term))


def search(
    recipes: DataFrame,
    required: Iterable[str] = (),
    forbidden: Iterable[str] = (),
    max_minutes: int | None = None,
) -> DataFrame:
    """Find recipes with all required terms, no forbidden terms and total time <= `max_minutes`.

    Recipes with null ingredients never match, since forbidden terms cannot be ruled out.
    """
    condition = isnotnull("ingredients")
    for term in required:
        condition &= has_term("ingredients", term)
    for term in forbidden:
        condition &= ~has_term("ingredients", term)
    matches = with_times(recipes.filter(condition))
    if max_minutes is None:
        return matches
    total = col("total_cook_time")
    return with_column_no_pushdown(matches, "total_cook_time", total).filter(
        total <= max_minutes
    )


def where_any(
    df: DataFrame, array_col: str, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Keep rows where any element of `array_col` satisfies the column expression `predicate`."""
    return df.filter(exists(array_col, predicate))


def where_any_python(
    df: DataFrame, array_col: str, predicate: Callable[[Any], Any]
) -> DataFrame:
    """Filter like `where_any`, using a Python predicate that must have no side effects.

    Null elements are skipped, and repeated scalar values are evaluated once per Arrow batch. The
    arrays are serialized to Python workers, so prefer `where_any` if a column expression will do.
    """

    def evaluate(elements: pa.Array) -> pa.Array:
        return pa.array(
            [x is not None and bool(predicate(x)) for x in elements.to_pylist()],
            pa.bool_(),
        )

    @arrow_udf("boolean")
    def has_match(arrays: pa.Array) -> pa.Array:
        elements = arrays.flatten()
        if pa.types.is_nested(elements.type):
            mask = evaluate(elements)
        else:
            encoded = elements.dictionary_encode()
            mask = evaluate(encoded.dictionary).take(encoded.indices)
        matching_rows = arrays.value_parent_indices().filter(mask)
        return pa.array(np.isin(np.arange(len(arrays)), matching_rows))

    return df.filter(has_match(array_col))


def numeric_value(df: DataFrame, column: str) -> Column:
    """Return `column` as a number. Non-numeric strings become null instead of raising an error."""
    is_string = isinstance(df.select(column).schema[0].dataType, StringType)
    return parse_finite_number(column) if is_string else col(column)


def where_above(
    df: DataFrame, column: str, threshold: float = DEFAULT_LIMIT
) -> DataFrame:
    """Keep rows where `column`, a number or numeric string, is strictly above `threshold`."""
    return df.filter(numeric_value(df, column) > threshold)
