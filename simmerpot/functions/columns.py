"""General helpers for building column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, call_function, col, explode, lit

type ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def reused_by_name(
    build: Callable[[Column], Column],
) -> Callable[[ColumnOrName], Column]:
    """Decorate `build` to also accept a column name and cache its expression per name.

    Each step of building an expression is a JVM call, which is slow for large expressions.
    """

    # Expressions are bound to a SparkContext's JVM, so the context is part of the cache key.
    @lru_cache(maxsize=32)
    def build_cached(name: str, _context: SparkContext) -> Column:
        return build(col(name))

    @wraps(build)
    def wrapper(column: ColumnOrName) -> Column:
        if isinstance(column, str):
            return build_cached(column, SparkContext.getOrCreate())
        return build(column)

    return wrapper


def with_column_no_pushdown(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Like `withColumn`, but block predicate pushdown so filters do not recompute the column.

    Spark pushes a filter below a projection by inlining the projected expression. It cannot do so
    through a generator, so exploding a single-element array acts as a barrier.
    """
    return df.withColumn(name, column).withColumn(name, explode(array(name)))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated towards zero."""
    return call_function("div", dividend, lit(divisor))
