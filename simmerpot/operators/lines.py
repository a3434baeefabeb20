"""Explode, parse and rank ingredient lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    ltrim,
    posexplode,
    substr,
)

from simmerpot.functions.numbers import extract_leading_quantity, parse_quantity
from simmerpot.functions.text import LINE_PADDING, clean_lines, split_lines
from simmerpot.operators.enrich import with_times
from simmerpot.operators.ranking import top_per_group


def explode_ingredient_lines(recipes: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ingredients into one row per raw `ingredient_line`, with a 1-based `line_pos`."""
    exploded = posexplode(split_lines("ingredients")).alias("index", "ingredient_line")
    return recipes.select(*keep_cols, exploded).select(
        *keep_cols, (col("index") + 1).alias("line_pos"), "ingredient_line"
    )


def parse_line_amounts(recipes: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse each non-empty line into an optional leading `amount` and the remaining `rest_text`."""
    trimmed = explode_ingredient_lines(recipes, *keep_cols).withColumn(
        "line", btrim("ingredient_line", lit(LINE_PADDING))
    )
    parsed = trimmed.filter(col("line") != "").withColumn(
        "quantity", extract_leading_quantity("line")
    )
    rest = ltrim(substr("line", length("quantity") + 1))
    return parsed.select(
        *keep_cols,
        "line_pos",
        parse_quantity("quantity").alias("amount"),
        rest.alias("rest_text")
    )


def most_common_lines(recipes: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top `limit` cleaned ingredient lines per difficulty, ranked by recipe count."""
    lines = with_times(recipes).select(
        "difficulty",
        explode(array_distinct(clean_lines("ingredients"))).alias("ingredient_line"),
    )
    counts = lines.groupBy("difficulty", "ingredient_line").agg(
        count("*").alias("recipe_count")
    )
    order_by = [desc("recipe_count"), "ingredient_line"]
    return top_per_group(counts, ["difficulty"], order_by, limit, "line_rank").select(
        "difficulty", "line_rank", "ingredient_line", "recipe_count"
    )
