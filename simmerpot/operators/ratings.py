"""Extract and aggregate recipe ratings from the nested fields in newer files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from simmerpot.functions.json_text import (
    STRING_MARKER,
    mark_strings,
    marked_string,
    build_string_schema,
    with_parsed_json,
)
from simmerpot.operators.enrich import with_times

_FIELDS = ("cookTime", "prepTime", "recipeCategory", "sponsored", "rating", "keywords")
_GROUP_KEYS = ("category", "difficulty")


def extract_rating_fields(lines: DataFrame) -> DataFrame:
    """Extract each recipe's durations, `category`, `is_sponsored`, `stars`, `votes` and `keywords`.

    Values of the wrong JSON type are treated as missing. A valid rating requires both numeric
    `stars` and a positive integer `votes`.
    """
    field_names = [STRING_MARKER + name for name in _FIELDS]
    parsed = with_parsed_json(
        lines, "record", mark_strings("line_text"), build_string_schema(*field_names)
    )
    cook, prep, category, sponsored, rating, keywords = (
        col("record")[name] for name in field_names
    )

    def parse_nested(value: Column, prefix: str, schema: str) -> Column:
        return from_json(when(value.startswith(prefix), value), schema)

    keyword_strings = transform(
        parse_nested(keywords, "[", "array<string>"), marked_string
    )
    recipes = parsed.filter(isnotnull("record")).select(
        marked_string(cook).alias("cookTime"),
        marked_string(prep).alias("prepTime"),
        marked_string(category).alias("category"),
        sponsored.eqNullSafe("true").alias("is_sponsored"),
        parse_nested(rating, "{", "map<string, string>").alias("rating"),
        array_distinct(array_compact(keyword_strings)).alias("keywords"),
    )
    stars = col("rating")[f"{STRING_MARKER}stars"].try_cast("double")
    votes = col("rating")[f"{STRING_MARKER}votes"].try_cast("long")
    is_rated = stars.isNotNull() & (votes > 0)
    rating_cols = {"stars": when(is_rated, stars), "votes": when(is_rated, votes)}
    return recipes.withColumns(rating_cols).drop("rating")


def ratings_by_category(lines: DataFrame) -> DataFrame:
    """Compute counts, vote-weighted mean stars and the top keyword per category and difficulty.

    The input is scanned once. Each recipe is counted under each of its keywords, and under a null
    keyword that holds the group totals.
    """
    keywords = array_append(coalesce("keywords", array()), lit(None).cast("string"))
    agg_exprs = {
        "recipe_count": count("*"),
        "sponsored_count": count_if("is_sponsored"),
        "rated_count": count("votes"),
        "vote_count": coalesce(F.sum("votes"), lit(0)),
        "avg_stars": F.sum(col("stars") * col("votes")) / F.sum("votes"),
    }
    keyword_stats = (
        with_times(extract_rating_fields(lines))
        .withColumn("keyword", explode(keywords))
        .groupBy(*_GROUP_KEYS, "keyword")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    is_total = isnull("keyword")
    most_frequent = F.min(when(~is_total, struct(-col("recipe_count"), "keyword")))
    return keyword_stats.groupBy(*_GROUP_KEYS).agg(
        *(F.max(when(is_total, col(name))).alias(name) for name in agg_exprs),
        most_frequent["keyword"].alias("top_keyword"),
    )
