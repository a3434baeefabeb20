"""Extract food names from ingredient lines.

After notes and numbers are stripped, the food name is a suffix of the line: "1 (14 oz) pack
Brandname sea salt, ground" becomes "pack brandname sea salt". Only the start of the name has to be
learned. The initial name is the longest suffix that is a listed term, falling back to the last
word. It is extended to the left one word at a time until it reaches

- a measure: a word that precedes many different listed terms ("pack", "tsp", "small"), or
- a brand: a word that precedes the suffix in only a small fraction of the lines with that suffix.

This avoids maintaining a list of units or brands, and supports names of any length.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    explode,
    greatest,
    isnotnull,
    left,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    reverse,
    shiftleft,
    size,
    struct,
    trim,
    when,
    xxhash64,
)

from simmerpot.functions.columns import with_column_no_pushdown
from simmerpot.functions.text import clean_lines, fingerprint
from simmerpot.operators.skew import salted_join
from simmerpot.operators.terms import with_term_ids
from simmerpot.sources.scratch import Workspace, materialize

_BRACKETED = r"\([^()]*+\)|\[[^\[\]]*+\]"
# A trailing note starts at a comma outside a number, at other punctuation, or at a connective.
_CONNECTIVES = "as|at|for|from|if|in|or|plus|to|with"
_TRAILING_NOTE = rf"(?s)(?:(?<!\d),|,(?!\d)|[()\[\];:&*\\]|(?<=[\p{{L}}\p{{M}}]) (?:-|{_CONNECTIVES}) ).*"
_WORD = r"\p{L}[\p{L}\p{M}'-]*+|&"
_NUMBER = r"\p{N}"


@dataclass(frozen=True)
class FoodNameThresholds:
    """Frequency thresholds for detecting where a food name starts."""

    min_lines: int = 3
    min_share_of_ending: float = 0.05
    min_terms_after_measure: int = 5


DEFAULT_THRESHOLDS = FoodNameThresholds()


def extract_food_names(
    recipes: DataFrame,
    terms: DataFrame,
    thresholds: FoodNameThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Extract the `food_name` from each distinct cleaned `ingredient_line` that contains one.

    `line_count` is the line's frequency, and `is_listed` flags names already in the term list.
    Headings and lines without words are excluded.
    """
    normalized_terms = terms.select(trim(lower("term")).alias("term")).distinct()
    with Workspace(recipes.sparkSession, "food-names") as workspace:
        lines = workspace.store(_distinct_lines(workspace, recipes, normalized_terms))
        line_suffixes = workspace.store(
            _explode_suffixes(lines.drop("ingredient_line"))
        )
        suffix_flags = _classify_suffixes(
            workspace, line_suffixes, normalized_terms, thresholds
        )

        length_bounds = salted_join(
            line_suffixes, suffix_flags, ["ending"], "key"
        ).groupBy("key")
        length_bounds = length_bounds.agg(
            F.max(when(col("is_listed"), col("length")).otherwise(0)).alias("listed"),
            collect_list(when(col("overshoots"), col("length"))).alias("too_long"),
        )
        min_invalid_length = array_min(
            F.filter("too_long", lambda length: length > col("listed"))
        )
        name_length = coalesce(min_invalid_length - 1, size("words"))
        food_names = lines.join(length_bounds, "key").select(
            "ingredient_line",
            "line_count",
            array_join(F.slice("words", -name_length, name_length), " ").alias(
                "food_name"
            ),
            (name_length == col("listed")).alias("is_listed"),
        )
        return materialize(food_names, "food-names")


def propose_terms(food_names: DataFrame, min_lines: int = 5) -> DataFrame:
    """Return unlisted names from `extract_food_names` that occur in at least `min_lines` lines."""
    most_frequent_line = F.max(struct("line_count", "ingredient_line"))[
        "ingredient_line"
    ]
    return (
        food_names.filter(~col("is_listed"))
        .groupBy("food_name")
        .agg(
            F.sum("line_count").alias("line_count"),
            count("*").alias("wording_count"),
            most_frequent_line.alias("example_line"),
        )
        .filter(col("line_count") >= min_lines)
    )


def _distinct_lines(
    workspace: Workspace, recipes: DataFrame, normalized_terms: DataFrame
) -> DataFrame:
    line = col("ingredient_line")
    line_counts = (
        recipes.select(explode(clean_lines("ingredients")).alias("ingredient_line"))
        .filter(~line.endswith(":") & (~line.contains(":") | line.rlike(_NUMBER)))
        .groupBy("ingredient_line")
        .agg(count("*").alias("line_count"))
        .withColumn("ingredients", regexp_replace(line, _BRACKETED, " "))
    )
    # Terms such as "half & half" falsely match the note pattern. The longest gets the highest id.
    length_ordered_id = shiftleft(F.length("term").cast("long"), 32) + crc32("term")
    protected_terms = normalized_terms.filter(
        col("term").rlike(_TRAILING_NOTE)
    ).withColumn("term_id", length_ordered_id)
    tagged_lines = with_term_ids(line_counts, protected_terms, whole_words=True)
    tagged_lines = workspace.store(
        tagged_lines.withColumn("term_id", array_max("term_ids"))
    )
    with_term = salted_join(
        tagged_lines, protected_terms, ["term_id"], "ingredient_line", "left"
    )

    # Mask the protected term with a same-length placeholder before locating the trailing note.
    text = col("ingredients")
    masked_text = coalesce(
        replace(text, "term", repeat(lit("x"), F.length("term"))), text
    )
    without_note = left(text, F.length(regexp_replace(masked_text, _TRAILING_NOTE, "")))
    tokenized_lines = with_column_no_pushdown(with_term, "words", _words(without_note))
    return tokenized_lines.filter(size("words") > 0).select(
        fingerprint(line).alias("key"), "ingredient_line", "line_count", "words"
    )


def _explode_suffixes(texts: DataFrame) -> DataFrame:
    """Return one row per suffix of each text's `words`, with its `length` and first `word`.

    `ending` is the hash of the suffix, and `rest` is the hash of the suffix without its first word.
    Hashing keeps the row size independent of the text length.
    """
    reversed_words = posexplode(reverse("words")).alias("place", "word")
    word_hash = xxhash64("place", "word")
    suffix_hash = bit_xor(word_hash).over(Window.partitionBy("key").orderBy("place"))
    return (
        texts.select("*", size("words").alias("longest"), reversed_words)
        .drop("words")
        .withColumns({"length": col("place") + 1, "ending": suffix_hash})
        .withColumn("rest", when(col("place") > 0, col("ending").bitwiseXOR(word_hash)))
    )


def _classify_suffixes(
    workspace: Workspace,
    line_suffixes: DataFrame,
    normalized_terms: DataFrame,
    thresholds: FoodNameThresholds,
) -> DataFrame:
    """Flag whether each suffix is a listed term and whether it starts with a measure or brand."""
    group_columns = ("ending", "word", "rest")
    tokenized_terms = normalized_terms.select(
        fingerprint("term").alias("key"), _words(col("term")).alias("words")
    )
    listed_suffixes = _explode_suffixes(tokenized_terms).filter(
        col("length") == col("longest")
    )
    suffix_counts = workspace.store(
        line_suffixes.select(
            *group_columns, "line_count", lit(False).alias("is_listed")
        )
        .union(listed_suffixes.select(*group_columns, lit(0), lit(True)))
        .groupBy(*group_columns)
        .agg(
            F.sum("line_count").alias("lines"), bool_or("is_listed").alias("is_listed")
        )
    )
    parent_counts = suffix_counts.select("ending", "lines", "is_listed")
    parent_counts = parent_counts.toDF("rest", "rest_lines", "rest_is_listed")
    with_parent = workspace.store(
        salted_join(suffix_counts, parent_counts, ["rest"], "ending", "left")
    )

    measures = (
        with_parent.filter(col("rest_is_listed") & ~col("is_listed"))
        .groupBy("word")
        .agg((count("*") >= thresholds.min_terms_after_measure).alias("is_measure"))
        .filter("is_measure")
    )
    min_support = greatest(
        lit(thresholds.min_lines), col("rest_lines") * thresholds.min_share_of_ending
    )
    is_measure_or_brand = isnotnull("rest") & (
        isnotnull("is_measure") | (col("lines") < min_support)
    )
    return salted_join(with_parent, measures, ["word"], "ending", "left").select(
        "ending", "is_listed", is_measure_or_brand.alias("overshoots")
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)
