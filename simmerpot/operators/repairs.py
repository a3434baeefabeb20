"""Repair human-readable durations that fail strict ISO 8601 parsing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from simmerpot.functions.difficulty import difficulty, rounded_mean
from simmerpot.functions.durations import elapsed_minutes, is_duration
from simmerpot.functions.handwritten import (
    minutes_in_words,
    minutes_on_clock,
    trim_and_uppercase,
)
from simmerpot.operators.reports import AVERAGE_COLUMN, count_by_durations

_REPAIR_RULES = {
    "iso": elapsed_minutes,
    "words": minutes_in_words,
    "clock": minutes_on_clock,
}


def with_repair(
    frame: DataFrame,
    text: str = "raw_text",
    rule: str = "repair_rule",
    minutes: str = "repaired_minutes",
) -> DataFrame:
    """Add the first `rule` that parses the `text` column (or "none") and the parsed `minutes`.

    "iso" accepts padded or lowercase ISO 8601 durations, "words" accepts text like "1 hr 10 mins",
    and "clock" accepts "1:10". Ranges and bare numbers are ambiguous and left unparsed.
    """
    parsed = frame.withColumn("_tidied", trim_and_uppercase(text)).withColumns(
        {f"_{name}": parse("_tidied") for name, parse in _REPAIR_RULES.items()}
    )
    matching_rules = (when(isnotnull(f"_{name}"), name) for name in _REPAIR_RULES)
    return parsed.select(
        *frame.columns,
        coalesce(*matching_rules, lit("none")).alias(rule),
        coalesce(*(f"_{name}" for name in _REPAIR_RULES)).alias(minutes),
    )


def average_after_repair(recipes: DataFrame) -> DataFrame:
    """Build the difficulty report with whole days included and invalid durations repaired.

    Recipes with an unrepairable duration are grouped under "unknown" with a null average, so they
    are not misclassified as quick. `repaired_count` counts the recipes classified after a repair.
    """
    repaired = (
        count_by_durations(recipes)
        .transform(with_repair, "cookTime", "cook_rule", "cook_minutes")
        .transform(with_repair, "prepTime", "prep_rule", "prep_minutes")
    )
    total = col("cook_minutes").cast("long") + col("prep_minutes")
    count = col("recipe_count")
    was_repaired = total.isNotNull() & ~(
        is_duration("cookTime") & is_duration("prepTime")
    )
    return repaired.groupBy(
        coalesce(difficulty(total), lit("unknown")).alias("difficulty")
    ).agg(
        F.sum(count).alias("recipe_count"),
        F.sum(when(was_repaired, count).otherwise(0)).alias("repaired_count"),
        rounded_mean(F.sum(total * count), F.sum(count)).alias(AVERAGE_COLUMN),
    )
