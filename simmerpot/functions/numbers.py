"""Parse numbers from free text: plain numbers, servings and ingredient quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    instr,
    lit,
    nullif,
    regexp_extract,
    regexp_substr,
    replace,
    substring,
    try_divide,
    when,
)

from simmerpot.functions.columns import ColumnOrName, as_column

MAX_SERVINGS = 100

_DECIMAL_NUMBER = r"^\s*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)\s*+\z"

# The Unicode fraction characters for 1/4, 1/2 and 3/4, in that order.
_QUARTERS = "¼½¾"
# 2, 1 1/2, 1.5, 1,5, 1/2, 2-3, 1½, 1 ½ or ½.
_QUANTITY = rf"^(?:\d++(?: \d++/\d++|[.,/-]\d++| ?[{_QUARTERS}])?|[{_QUARTERS}])"


def parse_finite_number(text: ColumnOrName) -> Column:
    """Parse a single finite decimal number, ignoring surrounding whitespace; null if invalid."""
    number_text = regexp_extract(text, _DECIMAL_NUMBER, 1)
    value = nullif(number_text, lit("")).cast("double")
    return when(F.abs(value) < float("inf"), value)


def servings(recipe_yield: ColumnOrName) -> Column:
    """Extract the first number from a yield such as "Serves 4" or "4-6"; null unless 1 to 100."""
    count = regexp_substr(recipe_yield, lit(r"\d+")).try_cast("int")
    return when(count.between(1, MAX_SERVINGS), count)


def extract_leading_quantity(line: ColumnOrName) -> Column:
    """Return the quantity text at the start of a line, or an empty string if there is none."""
    return regexp_extract(line, _QUANTITY, 0)


def parse_quantity(quantity: ColumnOrName) -> Column:
    """Convert the output of `extract_leading_quantity` to a number.

    Return the midpoint for a range, and null for a zero denominator.
    """
    quantity = as_column(quantity)

    def extract_number(pattern: str) -> Column:
        return concat(lit("0"), regexp_extract(quantity, pattern, 1)).cast("double")

    first = extract_number(r"^(\d+)")
    last = extract_number(r"[/-](\d+)")
    quarters = instr(lit(_QUARTERS), substring(quantity, -1, 1))
    return (
        when(quantity == "", None)
        .when(quarters > 0, first + quarters / 4)
        .when(
            quantity.contains("/"),
            extract_number(r"^(\d+) ") + try_divide(extract_number(r"(\d+)/"), last),
        )
        .when(quantity.contains("-"), (first + last) / 2)
        .otherwise(replace(quantity, lit(","), lit(".")).cast("double"))
    )
