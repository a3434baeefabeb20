"""Parse free-text durations such as "1 hr 10 mins" and "1:10"."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import btrim, concat, lit, regexp_extract, translate, when

from simmerpot.functions.columns import ColumnOrName, as_column
from simmerpot.functions.text import WHITE_SPACE

# In both patterns, group 1 captures the hours and group 2 the minutes.
_UNITS_PATTERN = r"^(?=\d)(?:(\d{1,4}) *+(?:H|HRS?|HOURS?))? *+(?:(\d{1,4}) *+(?:M|MINS?|MINUTES?))?\z"
_CLOCK_PATTERN = r"^(\d{1,4}):([0-5]\d)\z"


def trim_and_uppercase(text: ColumnOrName) -> Column:
    """Trim surrounding whitespace and convert ASCII letters to uppercase."""
    return translate(btrim(text, lit(WHITE_SPACE)), ascii_lowercase, ascii_uppercase)


def minutes_in_words(text: ColumnOrName) -> Column:
    """Parse normalised text such as "1 HR 10 MINS" or "45M" into minutes; null if no match."""
    return _extract_minutes(as_column(text), _UNITS_PATTERN)


def minutes_on_clock(text: ColumnOrName) -> Column:
    """Parse normalised text such as "1:10" into minutes; null if no match."""
    return _extract_minutes(as_column(text), _CLOCK_PATTERN)


def _extract_minutes(text: Column, pattern: str) -> Column:
    hours, minutes = (
        concat(lit("0"), regexp_extract(text, pattern, group)).cast("int")
        for group in (1, 2)
    )
    return when(text.rlike(pattern), hours * 60 + minutes)
