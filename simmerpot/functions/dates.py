"""Publication date and event time helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    substring,
    unix_micros,
    unix_seconds,
    when,
)

from simmerpot.functions.columns import ColumnOrName, as_column

UNKNOWN_YEAR = "unknown"


def is_valid_date(text: ColumnOrName) -> Column:
    """Return whether the text is a valid calendar date in strict yyyy-MM-dd format. Never null."""
    text = as_column(text)
    return when(text.rlike(r"^\d{4}-\d\d-\d\d\z"), text.try_cast("date")).isNotNull()


def published_year(text: ColumnOrName) -> Column:
    """Return the four-digit year of a valid date, or "unknown"."""
    return when(is_valid_date(text), substring(text, 1, 4)).otherwise(UNKNOWN_YEAR)


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing `timestamp`, from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, 86_400).cast("int"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end` as an exact decimal."""
    return (unix_micros(end) - unix_micros(start)).cast("decimal(19,0)") / 1_000_000
