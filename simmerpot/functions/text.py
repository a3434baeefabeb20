"""Line splitting and literal substring search for ingredient text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    contains,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sha2,
    split,
    unhex,
    when,
)

from simmerpot.functions.columns import ColumnOrName, as_column

LINE_PADDING = " \t\r"
WHITE_SPACE = " \t\r\n"

_DIGEST_BYTES = 32


def split_lines(text: ColumnOrName) -> Column:
    """Split the text on newlines, without trimming or dropping any lines."""
    return split(text, "\n")


def clean_lines(text: ColumnOrName) -> Column:
    """Return the non-blank lines, trimmed and lowercased."""
    return regexp_extract_all(lower(text), lit(r"[^ \t\r\n](?:[^\n]*[^ \t\r\n])?"), 0)


def has_term(text: ColumnOrName, term: str) -> Column:
    """Return whether any line contains the literal `term`, ignoring case. False for null text."""
    if "\n" in term:
        return lit(False)
    # A term without a newline cannot span lines, so there is no need to split the text.
    return coalesce(contains(lower(text), lower(lit(term))), lit(False))


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the text is null or contains only spaces, tabs and line breaks."""
    return coalesce(btrim(text, lit(WHITE_SPACE)) == "", lit(True))


def is_heading(line: ColumnOrName) -> Column:
    """Return whether the line is a section heading, such as "For the sauce:"."""
    return btrim(line, lit(LINE_PADDING)).endswith(":")


def fingerprint(text: ColumnOrName) -> Column:
    """Return a key of at most 32 bytes to replace the text in shuffles that only test equality.

    Short texts keep their raw bytes and longer ones are hashed with SHA-256. Nulls are preserved.
    """
    data = as_column(text).cast("binary")
    return when(octet_length(text) < _DIGEST_BYTES, data).otherwise(
        unhex(sha2(data, 256))
    )
