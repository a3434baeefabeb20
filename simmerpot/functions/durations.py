"""Parse ISO 8601 durations into minutes. Invalid input returns null instead of raising."""

from collections.abc import Callable
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    create_map,
    isnull,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    substring_index,
    translate,
    when,
)

from simmerpot.functions.columns import (
    ColumnOrName,
    as_column,
    integer_divide,
    reused_by_name,
)

SUCCESS = "SUCCESS"
ERROR = "ERROR"
MINUTES_PER_DAY = 1440

# Seconds per designator. Years and months have no fixed length and are ignored.
_SECONDS_PER_UNIT = {"W": 604_800, "D": 86_400, "H": 3_600, "M": 60, "S": 1}

_NUMBER = r"\d++(?:[.,]\d++)?+"
# A number that is still below 10^14 when rounded to six decimals.
_AMOUNT = rf"(?!0*+(?:\d{{15}}|9{{14}}[.,]9{{6}}[5-9])){_NUMBER}"
_AMOUNT_TYPE = "decimal(20,6)"
_SUM_TYPE = "decimal(32,6)"

# The two ISO 8601 formats, after the leading P: 1DT2H30M and 0000-00-01T02:30:00.
_DESIGNATOR_FORM = (
    rf"(?=[\dT])(?:{_NUMBER}Y)?(?:{_NUMBER}M)?(?:{_AMOUNT}W)?(?:{_AMOUNT}D)?"
    rf"(?:T(?:{_AMOUNT}H)?(?:{_AMOUNT}M)?(?:{_AMOUNT}S)?)?\n?\z"
)
_CLOCK_FORM = r"(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d):?(\d\d)\z"
_DURATION = rf"^[+-]?P(?:{_DESIGNATOR_FORM}|{_CLOCK_FORM})"

# Fast paths that skip decimal arithmetic: nearly all valid values are whole hours and minutes.
_MINUTES_ONLY = r"^PT(?:\d{1,9}M)?\z"
_HOURS_AND_MINUTES = r"^P(?:0Y0M)?(?:0D)?T\d{1,9}H(?:\d{1,9}M(?:0\.0++S)?)?\z"
_PLAIN_CLOCK = r"^P0000-00-00T\d\d:\d\d:00\z"


@reused_by_name
def is_duration(text: Column) -> Column:
    """Return whether the text is a valid duration, without trimming or uppercasing. Never null."""
    return coalesce(text.rlike(_MINUTES_ONLY) | text.rlike(_DURATION), lit(False))


@reused_by_name
def wrapped_minutes(text: Column) -> Column:
    """Return whole minutes modulo one day, from 0 to 1439: P1DT2H is 120 and -PT15M is 1425."""
    return integer_divide(_parse_seconds_modulo(text, _SECONDS_PER_UNIT["D"]), 60).cast(
        "int"
    )


@reused_by_name
def elapsed_minutes(text: Column) -> Column:
    """Return total whole minutes, including weeks and days: P1DT2H is 1560.

    Return null if the duration is negative, has non-zero years or months, or overflows an integer.
    """
    has_fixed_length = ~_to_designator_form(text).rlike(r"^[^T1-9]*+[1-9][^T]*[YM]")
    seconds = _parse_seconds(
        text, lambda total: when(has_fixed_length & (total >= 0), total)
    )
    return integer_divide(seconds, 60).try_cast("int")


@reused_by_name
def minutes_within_hour(text: Column) -> Column:
    """Return minutes modulo one hour, with second precision: PT1H15M is 15.0 and PT90S is 1.5."""
    return _parse_seconds_modulo(text, _SECONDS_PER_UNIT["H"]) / 60


def parse_status(minutes: ColumnOrName) -> Column:
    """Return ERROR if the parsed duration is null, otherwise SUCCESS."""
    return when(isnull(minutes), ERROR).otherwise(SUCCESS)


def zero_if_null(minutes: ColumnOrName) -> Column:
    """Return the minutes, or zero if the duration failed to parse."""
    return coalesce(as_column(minutes), lit(0))


def parse_result(minutes: ColumnOrName) -> Column:
    """Build the `transform_status` and `value` struct that enriched tables store for a duration."""
    return struct(
        parse_status(minutes).alias("transform_status"),
        zero_if_null(minutes).alias("value"),
    )


def _parse_seconds_modulo(text: Column, period: int) -> Column:
    return _parse_seconds(text, lambda total: pmod(total, period)) % period


def _parse_seconds(text: Column, normalise: Callable[[Column], Column]) -> Column:
    """Parse whole seconds. On the slow path, `normalise` makes the exact total non-negative."""
    time_part = substring_index(substring_index(text, "T", -1), "M", 1)
    hours = _digits_to_long(substring_index(time_part, "H", 1))
    minutes = _digits_to_long(substring_index(time_part, "H", -1))
    clock_hours, clock_minutes = (
        substring(text, start, 2).cast("long") for start in (-8, -5)
    )
    return (
        when(text.rlike(_MINUTES_ONLY), _digits_to_long(time_part) * 60)
        .when(text.rlike(_HOURS_AND_MINUTES), hours * 3600 + minutes * 60)
        .when(text.rlike(_PLAIN_CLOCK), clock_hours * 3600 + clock_minutes * 60)
        .when(text.rlike(_DURATION), _sum_components(text, normalise).try_cast("long"))
    )


def _sum_components(text: Column, normalise: Callable[[Column], Column]) -> Column:
    """Sum the components of any valid duration in seconds, using exact decimal arithmetic.

    `F.aggregate` keeps the generated code small. With one term per designator, a recipe's two
    durations generate a method too large for the JVM to compile, doubling the time per row.
    """
    fixed_length_text = regexp_replace(_to_designator_form(text), r"^[^T]*[YM]", "")
    parts = regexp_extract_all(fixed_length_text, lit(r"[\d.,]++[WDHMS]"), 0)
    unit_seconds = create_map(*map(lit, chain.from_iterable(_SECONDS_PER_UNIT.items())))
    sign = when(text.startswith("-"), -1).otherwise(1)

    def add_part(acc: Column, part: Column) -> Column:
        amount = translate(part, ",WDHMS", ".").cast(_AMOUNT_TYPE)
        return (acc + amount * unit_seconds[substring(part, -1, 1)]).cast(_SUM_TYPE)

    return aggregate(
        parts, lit(0).cast(_SUM_TYPE), add_part, lambda acc: normalise(acc * sign)
    )


def _to_designator_form(text: Column) -> Column:
    return regexp_replace(text, _CLOCK_FORM, "$1Y$2M$3DT$4H$5M$6S")


def _digits_to_long(digits: Column) -> Column:
    return concat(lit("0"), digits).cast("long")
