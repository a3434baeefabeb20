"""Difficulty levels and the rounded averages reported for them."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from simmerpot.functions.columns import ColumnOrName, as_column, integer_divide

EASY, MEDIUM, HARD = DIFFICULTIES = ("easy", "medium", "hard")


@dataclass(frozen=True)
class DifficultyThresholds:
    """Inclusive bounds of the medium difficulty level, in minutes."""

    easy_below: int = 30
    hard_above: int = 60

    def __post_init__(self) -> None:
        if self.easy_below > self.hard_above:
            raise ValueError("easy_below must not exceed hard_above")


DEFAULT_THRESHOLDS = DifficultyThresholds()


def difficulty(
    minutes: ColumnOrName, bands: DifficultyThresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Classify a total time as easy, medium or hard. Return null for null input."""
    minutes = as_column(minutes)
    return (
        when(minutes < bands.easy_below, EASY)
        .when(minutes > bands.hard_above, HARD)
        .when(minutes.isNotNull(), MEDIUM)
    )


def rounded_mean(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Return `total / count` rounded half up to two decimals, or null if `count` is zero.

    Both must be non-negative integers. Rounding uses integer arithmetic, so that a mean such as
    1.005 is not affected by floating-point error.
    """
    total, count = as_column(total), as_column(count)
    return when(count > 0, integer_divide(total * 200 + count, count * 2) / 100)


def mean_minutes(minutes: ColumnOrName) -> Column:
    """Return an aggregate expression for the rounded mean of the non-null minutes."""
    return rounded_mean(F.sum(minutes), F.count(minutes))
